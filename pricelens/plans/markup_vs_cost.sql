-- Daily market minimum of each product against its positive cost.
with m as (select dateprice, product_id, min(price) as min_price from prices_storage where price is not null group by all)
select m.dateprice, m.product_id, m.min_price, s.svss as cost,
  cast(m.min_price as double) / cast(s.svss as double) * 100 - 100 as markup
from m join svss s on s.id = m.product_id where s.svss is not null and s.svss > 0
