-- Lowest price per product and day across sources.
select dateprice, product_id, min(price) as min_price, count(*) as sources,
  min(kodpost) filter (where price = mp) as cheapest_kodpost
from (select *, min(price) over (partition by dateprice, product_id) as mp from prices_storage where price is not null)
group by dateprice, product_id
