-- Dispersion of competitor prices per product and day.
select dateprice, product_id, min(price) as min_price, max(price) as max_price, count(*) as sources,
  case when min(price) > 0 then cast(max(price) - min(price) as double) / cast(min(price) as double) * 100 end as spread_pct
from prices_storage where price is not null
group by dateprice, product_id
