-- Cheapest source of each product on its latest priced day.
with h as (select * from prices_storage where price is not null),
last_day as (select product_id, max(dateprice) as dateprice from h group by product_id),
day_rows as (select h.* from h join last_day using (product_id, dateprice))
select product_id, dateprice, min(price) as price,
  min(kodpost) filter (where price = (select min(price) from day_rows d2 where d2.product_id = day_rows.product_id)) as kodpost
from day_rows group by product_id, dateprice
