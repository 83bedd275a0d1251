-- Offers that count for publishing: level 1, or the cheapest higher level where no level-1 row exists.
with level1 as (
  select code, price, id1, id2, mask, dateprice from offers where lvl = 1
), level1_keys as (
  select distinct code, id1, id2, dateprice from level1
)
select * from level1
union
select code, min(price) as price, id1, id2, mask, dateprice
from offers o
where lvl > 1 and not exists (
  select 1 from level1_keys k
  where k.code = o.code and k.id1 = o.id1 and k.id2 = o.id2 and k.dateprice = o.dateprice)
group by code, id1, id2, mask, dateprice
