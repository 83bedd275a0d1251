-- Daily price history after merging one batch of staged offers.
with level1 as (
  select code, price, id1, id2, mask, dateprice from offers where lvl = 1
), level1_keys as (
  select distinct code, id1, id2, dateprice from level1
), fallback as (
  select code, min(price) as price, id1, id2, mask, dateprice
  from offers o
  where lvl > 1 and not exists (
    select 1 from level1_keys k
    where k.code = o.code and k.id1 = o.id1 and k.id2 = o.id2 and k.dateprice = o.dateprice)
  group by code, id1, id2, mask, dateprice
), counted as (
  select * from level1 union select code, price, id1, id2, mask, dateprice from fallback
), src as (
  select distinct coalesce(trim(mask), '') as m, coalesce(trim(id1), '') as i1, coalesce(trim(id2), '') as i2, kodpost
  from rivalformats
), g as (
  select p.id, p.code, s.svss as cost
  from db1_product p left join svss s on s.id = p.id
  where p.class = 14745601 and p.type = 14745601
), accepted as (
  select c.dateprice, f.kodpost, g.id as product_id, c.price
  from counted c
  join src f on f.m = coalesce(trim(c.mask), '') and f.i1 = coalesce(trim(c.id1), '') and f.i2 = coalesce(trim(c.id2), '')
  join g on g.code = case when length(c.code) < 6 then lpad(c.code, 6, '0') else c.code end
  where c.price > 0 and (
    g.cost is null or g.cost = 0 or c.price * 100 between
      g.cost * (100 + case when g.cost <= 50 then -17 when g.cost <= 250 then -17 when g.cost <= 1000 then -13 else -9 end)
      and g.cost * (100 + case when g.cost <= 50 then 500 when g.cost <= 250 then 100 when g.cost <= 1000 then 90 else 80 end))
), batch as (
  select dateprice, kodpost, product_id, min(price) as price from accepted group by all
)
select dateprice, kodpost, product_id, min(price) as price
from (select dateprice, kodpost, product_id, price from prices_storage union all select * from batch)
group by all
