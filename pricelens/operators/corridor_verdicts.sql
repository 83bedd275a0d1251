-- Plausibility of each distinct staged price for each goods row its padded code names.
with pairs as (
  select distinct case when length(code) < 6 then lpad(code, 6, '0') else code end as code, price
  from offers where code is not null and price is not null
), g as (
  select p.id, p.code, s.svss as cost
  from db1_product p left join svss s on s.id = p.id
  where p.class = 14745601 and p.type = 14745601
)
select distinct g.id as product_id, pairs.price, g.cost,
  pairs.price > 0 and (g.cost is null or g.cost = 0 or pairs.price * 100 between
    g.cost * (100 + case when g.cost <= 50 then -17 when g.cost <= 250 then -17 when g.cost <= 1000 then -13 else -9 end)
    and g.cost * (100 + case when g.cost <= 50 then 500 when g.cost <= 250 then 100 when g.cost <= 1000 then 90 else 80 end)) as accepted
from pairs join g on g.code = pairs.code
