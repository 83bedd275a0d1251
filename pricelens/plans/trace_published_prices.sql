with ranked as (
  select o.*, min(price) over (partition by code, id1, id2, mask, dateprice) as least from offers o
  where lvl > 1 and not exists (
    select 1 from offers f where f.lvl = 1 and f.code = o.code and f.id1 = o.id1 and f.id2 = o.id2 and f.dateprice = o.dateprice)
), counted as (
  select code, price, id1, id2, mask, dateprice, path from offers where lvl = 1
  union all select code, price, id1, id2, mask, dateprice, path from ranked where price = least
), sources as (
  select distinct trim(mask, ' ') as m, trim(coalesce(id1, ''), ' ') as a, trim(coalesce(id2, ''), ' ') as b, kodpost from rivalformats
), accepted as (
  select c.dateprice, s.kodpost, p.id as product_id, c.price, c.path
  from counted c
  join sources s on s.m = trim(c.mask, ' ') and s.a = trim(coalesce(c.id1, ''), ' ') and s.b = trim(coalesce(c.id2, ''), ' ')
  join db1_product p on p.class = 14745601 and p.type = 14745601 and p.code = case when length(c.code) < 6 then lpad(c.code, 6, '0') else c.code end
  left join svss k on k.id = p.id
  where c.price > 0 and (k.svss is null or k.svss = 0 or c.price * 100 between
    k.svss * (100 + case when k.svss <= 250 then -17 when k.svss <= 1000 then -13 else -9 end) and
    k.svss * (100 + case when k.svss <= 50 then 500 when k.svss <= 250 then 100 when k.svss <= 1000 then 90 else 80 end))
)
select dateprice, kodpost, product_id, price, path, count(*) as offers from accepted a
where price = (select min(price) from accepted b where b.dateprice = a.dateprice and b.kodpost = a.kodpost and b.product_id = a.product_id)
group by all
