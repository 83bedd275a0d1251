-- Staged rows that cannot yield a published price, with the first failing check.
with src as (select distinct coalesce(trim(mask), '') as m, coalesce(trim(id1), '') as i1, coalesce(trim(id2), '') as i2 from rivalformats),
g as (
  select p.code, s.svss as cost
  from db1_product p left join svss s on s.id = p.id
  where p.class = 14745601 and p.type = 14745601),
o as (
  select *, case when length(code) < 6 then lpad(code, 6, '0') else code end as pcode,
    exists (select 1 from src where src.m = coalesce(trim(offers.mask), '') and src.i1 = coalesce(trim(offers.id1), '')
            and src.i2 = coalesce(trim(offers.id2), '')) as has_src
  from offers),
v as (
  select pcode, price, bool_or(pairs.price > 0 and (g.cost is null or g.cost = 0 or pairs.price * 100 between
      g.cost * (100 + case when g.cost <= 50 then -17 when g.cost <= 250 then -17 when g.cost <= 1000 then -13 else -9 end)
      and g.cost * (100 + case when g.cost <= 50 then 500 when g.cost <= 250 then 100 when g.cost <= 1000 then 90 else 80 end))) as ok
  from (select distinct pcode, price from o where pcode is not null and price is not null) pairs
  join g on g.code = pairs.pcode group by pcode, price)
select code, price, id1, id2, mask, extcode, dateprice, lvl, product_id, producer_id, qnt, path, reason from (
  select o.*, case
    when o.code is null then 'no_code'
    when o.price is null then 'no_price'
    when o.price <= 0 then 'price_not_positive'
    when o.lvl < 1 then 'bad_level'
    when not o.has_src then 'unknown_source'
    when v.pcode is null then 'unknown_product'
    when not v.ok then 'implausible' end as reason
  from o left join v on v.pcode = o.pcode and v.price = o.price)
where reason is not null
