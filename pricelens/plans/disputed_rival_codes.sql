with sources as (
  select distinct trim(f.mask, ' ') as m, trim(coalesce(f.id1, ''), ' ') as a, trim(coalesce(f.id2, ''), ' ') as b, c.idrival
  from rivalformats f join rivalconnections c on c.kodpost = f.kodpost
), taught as (
  select s.idrival, o.extcode, p.id, count(*) as offers, max(o.dateprice) as last_seen
  from offers o
  join sources s on s.m = trim(o.mask, ' ') and s.a = trim(coalesce(o.id1, ''), ' ') and s.b = trim(coalesce(o.id2, ''), ' ')
  join db1_product p on p.code = o.code
  where trim(o.extcode, ' ') <> '' group by all
), keys as (
  select coalesce(r.idrival, t.idrival) as idrival, coalesce(r.extcode, t.extcode) as extcode, coalesce(r.id, t.id) as id,
    r.id is not null as known, cast(coalesce(t.offers, 0) as bigint) as offers, t.last_seen
  from (select distinct idrival, extcode, id from rivalcodes) r
  full join taught t on t.idrival = r.idrival and t.extcode = r.extcode and t.id = r.id
)
select * from keys where (idrival, extcode) in (select (idrival, extcode) from keys group by idrival, extcode having count(distinct id) > 1)
