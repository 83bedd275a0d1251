-- Source connections after advancing sources that delivered a substantial list.
with f as (select distinct coalesce(trim(mask), '') as m, coalesce(trim(id1), '') as i1, coalesce(trim(id2), '') as i2, kodpost from rivalformats),
cov as (
  select f.kodpost, count(distinct o.code) as codes, max(o.dateprice) as latest
  from offers o join f on f.m = coalesce(trim(o.mask), '') and f.i1 = coalesce(trim(o.id1), '') and f.i2 = coalesce(trim(o.id2), '')
  group by f.kodpost having count(distinct o.code) > 200)
select c.kodpost, c.idrival, c.idrivalfilial,
  case when cov.latest is not null and (c.lastupd is null or c.lastupd < cov.latest) then cov.latest else c.lastupd end as lastupd
from rivalconnections c left join cov using (kodpost)
