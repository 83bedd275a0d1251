-- Recorded last substantial delivery against the newest staged date per source.
with f as (select distinct coalesce(trim(mask), '') as m, coalesce(trim(id1), '') as i1, coalesce(trim(id2), '') as i2, kodpost from rivalformats),
latest as (
  select f.kodpost, max(o.dateprice) as latest_offer from offers o
  join f on f.m = coalesce(trim(o.mask), '') and f.i1 = coalesce(trim(o.id1), '') and f.i2 = coalesce(trim(o.id2), '')
  group by f.kodpost)
select c.kodpost, c.idrival, c.lastupd, l.latest_offer, cast(date '2027-01-01' - c.lastupd as integer) as days_since
from rivalconnections c left join latest l using (kodpost)
