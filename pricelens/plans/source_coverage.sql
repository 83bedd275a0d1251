-- Distinct staged codes and latest price date per configured source.
with f as (select distinct coalesce(trim(mask), '') as m, coalesce(trim(id1), '') as i1, coalesce(trim(id2), '') as i2, kodpost from rivalformats)
select f.kodpost, count(distinct o.code) as codes, max(o.dateprice) as latest, count(distinct o.code) > 200 as substantial
from offers o join f on f.m = coalesce(trim(o.mask), '') and f.i1 = coalesce(trim(o.id1), '') and f.i2 = coalesce(trim(o.id2), '')
group by f.kodpost
