-- Staged competitor codes the crosswalk cannot translate, per competitor.
with f as (
  select distinct coalesce(trim(f.mask), '') as m, coalesce(trim(f.id1), '') as i1, coalesce(trim(f.id2), '') as i2, c.idrival
  from rivalformats f join rivalconnections c on c.kodpost = f.kodpost)
select f.idrival, o.extcode, count(*) as rows
from offers o
join f on f.m = coalesce(trim(o.mask), '') and f.i1 = coalesce(trim(o.id1), '') and f.i2 = coalesce(trim(o.id2), '')
where o.extcode is not null and trim(o.extcode) <> ''
  and not exists (select 1 from rivalcodes r where r.idrival = f.idrival and r.extcode = o.extcode)
group by f.idrival, o.extcode
