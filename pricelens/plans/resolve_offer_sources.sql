-- Staged source discriminators against configured sources under the lenient rule.
with g as (select mask, id1, id2, count(*) as rows from offers group by all),
f as (select distinct coalesce(trim(mask), '') as m, coalesce(trim(id1), '') as i1, coalesce(trim(id2), '') as i2, kodpost from rivalformats)
select g.mask, g.id1, g.id2, f.kodpost, g.rows
from g left join f on f.m = coalesce(trim(g.mask), '') and f.i1 = coalesce(trim(g.id1), '') and f.i2 = coalesce(trim(g.id2), '')
