with both_tables as (
  select mask, format, id1, id2, kodpost from rivalformats union select mask, format, id1, id2, kodpost from dealer_formats
), c as (
  select *, lower(format) as f, trim(mask, ' ') as m, trim(coalesce(id1, ''), ' ') as a, trim(coalesce(id2, ''), ' ') as b from both_tables
)
select 'unknown_format' as fault, mask, kodpost from c where f not in (
  'iacsv', 'iaprotek', 'iafivemin', 'iametr', 'fefivemin', 'eprica', 'yugfarm', 'april', 'farmnet', 'pharmmarket', 'top1000',
  'sklit_client', 'medlineklg', 'manuscript', 'katrenvrn', 'unico', 'mapteka', 'april_krd', 'april_krdcsv')
union select 'two_formats', mask, kodpost from c where exists (select 1 from c d where d.mask = c.mask and d.f <> c.f)
union select 'shared_source', mask, kodpost from c
  where exists (select 1 from c d where d.m = c.m and d.a = c.a and d.b = c.b and d.kodpost <> c.kodpost)
union select 'no_competitor', mask, kodpost from c where kodpost not in (select kodpost from rivalconnections)
union select 'bad_column', mask, kodpost from c
  where f in ('top1000', 'iafivemin') and coalesce(try_cast(case when regexp_full_match(case f when 'top1000' then a else b end, '[0-9]+')
    then case f when 'top1000' then a else b end end as hugeint), 0) < 1
union select 'repeated_row', mask, kodpost from (select mask, format, id1, id2, kodpost, count(*) as n from rivalformats group by all) where n > 1
union select 'repeated_row', mask, kodpost from (select mask, format, id1, id2, kodpost, count(*) as n from dealer_formats group by all) where n > 1
