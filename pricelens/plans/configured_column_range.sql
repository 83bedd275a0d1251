-- Configured price-column range per matrix-layout mask.
with v as (
  select mask, lower(format) as format,
    try_cast(case when lower(format) = 'iafivemin' then trim(id2) else trim(id1) end as integer) as v,
    case when lower(format) = 'iafivemin' then trim(id2) else trim(id1) end as t
  from rivalformats where lower(format) in ('iafivemin', 'top1000'))
select mask, format, min(v) as lo, max(v) as hi from v
where regexp_matches(t, '^[+-]?[0-9]+$') group by mask, format
