-- Regional lists with two banner lines, a dated column and a warehouse column.
, rows as (
  select l.path, d.mask, string_split(l.line, ';') as f
  from feed_lines l join routed_deliveries d using (path, modified) where d.format = 'april_krdcsv' and l.line_no >= 2
), r as (
  select path, mask, f[2] as code, f[8] as id1, case when regexp_full_match(replace(f[3], ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then cast(replace(f[3], ',', '.') as double) end as num,
    cast(try_strptime(substr(f[7], 1, 10), '%d.%m.%Y') as date) as dateprice
  from rows where len(f) >= 8)
select code, cast(round(cast(cast(num as varchar) as decimal(38,10)), 2) as decimal(18,2)) as price, id1, null::varchar as id2, mask, null::varchar as extcode, dateprice,
  1 as lvl, null::varchar as product_id, null::varchar as producer_id, null::integer as qnt, path
from r where num is not null and dateprice is not null
