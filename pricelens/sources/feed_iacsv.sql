-- Platform price lists with a header line of varying columns.
, lines as (
  select l.*, d.mask from feed_lines l join routed_deliveries d using (path, modified) where d.format = 'iacsv'
), hdr as (
  select path, modified, list_transform(string_split(line, ';'), lambda x: regexp_replace(x, '^"(.*)"$', '\1')) as h
  from lines where line_no = 0
), dat as (
  select l.path, l.modified, l.mask, l.line_no, h.h,
    list_transform(string_split(l.line, ';'), lambda x: regexp_replace(x, '^"(.*)"$', '\1')) as f
  from lines l join hdr h using (path, modified) where l.line_no > 0
), v as (
  select *,
    case when list_position(h, 'GCCODE') is not null then f[list_position(h, 'GCCODE')]
         when list_position(h, 'AXCODE') is not null then f[list_position(h, 'AXCODE')] end as code,
    coalesce(case when regexp_full_match(replace(f[list_position(h, 'PRICE')], ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then cast(replace(f[list_position(h, 'PRICE')], ',', '.') as double) end, 0) as pr,
    coalesce(case when regexp_full_match(f[list_position(h, 'STOCK')], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then cast(f[list_position(h, 'STOCK')] as double) end, 0) as st,
    f[list_position(h, 'SUP_ID')] as sup, f[list_position(h, 'PRICE_ID')] as pid,
    case when list_position(h, 'SELLER_CODE') is not null then f[list_position(h, 'SELLER_CODE')]
         when list_position(h, 'SUPCODE') is not null then f[list_position(h, 'SUPCODE')] end as extcode,
    case when list_position(h, 'DATE') is null then date '2027-01-01'
         else cast(try_strptime(substr(f[list_position(h, 'DATE')], 1, 10), '%Y-%m-%d') as date) end as dateprice,
    case when list_position(h, 'LEVEL') is null then 1
         when regexp_full_match(trim(f[list_position(h, 'LEVEL')]), '[+-]?[0-9]+') then try_cast(trim(f[list_position(h, 'LEVEL')]) as integer) end as lvl
  from dat
)
select code, cast(round(cast(cast(pr as varchar) as decimal(38,10)), 2) as decimal(18,2)) as price, sup as id1, pid as id2, mask, extcode, dateprice, lvl,
  f[list_position(h, 'PRODUCT_ID')] as product_id, f[list_position(h, 'PRODUCER_ID')] as producer_id,
  cast(round(cast(cast(st as varchar) as decimal(38,10)), 0) as integer) as qnt, path
from v
where list_position(h, 'STOCK') is not null and list_position(h, 'SUP_ID') is not null and list_position(h, 'PRICE_ID') is not null
  and (list_position(h, 'GCCODE') is not null or list_position(h, 'AXCODE') is not null)
  and code is not null and sup is not null and pid is not null and st * pr > 200
  and dateprice is not null and lvl is not null
