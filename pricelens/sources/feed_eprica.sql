-- Two-column competitor lists translated through the mask's competitor.
, rows as (
  select l.path, d.mask, string_split(l.line, ';') as f
  from feed_lines l join routed_deliveries d using (path, modified) where d.format = 'eprica'
), r as (
  select path, mask, f[1] as extcode, case when regexp_full_match(replace(f[2], ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then cast(replace(f[2], ',', '.') as double) end as num from rows where len(f) >= 2)
select p.code, cast(round(cast(cast(r.num as varchar) as decimal(38,10)), 2) as decimal(18,2)) as price, null::varchar as id1, null::varchar as id2, r.mask,
  null::varchar as extcode, date '2027-01-01' as dateprice, 1 as lvl, null::varchar as product_id,
  null::varchar as producer_id, null::integer as qnt, r.path
from r
join rivalformats f on f.mask = r.mask
join rivalconnections c on c.kodpost = f.kodpost
join rivalcodes rc on rc.idrival = c.idrival and rc.extcode = r.extcode
join db1_product p on p.id = rc.id
where r.num is not null
