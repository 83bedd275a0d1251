-- Top-seller matrices: configured price columns, date serial at (3, 2), codes listed in column 14.
, rng as (
  select mask, min(v) as lo, max(v) as hi from (
    select mask, try_cast(trim(id1) as integer) as v from rivalformats
    where lower(format) = 'top1000' and regexp_full_match(trim(id1), '[+-]?[0-9]+'))
  group by mask
), banner as (
  select path, modified, sheet_idx,
    case when cells[3].kind = 'number' then
      case when date1904 then date '1904-01-01' + cast(floor(cells[3].num) as integer)
           when cells[3].num < 60 then date '1899-12-31' + cast(floor(cells[3].num) as integer)
           else date '1899-12-30' + cast(floor(cells[3].num) as integer) end end as dateprice
  from sheet_rows where row = 3
), cells as (
  select r.path, d.mask, cast(b.dateprice as date) as dateprice, r.cells, unnest(generate_series(g.lo - 1, g.hi - 1)) as col
  from sheet_rows r join routed_deliveries d using (path, modified)
  join banner b using (path, modified, sheet_idx)
  join rng g on g.mask = d.mask
  where d.format = 'top1000' and r.row >= 7 and b.dateprice is not null and coalesce(r.cells[15].text, '') <> ''
), items as (
  select *, unnest(string_split(cells[15].text, ';')) as item
  from cells where col >= 0 and cells[col + 1].kind = 'number'
), coded as (
  select *, regexp_replace(item, '^\s+|\s+$', '', 'g') as st,
    split_part(split_part(regexp_replace(item, '^\s+|\s+$', '', 'g'), '_', 1), '.', 1) as cut
  from items)
select case when st = '' or contains(st, ' ') then null
  when length(cut) < 6 then lpad(cut, 6, '0')
  when length(cut) > 6 and starts_with(cut, '999') then replace(cut, '999', '')
  when length(cut) > 6 and starts_with(cut, '92') then replace(cut, '92', '2-')
  else cut end as code, cast(round(cast(cast(cells[col + 1].num as varchar) as decimal(38,10)), 2) as decimal(18,2)) as price, cast(col + 1 as varchar) as id1, null::varchar as id2, mask,
  null::varchar as extcode, dateprice, 1 as lvl, null::varchar as product_id, null::varchar as producer_id,
  null::integer as qnt, path
from coded
