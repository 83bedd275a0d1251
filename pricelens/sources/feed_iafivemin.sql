-- Report matrices: configured price columns, banner date at (0, 0), rows from 7.
, rng as (
  select mask, min(v) as lo, max(v) as hi from (
    select mask, try_cast(trim(id2) as integer) as v from rivalformats
    where lower(format) = 'iafivemin' and regexp_full_match(trim(id2), '[+-]?[0-9]+'))
  group by mask
), banner as (
  select path, modified, sheet_idx,
    cast(try_strptime(substr(cells[1].text, strpos(cells[1].text, 'создан') + 7), '%d.%m.%Y %H:%M:%S') as date) as dateprice
  from sheet_rows where row = 0 and strpos(cells[1].text, 'создан') > 0
), cells as (
  select r.path, r.sheet, d.mask, b.dateprice, r.cells, unnest(generate_series(g.lo - 1, g.hi - 1)) as col
  from sheet_rows r join routed_deliveries d using (path, modified)
  join banner b using (path, modified, sheet_idx)
  join rng g on g.mask = d.mask
  where d.format = 'iafivemin' and r.row >= 7 and b.dateprice is not null
), coded as (
  select *, regexp_replace(cells[1].text, '^\s+|\s+$', '', 'g') as st,
    split_part(split_part(regexp_replace(cells[1].text, '^\s+|\s+$', '', 'g'), '_', 1), '.', 1) as cut
  from cells where col >= 0 and cells[col + 1].kind = 'number')
select case when st = '' or contains(st, ' ') then null
  when length(cut) < 6 then lpad(cut, 6, '0')
  when length(cut) > 6 and starts_with(cut, '999') then replace(cut, '999', '')
  when length(cut) > 6 and starts_with(cut, '92') then replace(cut, '92', '2-')
  else cut end as code, cast(round(cast(cast(cells[col + 1].num as varchar) as decimal(38,10)), 2) as decimal(18,2)) as price, sheet as id1, cast(col + 1 as varchar) as id2, mask,
  null::varchar as extcode, dateprice, 1 as lvl, null::varchar as product_id, null::varchar as producer_id,
  null::integer as qnt, path
from coded
