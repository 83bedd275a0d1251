-- Matrices of pharmacies in every other column from 11, with source and timestamp in rows 0 and 1.
, cells as (
  select r.path, r.modified, r.sheet_idx, r.sheet, d.mask, r.cells, unnest(generate_series(0, len(r.cells) - 1)) as col
  from sheet_rows r join routed_deliveries d using (path, modified)
  where d.format = 'iametr' and r.row >= 3 and r.cells[1].kind = 'text'
), heads as (
  select h0.path, h0.modified, h0.sheet_idx, h0.cells as c0, h1.cells as c1
  from sheet_rows h0 left join sheet_rows h1 on h1.path = h0.path and h1.modified = h0.modified
    and h1.sheet_idx = h0.sheet_idx and h1.row = 1
  where h0.row = 0
), coded as (
  select c.*, h.c0[c.col + 1].text as id1,
    cast(try_strptime(h.c1[c.col + 1].text, '%d.%m.%Y %H:%M:%S') as date) as dateprice,
    regexp_replace(c.cells[1].text, '^\s+|\s+$', '', 'g') as st,
    split_part(split_part(regexp_replace(c.cells[1].text, '^\s+|\s+$', '', 'g'), '_', 1), '.', 1) as cut
  from cells c left join heads h using (path, modified, sheet_idx)
  where c.col >= 11 and (c.col - 11) % 2 = 0 and c.cells[c.col + 1].kind = 'number')
select case when st = '' or contains(st, ' ') then null
  when length(cut) < 6 then lpad(cut, 6, '0')
  when length(cut) > 6 and starts_with(cut, '999') then replace(cut, '999', '')
  when length(cut) > 6 and starts_with(cut, '92') then replace(cut, '92', '2-')
  else cut end as code, cast(round(cast(cast(cells[col + 1].num as varchar) as decimal(38,10)), 2) as decimal(18,2)) as price, id1, sheet as id2, mask,
  null::varchar as extcode, dateprice, 1 as lvl, null::varchar as product_id, null::varchar as producer_id,
  null::integer as qnt, path
from coded where dateprice is not null
