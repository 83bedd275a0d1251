-- Barcode-keyed pharmacy workbooks resolved to the barcode's parent product.
, rows as (
  select r.*, d.mask, case when r.cells[3].kind = 'number' then r.cells[3].num when r.cells[3].kind = 'text' and regexp_full_match(r.cells[3].text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then cast(r.cells[3].text as double) end as num,
    regexp_replace(r.cells[6].text, '^\s+|\s+$', '', 'g') as barcode,
    regexp_replace(r.cells[5].text, '^\s+|\s+$', '', 'g') as wh
  from sheet_rows r join routed_deliveries d using (path, modified)
  where d.format = 'april' and r.row >= 1
    and r.cells[5].kind in ('text', 'empty') and r.cells[6].kind in ('text', 'empty'))
select p.code, cast(round(cast(cast(r.num as varchar) as decimal(38,10)), 2) as decimal(18,2)) as price, r.wh as id1, null::varchar as id2, r.mask,
  null::varchar as extcode, date '2027-01-01' as dateprice, 1 as lvl, null::varchar as product_id,
  null::varchar as producer_id, null::integer as qnt, r.path
from rows r
join db1_product b on b.class = 14745603 and b.type = 14745604 and b.code = r.barcode
join db1_product p on p.id = b.pid
where r.num is not null
