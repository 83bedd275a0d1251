-- Wholesaler workbooks: raw code in column 0, price in column 7, sheet name as source, from row 6.
, rows as (
  select r.*, d.mask, case when r.cells[8].kind = 'number' then r.cells[8].num when r.cells[8].kind = 'text' and regexp_full_match(r.cells[8].text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then cast(r.cells[8].text as double) end as num
  from sheet_rows r join routed_deliveries d using (path, modified)
  where d.format = 'iaprotek' and r.row >= 6)
select r.cells[1].text as code, cast(round(cast(cast(num as varchar) as decimal(38,10)), 2) as decimal(18,2)) as price, sheet as id1, null::varchar as id2, mask,
  null::varchar as extcode, date '2027-01-01' as dateprice, 1 as lvl, null::varchar as product_id,
  null::varchar as producer_id, null::integer as qnt, path
from rows r where num is not null
