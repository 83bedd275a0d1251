-- Regional workbooks with a date serial in column 6 and a warehouse in column 7, from row 1.
, rows as (
  select r.*, d.mask, case when r.cells[3].kind = 'number' then r.cells[3].num when r.cells[3].kind = 'text' and regexp_full_match(r.cells[3].text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then cast(r.cells[3].text as double) end as num,
    case when r.cells[7].kind = 'number' then
      case when r.date1904 then date '1904-01-01' + cast(floor(r.cells[7].num) as integer)
           when r.cells[7].num < 60 then date '1899-12-31' + cast(floor(r.cells[7].num) as integer)
           else date '1899-12-30' + cast(floor(r.cells[7].num) as integer) end end as d
  from sheet_rows r join routed_deliveries d using (path, modified)
  where d.format = 'april_krd' and r.row >= 1)
select r.cells[2].text as code, cast(round(cast(cast(num as varchar) as decimal(38,10)), 2) as decimal(18,2)) as price, r.cells[8].text as id1, null::varchar as id2, mask,
  null::varchar as extcode, cast(d as date) as dateprice, 1 as lvl, null::varchar as product_id,
  null::varchar as producer_id, null::integer as qnt, path
from rows r where num is not null and d is not null
