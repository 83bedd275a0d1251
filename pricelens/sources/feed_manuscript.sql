-- Competitor code workbooks, every row paired with every configured source of the mask.
, rows as (
  select r.path, d.mask, case when r.cells[4].kind = 'number' then r.cells[4].num when r.cells[4].kind = 'text' and regexp_full_match(r.cells[4].text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then cast(r.cells[4].text as double) end as num,
    replace(replace(replace(r.cells[1].text, '.0', ''), ':1', ''), ':0', '') as extcode
  from sheet_rows r join routed_deliveries d using (path, modified)
  where d.format = 'manuscript')
select p.code, cast(round(cast(cast(r.num as varchar) as decimal(38,10)), 2) as decimal(18,2)) as price, f.id1, null::varchar as id2, r.mask,
  null::varchar as extcode, date '2027-01-01' as dateprice, 1 as lvl, null::varchar as product_id,
  null::varchar as producer_id, null::integer as qnt, r.path
from rows r
join rivalformats f on f.mask = r.mask and f.format = 'manuscript'
join rivalconnections c on c.kodpost = f.kodpost
join rivalcodes rc on rc.idrival = c.idrival and rc.extcode = r.extcode
join db1_product p on p.id = rc.id
where r.num is not null
