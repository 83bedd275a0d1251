-- Competitor crosswalk after upserting this run's code-mapping workbooks.
, pairs as (
  select m.idrival, regexp_replace(r.cells[1].text, '^\s+|\s+$', '', 'g') as st,
    split_part(split_part(regexp_replace(r.cells[1].text, '^\s+|\s+$', '', 'g'), '_', 1), '.', 1) as cut,
    coalesce(split_part(r.cells[2].text, '.', 1), '') as extcode
  from sheet_rows r join mapping_deliveries m using (path, modified)
  where r.sheet = 'втяжка' and r.row >= 1
), learned as (
  select distinct g.id, p.extcode, p.idrival
  from (select idrival, extcode, case when st = '' or contains(st, ' ') then null
  when length(cut) < 6 then lpad(cut, 6, '0')
  when length(cut) > 6 and starts_with(cut, '999') then replace(cut, '999', '')
  when length(cut) > 6 and starts_with(cut, '92') then replace(cut, '92', '2-')
  else cut end as code from pairs) p
  join db1_product g on g.class = 14745601 and g.type = 14745601 and g.code = p.code)
select r.id, r.extcode, r.idrival, r.lastupd from rivalcodes r
where not exists (select 1 from learned l where l.id = r.id and l.extcode = r.extcode and l.idrival = r.idrival)
union all
select id, extcode, idrival, timestamptz '2027-01-01 00:00:00+00' from learned
