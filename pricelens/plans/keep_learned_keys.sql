-- Platform keys in the crosswalk or taught by any delivery; for the masks of the configured layouts.
with listed as (
  select p.id, (select min(id) from platforms where lower(name) = 'аналитфармация') as pid, o.product_id as prod, o.producer_id as mf, true as touch
  from (JOB feed_iacsv) o join db1_product p on p.code = o.code where o.product_id <> '' and o.producer_id is not null
), exported as (
  select p.id, (select min(id) from platforms where lower(name) = 'склит') as pid, cast(r.id_name as varchar) as prod, cast(r.id_mak as varchar) as mf, true as touch
  from platform_records r join db1_product p on p.code = r.kod
  where r.id_p = 900 and r.id_name is not null and r.id_mak is not null and not regexp_matches(lower(coalesce(r.cnote, '')), '^(уценка|срок|возврат)')
), farmnet as (
  select cast(cast(cells[1].num as bigint) as varchar) as prod, regexp_replace(cells[2].text, '^\s+|\s+$', '', 'g') as st,
    split_part(split_part(regexp_replace(cells[2].text, '^\s+|\s+$', '', 'g'), '_', 1), '.', 1) as cut
  from sheet_rows where contains(split_part(path, '/', 3), 'farmnet') and row >= 1 and cells[1].kind = 'number'
    and len(list_filter(cells[5:], lambda x: x.kind = 'number')) > 0
), matrix as (
  select p.id, (select min(id) from platforms where lower(name) = 'фармнет') as pid, f.prod, '' as mf, false as touch
  from (select prod, case when st = '' or contains(st, ' ') then null
      when length(cut) < 6 then lpad(cut, 6, '0')
      when length(cut) > 6 and starts_with(cut, '999') then replace(cut, '999', '')
      when length(cut) > 6 and starts_with(cut, '92') then replace(cut, '92', '2-')
      else cut end as code from farmnet) f
  join db1_product p on p.code = f.code
), report_rows as (
  select r.*, h.cells as heads from dealer_sheets r
  join dealer_sheets h on h.path = r.path and h.modified = r.modified and h.sheet_idx = r.sheet_idx and h.row = 4
  join dealer_sheets d on d.path = r.path and d.modified = r.modified and d.sheet_idx = r.sheet_idx and d.row = 0
  join dealer_sheets n on n.path = r.path and n.modified = r.modified and n.sheet_idx = r.sheet_idx and n.row = 3
  where contains(split_part(r.path, '/', 3), 'region_min') and r.row >= 5 and contains(n.cells[1].text, ':')
    and try_strptime(split_part(d.cells[1].text, ' ', 3), '%d.%m.%Y') is not null
), report as (
  select p.id, 4 as pid, t.prod, t.mf, false as touch from (
    select trim(cells[1].text) as prod, trim(cells[3].text) as mf, trim(unnest(case when cells[2].kind = 'number'
      then [right('000000' || cast(cast(cells[2].num as bigint) as varchar), 6)] else string_split(cells[2].text, ',') end)) as code
    from report_rows where len(list_filter(generate_series(1, len(cells)), lambda i: cells[i].kind = 'number' and contains(heads[i].text, 'Мин цена'))) > 0) t
  join db1_product p on p.code = t.code where t.code <> ''
), dealer as (
  select path, modified, cells[5].text as dealer, cells[19].text as ean, cells[29].text as code,
    cast(cast(cells[38].num as bigint) as varchar) as prod, cast(cast(cells[39].num as bigint) as varchar) as mf
  from dealer_sheets where contains(split_part(path, '/', 3), 'dealers_day') and row >= 1 and cells[38].kind = 'number' and cells[39].kind = 'number'
    and (cells[2].kind = 'number' or regexp_full_match(trim(cells[2].text), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
), linked as (
  select p.id, (select min(id) from platforms where lower(name) = 'медлайн') as pid, u.prod, u.mf, false as touch
  from dealer u join db1_product p on p.code = u.code
  where u.dealer = 'Ольховый Склад' and exists (
    select 1 from dealer t join dealer_formats f on f.mask = 'dealers_day' and f.id1 = t.dealer
    where t.path = u.path and t.modified = u.modified and ((t.prod = u.prod and t.mf = u.mf) or (t.ean = u.ean and trim(u.ean) <> '')))
), learned as (
  select id, pid, prod, mf, max(touch) as touch from (
    from listed union all from exported union all from matrix union all from report union all from linked) group by all
)
select coalesce(c.id, l.id) as id, coalesce(c.pid, l.pid) as pid, coalesce(c.ext_prodid, l.prod) as ext_prodid, coalesce(c.ext_mfid, l.mf) as ext_mfid,
  case when c.id is not null and not coalesce(l.touch, false) then c.lastupd else timestamptz '2027-01-01 00:00:00+00' end as lastupd
from platformcodes c full join learned l on l.id = c.id and l.pid = c.pid and l.prod = c.ext_prodid and l.mf = c.ext_mfid
