-- Main-platform crosswalk after learning from offers with catalogued own codes.
with learned as (
  select distinct p.id, pl.id as pid, o.product_id as ext_prodid, o.producer_id as ext_mfid
  from offers o
  join db1_product p on p.code = o.code
  join platforms pl on lower(pl.name) = 'аналитфармация'
  where o.product_id is not null and o.product_id <> '' and o.producer_id is not null)
select r.id, r.pid, r.ext_prodid, r.ext_mfid, r.lastupd from platformcodes r
where not exists (select 1 from learned l where l.id = r.id and l.pid = r.pid and l.ext_prodid = r.ext_prodid and l.ext_mfid = r.ext_mfid)
union all
select id, pid, ext_prodid, ext_mfid, timestamptz '2027-01-01 00:00:00+00' from learned
