-- Competitor code crosswalk after learning from offers carrying both codes.
with f as (
  select distinct coalesce(trim(f.mask), '') as m, coalesce(trim(f.id1), '') as i1, coalesce(trim(f.id2), '') as i2, c.idrival
  from rivalformats f join rivalconnections c on c.kodpost = f.kodpost),
learned as (
  select distinct p.id, o.extcode, f.idrival
  from offers o
  join f on f.m = coalesce(trim(o.mask), '') and f.i1 = coalesce(trim(o.id1), '') and f.i2 = coalesce(trim(o.id2), '')
  join db1_product p on p.code = o.code
  where o.extcode is not null and trim(o.extcode) <> '')
select r.id, r.extcode, r.idrival, r.lastupd from rivalcodes r
where not exists (select 1 from learned l where l.id = r.id and l.extcode = r.extcode and l.idrival = r.idrival)
union all
select id, extcode, idrival, timestamptz '2027-01-01 00:00:00+00' from learned
