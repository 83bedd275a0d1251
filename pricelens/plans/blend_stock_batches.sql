-- Stock history after two batches split by quantity parity, blended by integer half-sum.
with j as (
  select o.dateprice as date, c.idrival, c.idrivalfilial, o.product_id as af_prodid, o.producer_id as af_mfid, o.qnt
  from offers o
  join rivalformats f on f.mask = o.mask and f.id1 = o.id1 and f.id2 = o.id2
  join rivalconnections c on c.kodpost = f.kodpost
  where o.product_id is not null and o.producer_id is not null
), a as (
  select date, idrival, idrivalfilial, af_prodid, af_mfid, cast(round(avg(cast(qnt as decimal(18,6))), 0) as integer) as stock
  from j where qnt is null or qnt % 2 = 0 group by all
), b as (
  select date, idrival, idrivalfilial, af_prodid, af_mfid, cast(round(avg(cast(qnt as decimal(18,6))), 0) as integer) as stock
  from j where qnt % 2 <> 0 group by all
)
select coalesce(a.date, b.date) as date, coalesce(a.idrival, b.idrival) as idrival,
  coalesce(a.idrivalfilial, b.idrivalfilial) as idrivalfilial, coalesce(a.af_prodid, b.af_prodid) as af_prodid,
  coalesce(a.af_mfid, b.af_mfid) as af_mfid,
  case when a.date is not null and b.date is not null then cast((cast(a.stock as bigint) + cast(b.stock as bigint)) // 2 as integer)
       when a.date is not null then a.stock else b.stock end as stock
from a full join b using (date, idrival, idrivalfilial, af_prodid, af_mfid)
