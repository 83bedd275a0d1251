-- Mean stock per day, competitor, branch and platform product and maker of one batch.
select o.dateprice as date, c.idrival, c.idrivalfilial, o.product_id as af_prodid, o.producer_id as af_mfid,
  cast(round(avg(cast(o.qnt as decimal(18,6))), 0) as integer) as stock
from offers o
join rivalformats f on f.mask = o.mask and f.id1 = o.id1 and f.id2 = o.id2
join rivalconnections c on c.kodpost = f.kodpost
where o.product_id is not null and o.producer_id is not null
group by all
