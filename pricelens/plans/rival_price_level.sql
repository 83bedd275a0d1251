with own as (
  select c.idrival, h.product_id, h.dateprice, min(h.price) as price
  from prices_storage h join rivalconnections c on c.kodpost = h.kodpost where h.price > 0 group by all
), pairs as (
  select a.idrival, a.dateprice, a.product_id, a.price, min(b.price) as other
  from own a join own b on b.product_id = a.product_id and b.dateprice = a.dateprice and b.idrival <> a.idrival group by all
)
select idrival, cast(date_trunc('month', dateprice) as date) as month, count(*) as comparisons,
  count(*) filter (where price < other) as cheaper, 100 * exp(avg(ln(cast(price as double) / cast(other as double)))) as level
from pairs group by all
