-- Translations of staged competitor codes through each source's competitor.
select distinct o.mask, o.id1, o.extcode, c.idrival, r.id as product_id, p.code
from (select distinct mask, id1, extcode from offers where extcode is not null) o
join rivalformats f on f.mask = o.mask and f.id1 is not distinct from o.id1
join rivalconnections c on c.kodpost = f.kodpost
join rivalcodes r on r.idrival = c.idrival and r.extcode = o.extcode
join db1_product p on p.id = r.id
