-- Translations of staged platform product and maker ids through the main platform.
select distinct o.product_id as ext_prodid, o.producer_id as ext_mfid, pc.id as product_id, p.code
from offers o
join platformcodes pc on pc.ext_prodid = o.product_id and pc.ext_mfid = o.producer_id
  and pc.pid in (select id from platforms where lower(name) = 'аналитфармация')
join db1_product p on p.id = pc.id
where o.product_id is not null and o.producer_id is not null
