-- Staged rows delivered more than once.
select code, price, id1, id2, mask, extcode, dateprice, lvl, product_id, producer_id, qnt, path, count(*) as copies
from offers group by all having count(*) > 1
