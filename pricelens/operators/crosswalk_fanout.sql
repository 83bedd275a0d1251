-- Competitor codes the crosswalk maps to more than one product.
select idrival, extcode, count(distinct id) as products, list_sort(list(distinct id)) as ids, max(lastupd) as last
from rivalcodes group by idrival, extcode having count(distinct id) > 1
