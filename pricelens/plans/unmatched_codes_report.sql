-- Staged own codes per mask naming no goods.
select mask, code, count(*) as rows, min(dateprice) as first_seen, max(dateprice) as last_seen
from offers o
where code is not null and not exists (
  select 1 from db1_product p where p.class = 14745601 and p.type = 14745601
    and p.code = case when length(o.code) < 6 then lpad(o.code, 6, '0') else o.code end)
group by mask, code
