-- Catalogue goods with their optional cost.
select p.id, p.code, s.svss as cost
from db1_product p left join svss s on s.id = p.id
where p.class = 14745601 and p.type = 14745601
