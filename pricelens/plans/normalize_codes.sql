-- Distinct staged own codes in catalogue form.
with s as (select distinct code as raw, regexp_replace(code, '^\s+|\s+$', '', 'g') as st from offers where code is not null),
c as (select raw, st, split_part(split_part(st, '_', 1), '.', 1) as cut from s)
select raw, case
  when st = '' or contains(st, ' ') then null
  when length(cut) < 6 then lpad(cut, 6, '0')
  when length(cut) > 6 and starts_with(cut, '999') then replace(cut, '999', '')
  when length(cut) > 6 and starts_with(cut, '92') then replace(cut, '92', '2-')
  else cut end as code
from c
