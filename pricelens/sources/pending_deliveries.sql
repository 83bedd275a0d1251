-- Deliveries not in a ledger of everything delivered before 2026-12-01.
select path, modified, count(*) as rows
from (select path, modified from feed_lines union all select path, modified from sheet_rows)
where modified >= timestamptz '2026-12-01 00:00:00+00'
group by path, modified
