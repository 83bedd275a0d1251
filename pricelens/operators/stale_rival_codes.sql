-- Competitor code mappings not confirmed within a year of the run.
select r.id, r.extcode, r.idrival, n.namerival, r.lastupd
from rivalcodes r left join rivalnames n on n.idrival = r.idrival
where r.lastupd is null or r.lastupd < timestamptz '2026-01-01 00:00:00+00'
