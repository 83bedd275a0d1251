-- Set-aside staged rows per mask and reason.
select mask, reason, count(*) as rows, count(distinct code) as codes, min(dateprice) as first_seen,
  max(dateprice) as last_seen
from (JOB quarantine_offers) q
group by mask, reason
