-- Connected components of products tied by shared competitor or platform keys.
with recursive member as (
  select distinct id, 'r' || idrival || chr(1) || extcode as k from rivalcodes
  union
  select distinct id, 'p' || pid || chr(1) || ext_prodid || chr(1) || ext_mfid from platformcodes
), edge as (
  select distinct a.id as a, b.id as b from member a join member b on a.k = b.k
), reach(id, other) as (
  select a, b from edge
  union
  select r.id, e.b from reach r join edge e on e.a = r.other
), comp as (
  select id, min(other) as cluster from reach group by id
)
select c.id, c.cluster, count(*) over (partition by c.cluster) as size from comp c
