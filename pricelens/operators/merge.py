"""Keyed merges of a batch into durable state.

Each merge is a pure function ``(old, new) -> state``. Parquet has no MERGE,
so callers write the result to a new location (or overwrite only the
partitions the batch touches) after cutting lineage to the old files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.dims import bounded_broadcast

# Distinct days one batch may touch before the scoped merges stop broadcasting
# the list of affected days.
MAX_BATCH_DAYS = 100_000


def merge_least(old: DataFrame, new: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Insert new keys; where a key exists in both keep the lower value
    (nulls ignored). Idempotent and order-independent."""
    cols = keys + [value]
    return (
        old.select(*cols)
        .unionByName(new.select(*cols))
        .groupBy(*keys)
        .agg(F.min(value).alias(value))
    )


def merge_least_by_day(old: DataFrame, new: DataFrame, keys: list[str], value: str, day: str) -> DataFrame:
    """:func:`merge_least` that shuffles only the history of days present in the
    batch; other days pass through untouched. With history partitioned by
    ``day`` on disk the semi join prunes the scan to the touched partitions."""
    cols = keys + [value]
    days = bounded_broadcast(new.select(day).distinct(), MAX_BATCH_DAYS)
    touched = old.select(*cols).join(days, day, "left_semi")
    untouched = old.select(*cols).join(days, day, "left_anti")
    return merge_least(touched, new, keys, value).select(*cols).unionByName(untouched)


def merge_blend(old: DataFrame, new: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Insert new keys; a key in both stores ``(old + new) div 2`` (fraction
    dropped, null if either is null). Not idempotent: callers must record
    applied batches so a replay is not blended twice."""
    o = old.select(*keys, F.col(value).alias("_old"), F.lit(True).alias("_in_old"))
    n = new.select(*keys, F.col(value).alias("_new"), F.lit(True).alias("_in_new"))
    j = o.join(n, keys, "full")
    in_old = F.col("_in_old").isNotNull()
    in_new = F.col("_in_new").isNotNull()
    # Integer division truncates the half-sum toward zero.
    half_sum = F.expr("(cast(_old as bigint) + cast(_new as bigint)) div 2")
    out = F.when(in_old & in_new, half_sum).when(in_old, F.col("_old")).otherwise(F.col("_new"))
    dtype = dict(old.dtypes).get(value, "int")
    return j.select(*keys, out.cast(dtype).alias(value))


def merge_touch(old: DataFrame, new: DataFrame, keys: list[str], now, stamp: str = "lastupd") -> DataFrame:
    """Upsert by key: learned keys get ``stamp = now`` whether new or already
    present; untouched old rows keep theirs. ``new`` holds keys only."""
    now_col = now if isinstance(now, Column) else F.lit(now)
    ts_type = dict(old.dtypes).get(stamp, "timestamp")
    learned = new.select(*keys).distinct()
    kept = old.select(*keys, stamp).join(learned, keys, "left_anti")
    stamped = learned.select(*keys, now_col.cast(ts_type).alias(stamp))
    return kept.unionByName(stamped)


def merge_insert_new(old: DataFrame, new: DataFrame, keys: list[str], default: Column | None = None, stamp: str = "lastupd") -> DataFrame:
    """Insert only unseen keys (stamped with ``default``); existing rows are unchanged."""
    ts_type = dict(old.dtypes).get(stamp, "timestamp")
    fresh = new.select(*keys).distinct().join(old.select(*keys), keys, "left_anti")
    d = default if default is not None else F.lit(None)
    return old.select(*keys, stamp).unionByName(fresh.select(*keys, d.cast(ts_type).alias(stamp)))


def merge_advance(old: DataFrame, new: DataFrame, keys: list[str], stamp: str) -> DataFrame:
    """Move ``stamp`` forward (or fill a null) for keys in ``new``; never inserts."""
    n = new.select(*keys, F.col(stamp).alias("_new_stamp"))
    j = old.join(n, keys, "left")
    moved = F.when(
        F.col("_new_stamp").isNotNull() & (F.col(stamp).isNull() | (F.col(stamp) < F.col("_new_stamp"))),
        F.col("_new_stamp"),
    ).otherwise(F.col(stamp))
    return j.select(*[moved.alias(stamp) if c == stamp else F.col(c) for c in old.columns])


def weigh_learned(old: DataFrame, learned: DataFrame, keys: list[str], now: Column, stamp: str = "lastupd") -> DataFrame:
    """Old and learned keys in one pass, each learned one by its own policy: known keys whose ``touch`` is true in any
    learned row get ``now``, other known keys keep their stamp (null included), new keys get ``now``. ``changed`` tells
    which rows differ from ``old``. Neither the order nor the repetition of learned keys matters, and no known key is lost."""
    kind = dict(old.dtypes)[stamp]
    known = old.select(*keys, F.col(stamp).alias("_old"), F.lit(True).alias("_known"), F.lit(False).alias("_touch"))
    found = learned.select(*keys, F.lit(None).cast(kind).alias("_old"), F.lit(False).alias("_known"), F.col("touch").alias("_touch"))
    merged = known.unionByName(found).groupBy(*keys).agg(F.max("_old").alias("_old"), F.max("_known").alias("_known"), F.max("_touch").alias("_touch"))
    changed = ~F.col("_known") | F.col("_touch")
    return merged.select(*keys, F.when(changed, now.cast(kind)).otherwise(F.col("_old")).alias(stamp), changed.alias("changed"))


def merge_changes(old: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """``old`` with the rows of ``changes`` in place of those with the same key, or added."""
    return old.join(changes.select(*keys), keys, "left_anti").unionByName(changes.select(*old.columns))
