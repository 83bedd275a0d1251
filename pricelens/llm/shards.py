"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass scatters the records evenly over buckets that fit into memory. The
second shuffles each bucket by itself (Fisher-Yates) and deals the result out to
the shards in turn. Every order of the records is equally likely, no task holds more
than one bucket, and the numbers of records of any two shards differ by one at most.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from pricelens.operators.dims import bounded_broadcast
from pricelens.plans.store import materialize

BUCKET_BYTES = 32 << 20
BUCKET_ROWS = 100_000


def _shuffler(seed: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def shuffle(key: tuple, bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("row")  # the order of arrival differs from run to run
        order = np.random.default_rng([seed, key[0].as_py()]).permutation(bucket.num_rows)
        place = pa.array(np.arange(bucket.num_rows) + bucket["offset"][0].as_py(), pa.int64())
        return pa.table({"record": bucket["record"].take(pa.array(order)), "place": place})

    return shuffle


def shuffle_records(records: DataFrame, n_shards: int, seed: int = 42, size: str | None = None) -> DataFrame:
    """Give every record a ``shard`` (from 0) and a ``slot`` in it (gapless, from 0).

    Returns ``record`` (a struct of all input columns), ``shard`` and ``slot``. ``size`` names a
    column with a record's bytes, by which buckets are sized; without it they hold
    a fixed number of rows. Records are scattered by their place in the input, not
    by their values, so nulls and repeated rows spread like all others. The same
    input and seed give the same order. An empty table gives an empty result.
    """
    rows = materialize(records.select(F.struct("*").alias("record"), F.monotonically_increasing_id().alias("row")))
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum(f"record.`{size}`") if size else F.lit(0), F.lit(0))).first()
    buckets = max(1, -(-n // BUCKET_ROWS), -(-total // BUCKET_BYTES))
    scattered = rows.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(buckets)))
    # Buckets go to tasks in their order, so that each task has runs of consecutive slots.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = scattered.groupBy("bucket").count().select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    shape = StructType([rows.schema["record"]]).add("place", LongType())
    return scattered.join(bounded_broadcast(offsets), "bucket").repartitionByRange(buckets, "bucket").groupBy("bucket").applyInArrow(_shuffler(seed), shape).select(
        "record", (F.col("place") % n_shards).cast("int").alias("shard"), F.floor(F.col("place") / n_shards).alias("slot"))


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write the result of ``shuffle_records`` to ``path``, one folder per shard, in order of their slots.

    Each task writes its buckets straight to the shards, a run of consecutive slots to
    each, so the records aren't moved again. A record stays a struct, so its columns may have any names. Shards are
    written once and read often, so they are compressed well.
    """
    shuffled.sortWithinPartitions("shard", "slot").write.option("compression", "zstd").partitionBy("shard").parquet(path)
