"""Durable tables on a shared file system.

Parquet tables have no MERGE, so a merged state is first materialised with a
reliable ``checkpoint()`` (in the shared ``spark.checkpoint.dir``) to cut its
lineage to the files it read, and only then written over the partitions the
batch touched. A job that dies half-way leaves the previous partitions in
place; rerunning the batch recomputes the same rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pricelens.operators.merge import merge_blend, merge_changes
from pricelens.session import checkpoint_dir
from pricelens.tables import STOCK_KEY, tenant_keys


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when none exists yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Cut lineage: write ``df`` once as Parquet into a new folder under the
    shared checkpoint folder and read it back.

    Unlike ``checkpoint()``, which computes an unpersisted input a second
    time to save it, the rows are computed exactly once; a lost executor
    afterwards costs a re-read of the files, not a recomputation. ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/materialized/{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace only the ``partition`` values present in ``df`` (dynamic overwrite).

    ``df`` must not read ``path`` any more: callers pass a materialised frame. The rows of a value are
    gathered first, in pieces of even size, so that not every task writes a file for every value.
    """
    (
        df.hint("rebalance", F.col(partition)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def append_ledger(spark: SparkSession, path: str, batch_id: str, kind: str, when: dt.datetime | None = None) -> None:
    """Record that ``batch_id`` of ``kind`` was applied (written last, after the data)."""
    when = when or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = spark.createDataFrame([(kind, batch_id, when)], "kind string, batch_id string, applied timestamp")
    row.coalesce(1).write.mode("append").parquet(path)


def applied_batches(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Batch ids of ``kind`` already applied, according to the ledger at ``path``."""
    ledger = read_or_empty(spark, path, "kind string, batch_id string, applied timestamp")
    return ledger.where(F.col("kind") == kind).select("batch_id").distinct()


def read_state(initial: DataFrame, path: str, keys: list[str], below: str | None = None) -> DataFrame:
    """A table as batches have left it: ``initial`` with the changes kept under ``path`` by batch, the newest of each key.

    With ``below``, only batches before it count: what that batch read when it first ran, also if
    it has written changes since.
    """
    spark = initial.sparkSession
    kinds = ", ".join(f"{n} {t}" for n, t in initial.dtypes)
    changes = read_or_empty(spark, path, kinds + ", batch string").withColumn("_order", F.col("batch").cast("long"))
    if below is not None:
        changes = changes.where(F.col("_order") < int(below))
    if changes.isEmpty():
        return initial
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*initial.columns), "_order").alias("row")).select("row.*")
    return materialize(merge_changes(initial, newest, keys))


STOCK_SCHEMA = "af_prodid string, af_mfid string, idrival bigint, idrivalfilial bigint, stock int, date date"


def apply_stock_batch(batch_stocks: DataFrame, store_path: str, ledger_path: str, batch_id: str) -> bool:
    """Blend one batch's stock means into the stock history at ``store_path``.

    The blend (integer half-sum) is not idempotent, so the ledger decides:
    a batch id already recorded is skipped and ``False`` returned. Only the
    days the batch touches are rewritten. The blended days are first kept
    beside the history and recorded, so a run that stopped while it replaced
    them is completed from there and never blends its own result again.
    """
    spark = batch_stocks.sparkSession
    recorded = lambda kind: not applied_batches(spark, ledger_path, kind).where(F.col("batch_id") == batch_id).isEmpty()
    if recorded("stocks"):
        return False
    keys = [*tenant_keys(batch_stocks), *STOCK_KEY]
    schema = STOCK_SCHEMA + "".join(f", {k} string" for k in tenant_keys(batch_stocks))
    blended_path = f"{store_path.rstrip('/')}_blended"
    if not recorded("stocks blended"):
        batch = materialize(batch_stocks.select(*keys, "stock"))
        old = read_or_empty(spark, store_path, schema).select(*keys, "stock")
        touched = old.join(batch.select("date").distinct(), "date", "left_semi")
        blended = merge_blend(touched, batch, keys, "stock").withColumn("batch", F.lit(batch_id))
        overwrite_partitions(blended, blended_path, "batch")
        append_ledger(spark, ledger_path, batch_id, "stocks blended")
    blended = read_or_empty(spark, blended_path, schema + ", batch string").where(F.col("batch") == batch_id).drop("batch")
    overwrite_partitions(blended, store_path, "date")
    append_ledger(spark, ledger_path, batch_id, "stocks")
    return True


def record_consumed(deliveries: DataFrame, ledger_path: str, when: dt.datetime, batch_id: str = "") -> None:
    """Append consumed deliveries ``(path, modified)`` to the intake ledger with
    their processing time and batch, unless they are in it; call only after the run's results are written."""
    keys = [*tenant_keys(deliveries), "path", "modified"]
    known = materialize(read_ledger(deliveries.sparkSession, ledger_path, bool(tenant_keys(deliveries))))
    new = deliveries.select(*keys).distinct().join(known, keys, "left_anti")
    new.withColumns({"processed": F.lit(when), "batch": F.lit(batch_id)}).write.mode("append").parquet(ledger_path)


def read_ledger(spark: SparkSession, ledger_path: str, by_tenant: bool = False) -> DataFrame:
    """Deliveries recorded as consumed, with the tenant that consumed them where runs are by tenant."""
    return read_or_empty(spark, ledger_path, "path string, modified timestamp, processed timestamp, batch string" + ", tenant string" * by_tenant)
