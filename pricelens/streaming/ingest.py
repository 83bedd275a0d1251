"""Consume delivered files once from a drop folder as a stream.

Each micro-batch is one run: its text files become delivered lines, its
workbooks sheet rows and its DBF files records; mapping workbooks update the
competitor crosswalk, every feed stages offers, and publishing folds the
batch into durable tables under ``store`` (see
:func:`pricelens.plans.run.commit_run`). A batch that stopped half-way is run again by Spark
and reads the tables as they were before it, so the result is the same. Files that cannot be decoded are
reported in ``offers_rejected``.

Spark's file source never re-reads a path and skips old files by default;
``maxFileAge`` is lifted, and every delivery is expected in its own dated
subfolder. Processed files are moved to ``archive`` by the source itself.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.operators.dims import bounded_broadcast
from pricelens.plans import run
from pricelens.plans.store import materialize
from pricelens.plans.stored_runs import run_stored
from pricelens.sources import dbf, dbf_feeds, workbooks
from pricelens.sources.routing import route_files

# Code pages of delivered text by routed format; others use DEFAULT_CHARSET.
TEXT_CHARSETS = {"april_krdcsv": "UTF-8"}
DEFAULT_CHARSET = "windows-1251"
WORKBOOK_SUFFIX = r"(?i)\.xlsx?$"

DBF_SUFFIX = r"(?i)\.dbf$"
# Fields, code page (None: the one that the file names) and record columns of the DBF layouts.
DBF_LAYOUTS = {
    "unico": (dbf_feeds.UNICO_SCHEMA, dbf_feeds.UNICO_ENCODING, dbf_feeds.UNICO_COLUMNS),
    "sklit_client": (dbf_feeds.SKLIT_SCHEMA, None, dbf_feeds.SKLIT_COLUMNS),
}


def delivered_path(path, drop_name: str):
    """A file URI as ``<drop>/<date>/<entry>...``: the part from the last
    folder named ``drop_name`` on."""
    marker = f"/{drop_name}/"
    return F.concat(F.lit(drop_name + "/"), F.substring_index(path, marker, -1))


def text_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """Lines of text files as ``(uri, line_no, content)``, the content still in bytes.

    Large files are read in splits by several tasks: each line's number is its place in its split plus the
    lines of the splits before it. A final line break does not make an extra line.
    """
    # The metadata column escapes some characters of a path as in urls.
    uri = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("lineSep", "\n").text(files).select(
        uri.alias("uri"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("id"), F.col("value").cast("binary").alias("content"))
    # Ids grow by one from line to line within a split.
    splits = lines.groupBy("uri", "start").agg(F.count("id").alias("n"), F.min("id").alias("first"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("uri").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = bounded_broadcast(materialize(splits.select("uri", "start", (before - F.col("first")).alias("offset"))))
    return lines.join(offsets, ["uri", "start"]).select("uri", (F.col("id") + F.col("offset")).cast("int").alias("line_no"), "content")


def decode_lines(lines: DataFrame, routed: DataFrame) -> DataFrame:
    """Delivered lines ``(path, modified, line_no, line)``, decoded with the code page of their routed format."""
    text = F.decode("content", DEFAULT_CHARSET)
    for fmt, charset in TEXT_CHARSETS.items():
        text = F.when(F.col("format") == fmt, F.decode("content", charset)).otherwise(text)
    return lines.join(routed.select("path", "modified", "format"), ["path", "modified"], "left").select(
        "path", "modified", "line_no", F.regexp_replace(text, r"\r$", "").alias("line"))


def read_deliveries(files: DataFrame, base: run.Store) -> tuple[run.Deliveries, DataFrame]:
    """Rows of delivered files (``uri, path, modified, content``), and workbooks that cannot be decoded as rejects."""
    spark = files.sparkSession
    routed = materialize(route_files(files.select("path", "modified"), base.formats))
    encoded = files.withColumn("modificationTime", F.col("modified"))
    # Decoded once and written: every workbook feed reads these rows, and decoding runs Python.
    sheets = materialize(workbooks.decode_files(encoded.where(F.col("path").rlike(WORKBOOK_SUFFIX))))
    records = {}
    for fmt, (schema, charset, columns) in DBF_LAYOUTS.items():
        own = encoded.where(F.col("path").rlike(DBF_SUFFIX)).join(routed.where(F.col("format") == fmt), ["path", "modified"], "left_semi")
        records[fmt] = materialize(dbf_feeds.records(dbf.decode_files(own, schema, charset), columns))
    texts = files.where(~F.col("path").rlike(f"{WORKBOOK_SUFFIX}|{DBF_SUFFIX}")).select("uri", "path", "modified")
    names = [r["uri"] for r in texts.select("uri").collect()]  # the files of one batch
    lines = spark.createDataFrame([], "path string, modified timestamp, line_no int, line string")
    if names:
        lines = materialize(decode_lines(text_lines(spark, names).join(texts, "uri"), routed))
    unreadable = workbooks.decode_errors(sheets).join(routed.select("path", "modified", "format"), ["path", "modified"], "left").select(
        "path", "modified", "format", F.lit(None).cast("int").alias("sheet_idx"), F.lit(None).cast("int").alias("row"), F.col("error").alias("reason"))
    return run.Deliveries(lines, workbooks.sheet_rows(sheets), records), unreadable


def process_batch(files: DataFrame, batch_id: int, store: str, base: run.Store, settings: run.Settings,
                  drop_name: str) -> None:
    """One run over the files of a micro-batch; see the module docstring."""
    files = files.select(
        F.col("path").alias("uri"), delivered_path(F.col("path"), drop_name).alias("path"),
        F.col("modificationTime").alias("modified"), "content",
    ).persist()
    delivered, unreadable = read_deliveries(files, base)
    result = run_stored(delivered, base, settings, store, str(batch_id))
    run.commit_run(replace(result, rejects=result.rejects.unionByName(unreadable)), store, str(batch_id), settings.now)
    files.unpersist()


def start_ingest_stream(spark: SparkSession, drop_folder: str, store: str, checkpoint: str, archive: str,
                        base: run.Store, settings: run.Settings, drop_name: str = "drop",
                        available_now: bool = True):
    """Start consuming ``drop_folder``; progress lives in ``checkpoint`` and
    processed files move under ``archive``.

    Turns on Spark's legacy charsets for the session, without which files in
    Windows code pages cannot be decoded."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
        .option("cleanSource", "archive")
        .option("sourceArchiveDir", archive)
        .load(drop_folder)
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, store, base, settings, drop_name)

    writer = files.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def run_date_now() -> tuple[dt.date, dt.datetime]:
    """Today's run date and time stamp, in UTC."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return now.date(), now
