"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Texts are equal when they are identical without whitespace. Two texts can only be
equal if their lengths and the hashes of their first characters agree, so one
cheap aggregation clears most documents; full contents are digested and compared
only inside the groups that survive it. Only hashes and ids are shuffled, never
texts, and every grouping is an aggregation with map-side partial results, so a
text that makes up a third of the corpus is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.text import without_whitespace
from pricelens.operators.dims import bounded_broadcast
from pricelens.plans.store import materialize

PREFIX_CHARS = 200

# Surviving groups (two longs each) are broadcast up to this many; beyond it every
# text is digested during the scan, so that texts still need no shuffle.
BROADCAST_GROUPS = 500_000


def _repeated(marks: DataFrame) -> DataFrame:
    """``(size, head)`` pairs that more than one row has."""
    return marks.groupBy("size", "head").count().where("count > 1").select("size", "head")


def mark_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", digest_all: bool = False) -> DataFrame:
    """Group equal texts and choose the row that stays.

    Of each group the row with the most characters in the original text stays,
    then the one with the smallest id (null ids last), then any one of fully
    repeated rows. Returns, for each input row: ``doc_id``, ``text_hash`` (XXH64 of the
    original text, which with the id finds the row again), ``keep_id``,
    ``group_size``, ``kept`` and ``digest``, the SHA-256 of the text without whitespace.
    ``digest`` is null for texts already known to be unique, unless ``digest_all``
    asks for it; then the one pass that digests everything also finds the groups.
    Null texts count as empty, and all empty texts are equal.
    """
    bare = without_whitespace(F.col(text))
    marks = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.length(text), F.lit(0)).alias("chars"),
        F.xxhash64(text).alias("text_hash"), bare.alias("bare"),
    ).select(
        "*", F.length("bare").alias("size"), F.xxhash64(F.substring("bare", 1, PREFIX_CHARS)).alias("head"))
    digest = F.unhex(F.sha2("bare", 256))
    if not digest_all:
        suspects = materialize(_repeated(marks))
        digest_all = suspects.count() > BROADCAST_GROUPS
        if not digest_all:
            suspects = F.broadcast(suspects.withColumn("suspect", F.lit(True)))
            marks = marks.join(suspects, ["size", "head"], "left")
            digest = F.when(F.col("suspect"), digest)
    # Written once: row numbers stay the same however often the rows are read.
    rows = materialize(marks.select(
        "doc_id", "chars", "text_hash", "size", "head", digest.alias("digest"), F.monotonically_increasing_id().alias("row")))
    survivors = rows.where("digest is not null").join(bounded_broadcast(_repeated(rows), BROADCAST_GROUPS), ["size", "head"], "left_semi")
    groups = survivors.groupBy("digest").agg(
        F.count("*").alias("n"),
        F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "row")).alias("first"),
    ).where("n > 1").select("digest", "n", F.col("first.doc_id").alias("first_id"), F.col("first.row").alias("first_row"))
    return rows.join(groups, "digest", "left").select(
        "doc_id", "text_hash",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("first_row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("digest"),
    )


def select_rows(docs: DataFrame, chosen: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` named by ``(doc_id, text_hash)`` in ``chosen``, one for each pair.

    Fully repeated rows share a pair, so one of them comes back.
    """
    keys = chosen.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct()
    packed = docs.select(F.struct("*").alias("doc"), F.xxhash64(text).alias("hash"), F.col(doc_id).alias("id"))
    same = (packed["hash"] == keys["hash"]) & packed["id"].eqNullSafe(keys["id"])
    return packed.join(keys, same, "left_semi").dropDuplicates(["hash", "id"]).select("doc.*")
