"""Deliveries and routing: which delivered file goes to which feed.

A delivery is one ``(path, modified)``: the same path delivered again later is
a new delivery. Paths follow ``<drop>/<date>/<entry>[/<file>]``; the entry
name (a file, or a directory of files) is what masks are matched against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.dims import bounded_broadcast

# 1-based position of the entry name among the path segments.
ENTRY_SEGMENT = 3
# Prefix of code-mapping workbooks, followed by the competitor's name.
MAPPING_PREFIX = "TSK_"


def entry_name(path: Column) -> Column:
    """The delivered entry: the path segment right after ``<drop>/<date>/``."""
    return F.try_element_at(F.split(path, "/"), F.lit(ENTRY_SEGMENT))


def delivery_date(path: Column) -> Column:
    """The date of a delivery: the path segment right before its entry; null if it is none."""
    return F.try_element_at(F.split(path, "/"), F.lit(ENTRY_SEGMENT - 1)).try_cast("date")


def file_name(path: Column) -> Column:
    """Last path segment, extension included."""
    return F.substring_index(path, "/", -1)


def deliveries(*frames: DataFrame) -> DataFrame:
    """Distinct ``(path, modified)`` over the delivered rows of every frame."""
    out = None
    for df in frames:
        d = df.select("path", "modified").distinct()
        out = d if out is None else out.unionByName(d)
    return out.distinct()


def delivery_sizes(*frames: DataFrame) -> DataFrame:
    """Rows per delivery: ``path, modified, rows``."""
    out = None
    for df in frames:
        d = df.groupBy("path", "modified").agg(F.count(F.lit(1)).alias("rows"))
        out = d if out is None else out.unionByName(d)
    return out.groupBy("path", "modified").agg(F.sum("rows").alias("rows"))


def route_mapping_files(dels: DataFrame, rivals: DataFrame) -> DataFrame:
    """Code-mapping workbooks: entry name starting with ``TSK_<competitor name>``
    (name as stored, case ignored). The longest name wins, then the smallest
    competitor id. Output ``path, modified, idrival``."""
    names = bounded_broadcast(
        rivals.select("idrival", F.lower(F.concat(F.lit(MAPPING_PREFIX), "namerival")).alias("_prefix"),
                      F.char_length("namerival").alias("_len"))
    )
    named = dels.select("path", "modified", F.lower(entry_name(F.col("path"))).alias("_entry"))
    # Theta join against a bounded list of competitors.
    hits = named.join(names, F.col("_entry").startswith(F.col("_prefix")), "inner")
    best = hits.groupBy("path", "modified").agg(F.min(F.struct((-F.col("_len")).alias("l"), "idrival")).alias("b"))
    return best.select("path", "modified", F.col("b.idrival").alias("idrival"))


def mask_pattern(mask: Column) -> Column:
    """Case-insensitive regex of a mask: a glob when it holds ``*``, else ``*mask*``.
    ``*`` matches any run and ``?`` one character; everything else is literal."""
    glob = F.when(mask.contains("*"), mask).otherwise(F.concat(F.lit("*"), mask, F.lit("*")))
    quoted = F.replace(F.replace(glob, F.lit("*"), F.lit("\\E.*\\Q")), F.lit("?"), F.lit("\\E.\\Q"))
    return F.concat(F.lit("(?iu)^\\Q"), quoted, F.lit("\\E$"))


def route_files(dels: DataFrame, formats: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """Assign each delivery to one configured ``(mask, format)``.

    Archives (entry name containing ``.zip``) and mapping workbooks are left
    out. When several masks match, the longest mask wins, then the smallest
    mask, then the format. Output ``path, modified, mask, format`` with the
    format lower-cased; unmatched deliveries are absent.
    """
    patterns = bounded_broadcast(
        formats.select("mask", F.lower("format").alias("format")).distinct()
        .withColumn("_re", mask_pattern(F.col("mask")))
    )
    named = dels.select("path", "modified", entry_name(F.col("path")).alias("_entry"))
    named = named.where(~F.col("_entry").contains(".zip"))
    if mapping is not None:
        named = named.join(mapping.select("path", "modified"), ["path", "modified"], "left_anti")
    # Theta join against the bounded list of configured masks.
    hits = named.join(patterns, F.expr("_entry rlike _re"), "inner")
    best = hits.groupBy("path", "modified").agg(
        F.min(F.struct((-F.char_length("mask")).alias("l"), "mask", "format")).alias("b")
    )
    return best.select("path", "modified", F.col("b.mask").alias("mask"), F.col("b.format").alias("format"))


def unrouted(dels: DataFrame, routed: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """Deliveries that match no mask (and are not mapping workbooks); they stay unconsumed."""
    out = dels.join(routed.select("path", "modified"), ["path", "modified"], "left_anti")
    if mapping is not None:
        out = out.join(mapping.select("path", "modified"), ["path", "modified"], "left_anti")
    return out


def pending_deliveries(dels_sizes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deliveries not yet recorded as consumed in the intake ledger, with their rows."""
    return dels_sizes.join(ledger.select("path", "modified"), ["path", "modified"], "left_anti")
