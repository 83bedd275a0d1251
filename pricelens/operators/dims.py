"""Catalogue and configuration lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.tables import BARCODE_CLASS, BARCODE_TYPE, GOODS

# Configuration tables (formats, connections, competitors, platforms) hold a
# few dozen rows; broadcasting them is safe only up to this many rows, and the
# count is checked before every broadcast.
CONFIG_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = CONFIG_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when a count proves it has at most ``max_rows`` rows.

    Larger inputs are returned as they are, so the optimizer falls back to a
    shuffle join instead of shipping an unbounded table to every executor.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def goods(products: DataFrame) -> DataFrame:
    """Catalogue goods (class = type = goods); the filter reaches the Parquet scan."""
    return products.where((F.col("class") == GOODS) & (F.col("type") == GOODS))


def barcodes(products: DataFrame) -> DataFrame:
    """Catalogue barcodes (barcode class and type)."""
    return products.where((F.col("class") == BARCODE_CLASS) & (F.col("type") == BARCODE_TYPE))


def goods_with_cost(products: DataFrame, costs: DataFrame) -> DataFrame:
    """Goods with their optional cost: ``id, code, cost`` (cost null when absent)."""
    c = costs.select(F.col("id").alias("cost_id"), F.col("svss").alias("cost"))
    g = goods(products).select("id", "code")
    return g.join(c, g["id"] == c["cost_id"], "left").select("id", "code", "cost")


def barcode_parents(products: DataFrame) -> DataFrame:
    """Every barcode whose parent id exists in the catalogue (any class):
    ``barcode_id, barcode, parent_id, parent_code``."""
    b = barcodes(products).select(
        F.col("id").alias("barcode_id"), F.col("code").alias("barcode"), F.col("pid").alias("parent_id")
    )
    p = products.select(F.col("id").alias("pid_"), F.col("code").alias("parent_code"))
    return b.join(p, b["parent_id"] == p["pid_"], "inner").select(
        "barcode_id", "barcode", "parent_id", "parent_code"
    )


def platforms_named(platforms: DataFrame, name: str) -> DataFrame:
    """``pid`` of the platforms whose lower-cased name equals ``name`` exactly (no trimming), with that name as ``platform``."""
    return bounded_broadcast(platforms.select(F.col("id").alias("pid"), F.lower("name").alias("platform")).where(F.col("platform") == name).distinct())


def on_platform(keys: DataFrame, platforms: DataFrame, name: str) -> DataFrame:
    """Learned keys with the ``pid`` of the platform they belong to (each, if several have the name).

    The ids are read once like a scalar subquery; only a list beyond any configuration's size is joined."""
    named = platforms_named(platforms, name)
    ids = [r["pid"] for r in named.limit(CONFIG_ROW_LIMIT + 1).collect()]
    if len(ids) > CONFIG_ROW_LIMIT:
        return keys.withColumn("platform", F.lit(name)).join(named, "platform", "inner").drop("platform")
    return keys.select("*", F.explode(F.array(*map(F.lit, sorted(ids))).cast("array<bigint>")).alias("pid"))


def keys_of_platform(platformcodes: DataFrame, platforms: DataFrame, name: str) -> DataFrame:
    """The rows of a crosswalk that belong to the named platform."""
    return platformcodes.join(platforms_named(platforms, name), "pid", "left_semi")
