"""Mapping staged source discriminators ``(mask, id1, id2)`` to configured sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.cleaning import source_key
from pricelens.operators.dims import bounded_broadcast

SOURCE_KEYS = ["mask", "id1", "id2"]


def lenient_source_keys(df: DataFrame) -> DataFrame:
    """Add ``_k_mask, _k_id1, _k_id2``: spaces trimmed, null read as ''."""
    return df.select("*", *[source_key(c).alias(f"_k_{c}") for c in SOURCE_KEYS])


def lenient_formats(formats: DataFrame) -> DataFrame:
    """Distinct lenient keys of the configuration with their ``kodpost``.

    Repeated configuration rows collapse here, so they never repeat matches.
    """
    return bounded_broadcast(
        formats.select(*[source_key(c).alias(f"_k_{c}") for c in SOURCE_KEYS], "kodpost").distinct()
    )


def join_source_lenient(df: DataFrame, formats: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``kodpost`` to rows whose trimmed, null-as-'' ``(mask, id1, id2)``
    equals a configuration row's; one output row per distinct matched source."""
    keys = [f"_k_{c}" for c in SOURCE_KEYS]
    out = lenient_source_keys(df).join(lenient_formats(formats), keys, how)
    return out.drop(*keys)


def join_source_exact(df: DataFrame, formats: DataFrame, links: DataFrame) -> DataFrame:
    """Exact join on ``(mask, id1, id2)`` (nulls never match), then by ``kodpost``
    to ``idrival`` and ``idrivalfilial``. Every join result counts."""
    f = bounded_broadcast(
        formats.select(
            F.col("mask").alias("_f_mask"), F.col("id1").alias("_f_id1"),
            F.col("id2").alias("_f_id2"), "kodpost",
        )
    )
    l = bounded_broadcast(links.select("kodpost", "idrival", "idrivalfilial"))
    cond = (df["mask"] == f["_f_mask"]) & (df["id1"] == f["_f_id1"]) & (df["id2"] == f["_f_id2"])
    return df.join(f, cond, "inner").drop("_f_mask", "_f_id1", "_f_id2").join(l, "kodpost", "inner")


def source_competitors(formats: DataFrame, links: DataFrame) -> DataFrame:
    """Lenient source keys with the competitor of each configured source:
    ``_k_mask, _k_id1, _k_id2, kodpost, idrival`` (distinct)."""
    f = formats.select(*[source_key(c).alias(f"_k_{c}") for c in SOURCE_KEYS], "kodpost")
    l = links.select("kodpost", "idrival")
    return bounded_broadcast(f.join(l, "kodpost", "inner").distinct())
