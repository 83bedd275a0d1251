"""Foreign-code crosswalks: translating competitor and platform codes to
catalogue products, and auditing the crosswalks themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.components import connected_components
from pricelens.operators.dims import bounded_broadcast, keys_of_platform


def resolve_through_source(df: DataFrame, links: DataFrame, rivalcodes: DataFrame, products: DataFrame) -> DataFrame:
    """Translate ``extcode`` of rows that already carry their source ``kodpost``:
    the source's competitor, the crosswalk by ``(idrival, extcode)`` compared
    exactly, then the catalogue. Misses drop out and several hits fan out; the
    output adds ``idrival, product_id`` and the product's code as ``_p_code``.
    Where rows and crosswalk both have a ``tenant``, it must match too."""
    l = bounded_broadcast(links.select("kodpost", "idrival"))
    with_rival = df.join(l, "kodpost", "inner")
    by = [c for c in ("tenant",) if c in df.columns and c in rivalcodes.columns]
    rc = rivalcodes.select(*by, "extcode", "idrival", F.col("id").alias("product_id"))
    hits = with_rival.join(rc, [*by, "extcode", "idrival"], "inner")
    prod = products.select(F.col("id").alias("_p_id"), F.col("code").alias("_p_code"))
    out = hits.join(prod, hits["product_id"] == prod["_p_id"], "inner")
    return out.drop("_p_id")


def resolve_rival_codes(df: DataFrame, formats: DataFrame, links: DataFrame, rivalcodes: DataFrame,
                        products: DataFrame, match_id1: bool) -> DataFrame:
    """Translate ``extcode`` through the competitor of the row's source.

    Sources are configuration rows with the row's ``mask`` (and, when
    ``match_id1``, the same ``id1`` exactly); see :func:`resolve_through_source`.
    """
    keys = ["mask", "id1"] if match_id1 else ["mask"]
    f = bounded_broadcast(formats.select(*[F.col(k).alias(f"_f_{k}") for k in keys], "kodpost"))
    cond = None
    for k in keys:
        c = df[k] == f[f"_f_{k}"]
        cond = c if cond is None else cond & c
    sourced = df.join(f, cond, "inner").drop(*[f"_f_{k}" for k in keys])
    return resolve_through_source(sourced, links, rivalcodes, products)


def resolve_extcodes(offers: DataFrame, formats: DataFrame, links: DataFrame, rivalcodes: DataFrame,
                     products: DataFrame) -> DataFrame:
    """Distinct translations ``(mask, id1, extcode, idrival, product_id, code)``
    of staged competitor codes. Sources share the offer's mask and its ``id1``
    (null matching null); nothing is trimmed."""
    staged = offers.where(F.col("extcode").isNotNull()).select("mask", "id1", "extcode").distinct()
    f = formats.select(F.col("mask").alias("_f_mask"), F.col("id1").alias("_f_id1"), "kodpost")
    comp = bounded_broadcast(f.join(links.select("kodpost", "idrival"), "kodpost", "inner").drop("kodpost").distinct())
    cond = (staged["mask"] == comp["_f_mask"]) & staged["id1"].eqNullSafe(comp["_f_id1"])
    with_rival = staged.join(comp, cond, "inner").select("mask", "id1", "extcode", "idrival").distinct()
    rc = rivalcodes.select("extcode", "idrival", F.col("id").alias("product_id")).distinct()
    hits = with_rival.join(rc, ["extcode", "idrival"], "inner")
    prod = products.select(F.col("id").alias("product_id"), "code")
    return hits.join(prod, "product_id", "inner").select(
        "mask", "id1", "extcode", "idrival", "product_id", "code"
    ).distinct()


def resolve_platform_keys(offers: DataFrame, platforms: DataFrame, platformcodes: DataFrame,
                          products: DataFrame, platform_name: str) -> DataFrame:
    """Distinct translations ``(ext_prodid, ext_mfid, product_id, code)`` of
    staged platform product and maker ids through the named platform."""
    staged = (
        offers.where(F.col("product_id").isNotNull() & F.col("producer_id").isNotNull())
        .select(F.col("product_id").alias("ext_prodid"), F.col("producer_id").alias("ext_mfid"))
        .distinct()
    )
    pc = keys_of_platform(platformcodes, platforms, platform_name).select("ext_prodid", "ext_mfid", F.col("id").alias("product_id"))
    prod = products.select(F.col("id").alias("product_id"), "code")
    return (
        staged.join(pc, ["ext_prodid", "ext_mfid"], "inner")
        .join(prod, "product_id", "inner")
        .select("ext_prodid", "ext_mfid", "product_id", "code")
        .distinct()
    )


def crosswalk_fanout(rivalcodes: DataFrame) -> DataFrame:
    """Competitor codes mapped to more than one product: ``idrival, extcode,
    products, ids`` (ascending) and ``last``, the latest confirmation."""
    per_id = rivalcodes.groupBy("idrival", "extcode", "id").agg(F.max("lastupd").alias("lastupd"))
    return (
        per_id.groupBy("idrival", "extcode")
        .agg(
            F.count("id").alias("products"),
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.max("lastupd").alias("last"),
        )
        .where(F.col("products") > 1)
    )


def stale_rival_codes(rivalcodes: DataFrame, rivals: DataFrame, now: dt.datetime, max_age_days: int = 365) -> DataFrame:
    """Crosswalk rows never confirmed, or not within ``max_age_days`` of ``now``."""
    cutoff = now - dt.timedelta(days=max_age_days)
    names = bounded_broadcast(rivals.select("idrival", "namerival"))
    stale = rivalcodes.where(F.col("lastupd").isNull() | (F.col("lastupd") < F.lit(cutoff)))
    return stale.join(names, "idrival", "left").select("id", "extcode", "idrival", "namerival", "lastupd")


def _memberships(rivalcodes: DataFrame, platformcodes: DataFrame) -> DataFrame:
    """Product-to-shared-key memberships ``(id, kind, k1, k2, k3)``."""
    r = rivalcodes.select(
        "id", F.lit(0).alias("kind"), F.col("idrival").alias("k1"),
        F.col("extcode").alias("k2"), F.lit(None).cast("string").alias("k3"),
    )
    p = platformcodes.select(
        "id", F.lit(1).alias("kind"), F.col("pid").alias("k1"),
        F.col("ext_prodid").alias("k2"), F.col("ext_mfid").alias("k3"),
    )
    return r.unionByName(p).distinct()


def crosswalk_clusters(rivalcodes: DataFrame, platformcodes: DataFrame) -> DataFrame:
    """Connected components of products tied by shared foreign keys.

    No product pairs are ever emitted: every key links its products to the
    smallest of them, found by a partially aggregated ``min`` that a hot key
    cannot overload, and the star-shaped graph is then contracted. Output:
    ``id, cluster`` (the smallest id of the component), ``size``.
    """
    member = _memberships(rivalcodes, platformcodes).select("id", F.struct("kind", "k1", "k2", "k3").alias("key"))
    least = member.groupBy("key").agg(F.min("id").alias("v"))
    links = member.join(least, "key").select(F.col("id").alias("u"), "v")
    labels = connected_components(links).toDF("id", "label")
    sizes = labels.groupBy("label").agg(F.count("id").alias("size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("cluster"), "size")
