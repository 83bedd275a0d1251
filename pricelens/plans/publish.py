"""Publishing jobs: fold one batch of staged offers into durable tables.

Each job is a pure function of the batch and the old state, so it can run in
batch mode, inside a streaming ``foreachBatch``, or per tenant. Writing the
result is separate (:mod:`pricelens.plans.store`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.cleaning import pad_code
from pricelens.operators.corridor import corridor_accepts
from pricelens.operators.dims import goods_with_cost, on_platform
from pricelens.operators.levels import prefer_level_one
from pricelens.operators.merge import merge_advance, merge_blend, merge_least_by_day, merge_touch
from pricelens.operators.sources import join_source_exact, join_source_lenient, source_competitors
from pricelens.tables import PRICE_KEY, STOCK_KEY, tenant_keys

# Lower-cased names of the trading platforms whose crosswalks feeds learn.
MAIN_PLATFORM = "аналитфармация"
# A batch is a substantial price list of a source above this many distinct codes.
SUBSTANTIAL_CODES = 200

RIVAL_KEY = ["id", "extcode", "idrival"]
PLATFORM_KEY = ["id", "pid", "ext_prodid", "ext_mfid"]


def daily_min_prices(offers: DataFrame, products: DataFrame, costs: DataFrame, formats: DataFrame,
                     within: tuple[str, ...] = (), by: tuple[str, ...] = ()) -> DataFrame:
    """Lowest plausible price per ``(dateprice, kodpost, product_id)`` of one batch.

    Level preference first (before any price check), then the lenient source
    join, then goods by zero-padded code, then the corridor on positive prices.
    The two shuffles are the level step and the final minimum; both aggregate
    partially before shuffling, so a hot product code does not pile up in one
    task. Dimension joins are broadcast when their size allows it.

    ``within`` splits the offers into independent batches (see
    :func:`prefer_level_one`); the minimum is still taken over all of them,
    which equals merging each batch's minimum one after the other. ``by``
    adds columns (such as ``tenant``) to the output key.
    """
    within, by = (tuple(dict.fromkeys([*tenant_keys(offers), *c])) for c in (within, by))
    # Repeated rows cannot change a minimum, so the level union keeps them.
    counted = prefer_level_one(offers, within, distinct=False).where(F.col("price") > 0)
    sourced = join_source_lenient(counted, formats)
    g = goods_with_cost(products, costs).select(F.col("id").alias("product_id"), F.col("code").alias("_gcode"), "cost")
    matched = sourced.join(g, pad_code("code") == g["_gcode"], "inner")
    plausible = matched.where(corridor_accepts(F.col("price"), F.col("cost")))
    return plausible.groupBy(*by, *PRICE_KEY).agg(F.min("price").alias("price"))


def publish_prices(
    offers: DataFrame, products: DataFrame, costs: DataFrame, formats: DataFrame, history: DataFrame
) -> DataFrame:
    """The daily price history after merging one batch: every old row, plus the
    batch minimum per key, keeping the lower price where both exist. Only days
    present in the batch are reshuffled.

    The batch minima (at most one row per key the batch touches) are
    checkpointed to the shared folder once, because the merge reads them
    three times: for the merge itself and for the touched and untouched days.
    """
    from pricelens.plans.store import materialize

    batch = materialize(daily_min_prices(offers, products, costs, formats))
    old = history.select(*PRICE_KEY, F.col("price").cast("decimal(18,2)").alias("price"))
    return merge_least_by_day(old, batch, PRICE_KEY, "price", "dateprice")


def batch_stocks(offers: DataFrame, formats: DataFrame, links: DataFrame) -> DataFrame:
    """Mean stock per day, competitor, branch and platform product and maker.

    Exact source join (no trimming, nulls never match); rows without platform
    ids are dropped; the mean of non-null quantities is rounded half away from
    zero. No price, level or catalogue filter applies.
    """
    joined = join_source_exact(offers, formats, links).where(
        F.col("product_id").isNotNull() & F.col("producer_id").isNotNull()
    )
    return joined.groupBy(
        *tenant_keys(offers),
        F.col("dateprice").alias("date"),
        "idrival",
        "idrivalfilial",
        F.col("product_id").alias("af_prodid"),
        F.col("producer_id").alias("af_mfid"),
    ).agg(F.round(F.avg("qnt"), 0).cast("int").alias("stock"))


def publish_stocks(offers: DataFrame, formats: DataFrame, links: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Stock history after one batch: the batch alone into an empty history,
    or blended into ``history`` (integer half-sum where a key exists in both)."""
    batch = batch_stocks(offers, formats, links)
    if history is None:
        return batch
    return merge_blend(history, batch, STOCK_KEY, "stock")


def learned_rival_keys(offers: DataFrame, products: DataFrame, formats: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct ``(id, extcode, idrival)`` of offers that carry both an own code and a competitor code.

    Own codes match any catalogue row exactly (no padding); the source gives
    the competitor. Extcodes are kept untrimmed; blank ones teach nothing.
    """
    by = tenant_keys(offers)
    keyed = offers.where(F.col("extcode").isNotNull() & (F.trim("extcode") != "")).select(
        *by, "code", "extcode",
        *[F.coalesce(F.trim(c), F.lit("")).alias(f"_k_{c}") for c in ("mask", "id1", "id2")],
    ).distinct()
    comp = source_competitors(formats, links)
    with_rival = keyed.join(comp, ["_k_mask", "_k_id1", "_k_id2"], "inner").select(*by, "code", "extcode", "idrival").distinct()
    return with_rival.join(products.select("id", "code"), "code", "inner").select(*by, *RIVAL_KEY).distinct()


def learn_rival_codes(
    offers: DataFrame,
    products: DataFrame,
    formats: DataFrame,
    links: DataFrame,
    rivalcodes: DataFrame,
    now: dt.datetime,
) -> DataFrame:
    """Competitor code crosswalk after learning from a batch (see :func:`learned_rival_keys`)."""
    keys = [*tenant_keys(offers), *RIVAL_KEY]
    return merge_touch(rivalcodes.select(*keys, "lastupd"), learned_rival_keys(offers, products, formats, links), keys, F.lit(now))


def learned_platform_keys(offers: DataFrame, products: DataFrame, platforms: DataFrame, platform_name: str = MAIN_PLATFORM) -> DataFrame:
    """Distinct ``(id, pid, ext_prodid, ext_mfid)`` of offers whose own code is
    catalogued (any class, exact code) and that carry the platform's product and maker ids."""
    by = tenant_keys(offers)
    carried = (
        offers.where(F.col("product_id").isNotNull() & (F.col("product_id") != "") & F.col("producer_id").isNotNull())
        .select(*by, "code", F.col("product_id").alias("ext_prodid"), F.col("producer_id").alias("ext_mfid"))
        .distinct()
    )
    known = carried.join(products.select("id", "code"), "code", "inner")
    return on_platform(known, platforms, platform_name).select(*by, *PLATFORM_KEY).distinct()


def learn_platform_codes(
    offers: DataFrame,
    products: DataFrame,
    platforms: DataFrame,
    platformcodes: DataFrame,
    now: dt.datetime,
    platform_name: str = MAIN_PLATFORM,
) -> DataFrame:
    """Platform crosswalk after learning from a batch (see :func:`learned_platform_keys`)."""
    keys = [*tenant_keys(offers), *PLATFORM_KEY]
    learned = learned_platform_keys(offers, products, platforms, platform_name)
    return merge_touch(platformcodes.select(*keys, "lastupd"), learned, keys, F.lit(now))


def source_coverage(offers: DataFrame, formats: DataFrame, threshold: int = SUBSTANTIAL_CODES) -> DataFrame:
    """Per configured source reached by the batch: distinct staged codes,
    latest price date, and whether the list is substantial (above ``threshold``).

    Codes are first reduced to distinct ``(mask, id1, id2, code)`` so a hot
    code or source never holds more than its distinct values in one task.
    """
    by = tenant_keys(offers)
    slim = offers.groupBy(*by, "mask", "id1", "id2", "code").agg(F.max("dateprice").alias("dateprice"))
    sourced = join_source_lenient(slim, formats)
    return (
        sourced.groupBy(*by, "kodpost")
        .agg(F.count_distinct("code").alias("codes"), F.max("dateprice").alias("latest"))
        .withColumn("substantial", F.col("codes") > F.lit(threshold))
    )


def approx_source_coverage(offers: DataFrame, formats: DataFrame, rsd: float = 0.01) -> DataFrame:
    """:func:`source_coverage` with a HyperLogLog++ estimate of the distinct
    codes (relative standard deviation ``rsd``) instead of an exact count."""
    sourced = join_source_lenient(offers.select("mask", "id1", "id2", "code", "dateprice"), formats)
    return sourced.groupBy("kodpost").agg(
        F.approx_count_distinct("code", rsd).cast("double").alias("approx_codes"),
        F.max("dateprice").alias("latest"),
    )


def advanced_sources(offers: DataFrame, formats: DataFrame, links: DataFrame, threshold: int = SUBSTANTIAL_CODES) -> DataFrame:
    """The source connections whose ``lastupd`` a batch moves: those that delivered a substantial
    list with a later price date than the one on record, or with none on record."""
    by = tenant_keys(offers)
    latest = source_coverage(offers, formats, threshold).where("substantial").select(*by, "kodpost", "latest")
    moved = links.join(latest, [*by, "kodpost"], "inner").where("latest is not null and (lastupd is null or lastupd < latest)")
    return moved.select(*by, "kodpost", "idrival", "idrivalfilial", F.col("latest").alias("lastupd"))


def publish_freshness(offers: DataFrame, formats: DataFrame, links: DataFrame, threshold: int = SUBSTANTIAL_CODES) -> DataFrame:
    """Source connections after a batch: sources that delivered a substantial
    list move ``lastupd`` forward to their latest price date (or fill a null).
    Rows are never added or removed."""
    by = tenant_keys(offers)
    cov = source_coverage(offers, formats, threshold).where("substantial")
    advanced = cov.select(*by, "kodpost", F.col("latest").alias("lastupd"))
    return merge_advance(links.select(*by, "kodpost", "idrival", "idrivalfilial", "lastupd"), advanced, [*by, "kodpost"], "lastupd")
