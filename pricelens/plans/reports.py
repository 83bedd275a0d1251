"""Analytical reports over the price history, staged offers and configuration."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.cleaning import normalize_code, pad_code, parse_int, source_key
from pricelens.operators.corridor import corridor_accepts
from pricelens.operators.dims import bounded_broadcast, goods, goods_with_cost
from pricelens.operators.levels import FALLBACK_KEYS, SUPPRESS_KEYS
from pricelens.operators.sources import SOURCE_KEYS, join_source_lenient, lenient_formats, lenient_source_keys, source_competitors
from pricelens.tables import OFFER_NAMES, PRICE_KEY, tenant_keys


# ---------------------------------------------------------------- price history

def market_min_by_day(history: DataFrame) -> DataFrame:
    """Lowest price per product and day across sources, the number of sources
    priced, and the smallest source at that price. One partial-aggregated
    shuffle: the minimum of ``(price, kodpost)`` carries both answers."""
    h = history.where(F.col("price").isNotNull())
    return (
        h.groupBy("dateprice", "product_id")
        .agg(F.min(F.struct("price", "kodpost")).alias("m"), F.count(F.lit(1)).alias("sources"))
        .select(
            "dateprice", "product_id",
            F.col("m.price").alias("min_price"), "sources",
            F.col("m.kodpost").alias("cheapest_kodpost"),
        )
    )


def cheapest_source_latest(history: DataFrame) -> DataFrame:
    """Per product, the cheapest source on its most recent priced day.

    A single aggregation of the minimum ``(-day, price, kodpost)`` picks the
    latest day, then the lowest price, then the smallest source.
    """
    h = history.where(F.col("price").isNotNull())
    m = F.min(F.struct((-F.unix_date("dateprice")).alias("d"), "price", "kodpost"))
    return h.groupBy("product_id").agg(m.alias("m")).select(
        "product_id",
        F.date_from_unix_date(-F.col("m.d")).alias("dateprice"),
        F.col("m.price").alias("price"),
        F.col("m.kodpost").alias("kodpost"),
    )


def markup_vs_cost(history: DataFrame, costs: DataFrame) -> DataFrame:
    """Daily market minimum of each product against its positive cost, as a
    markup percentage ``min_price / cost * 100 - 100``."""
    mins = (
        history.where(F.col("price").isNotNull())
        .groupBy("dateprice", "product_id")
        .agg(F.min("price").alias("min_price"))
    )
    c = costs.where(F.col("svss").isNotNull() & (F.col("svss") > 0)).select(
        F.col("id").alias("product_id"), F.col("svss").alias("cost")
    )
    return mins.join(c, "product_id", "inner").select(
        "dateprice", "product_id", "min_price", "cost",
        (F.col("min_price").cast("double") / F.col("cost").cast("double") * 100 - 100).alias("markup"),
    )


def price_change_log(history: DataFrame) -> DataFrame:
    """Every change of a source's daily minimum for a product against its
    previous recorded day. A window partition holds one source-product series,
    at most one row per day, so no partition grows with the data volume."""
    h = history.where(F.col("price").isNotNull())
    w = Window.partitionBy("kodpost", "product_id").orderBy("dateprice")
    lagged = h.select(
        "kodpost", "product_id", "dateprice", "price",
        F.lag("dateprice").over(w).alias("prev_dateprice"),
        F.lag("price").over(w).alias("prev_price"),
    )
    return lagged.where(F.col("prev_dateprice").isNotNull() & (F.col("price") != F.col("prev_price"))).select(
        "kodpost", "product_id", "dateprice", "prev_dateprice", "prev_price", "price"
    )


# ---------------------------------------------------------------- staged offers

def normalize_codes(offers: DataFrame) -> DataFrame:
    """Every distinct staged own code with its catalogue form."""
    raw = offers.where(F.col("code").isNotNull()).select(F.col("code").alias("raw")).distinct()
    return raw.select("raw", normalize_code("raw").alias("code"))


def offer_duplicates(offers: DataFrame) -> DataFrame:
    """Staged rows delivered more than once, with their number of copies.

    Equal rows are brought together before they are counted. Most rows are different, so counting them where they are
    read would hold a whole split of the file, unpacked, in the memory of one task.
    """
    gathered = offers.hint("rebalance", *map(F.col, OFFER_NAMES))
    return gathered.groupBy(*OFFER_NAMES).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def resolve_offer_sources(offers: DataFrame, formats: DataFrame) -> DataFrame:
    """Staged ``(mask, id1, id2)`` groups with every configured source they
    reach under the lenient rule (null ``kodpost`` when none) and their rows."""
    groups = offers.groupBy(*SOURCE_KEYS).agg(F.count(F.lit(1)).alias("rows"))
    keyed = groups.select("*", *[source_key(c).alias(f"_k_{c}") for c in SOURCE_KEYS])
    keys = [f"_k_{c}" for c in SOURCE_KEYS]
    return keyed.join(lenient_formats(formats), keys, "left").select(*SOURCE_KEYS, "kodpost", "rows")


def source_staleness(links: DataFrame, formats: DataFrame, offers: DataFrame, run_date: dt.date) -> DataFrame:
    """Per source connection: recorded last substantial delivery, newest staged
    price date reaching it, and days since the recorded delivery."""
    slim = offers.groupBy(*SOURCE_KEYS).agg(F.max("dateprice").alias("dateprice"))
    latest = join_source_lenient(slim, formats).groupBy("kodpost").agg(F.max("dateprice").alias("latest_offer"))
    return links.join(latest, "kodpost", "left").select(
        "kodpost", "idrival", "lastupd", "latest_offer",
        F.datediff(F.lit(run_date), F.col("lastupd")).alias("days_since"),
    )


def unmatched_codes_report(offers: DataFrame, products: DataFrame) -> DataFrame:
    """Staged own codes per mask that name no goods, even after zero-padding,
    with their row count and first and last price dates. Rows are aggregated
    per ``(mask, code)`` before the catalogue is consulted."""
    per_code = (
        offers.where(F.col("code").isNotNull())
        .groupBy("mask", "code")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("dateprice").alias("first_seen"), F.max("dateprice").alias("last_seen"))
    )
    known = goods(products).where(F.col("code").isNotNull()).select(F.col("code").alias("_gcode")).distinct()
    return per_code.join(known, pad_code("code") == known["_gcode"], "left_anti")


def unresolved_extcodes(offers: DataFrame, formats: DataFrame, links: DataFrame, rivalcodes: DataFrame) -> DataFrame:
    """Staged competitor codes the crosswalk cannot translate, per competitor,
    with their number of offers (each offer counted once per competitor)."""
    per_code = (
        offers.where(F.col("extcode").isNotNull() & (F.trim("extcode") != ""))
        .groupBy(*SOURCE_KEYS, "extcode")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    f = formats.select(*[source_key(c).alias(f"_k_{c}") for c in SOURCE_KEYS], "kodpost")
    comp = bounded_broadcast(
        f.join(links.select("kodpost", "idrival"), "kodpost", "inner").drop("kodpost").distinct()
    )
    keys = [f"_k_{c}" for c in SOURCE_KEYS]
    keyed = per_code.select("*", *[source_key(c).alias(f"_k_{c}") for c in SOURCE_KEYS])
    per_rival = keyed.join(comp, keys, "inner").groupBy("idrival", "extcode").agg(F.sum("rows").alias("rows"))
    known = rivalcodes.select("idrival", "extcode").distinct()
    return per_rival.join(known, ["idrival", "extcode"], "left_anti").select("idrival", "extcode", "rows")


# Quarantine reasons, in the order they are tested.
QUARANTINE_REASONS = [
    "no_code", "no_price", "price_not_positive", "bad_level",
    "unknown_source", "unknown_product", "implausible",
]


def quarantine_offers(offers: DataFrame, formats: DataFrame, products: DataFrame, costs: DataFrame) -> DataFrame:
    """Staged rows that cannot yield a published price, with the first failing
    check as ``reason``; passing rows are absent and repeated rows kept.

    The catalogue and corridor verdicts are computed once per distinct
    ``(padded code, price)`` and joined back, so the per-row work is two joins
    regardless of how often a code repeats.
    """
    keyed = offers.select("*", *[source_key(c).alias(f"_k_{c}") for c in SOURCE_KEYS], pad_code("code").alias("_pcode"))
    src = lenient_formats(formats).select(*[f"_k_{c}" for c in SOURCE_KEYS]).distinct().withColumn("_src", F.lit(True))
    keys = [f"_k_{c}" for c in SOURCE_KEYS]
    with_src = keyed.join(bounded_broadcast(src), keys, "left")

    pairs = offers.where(F.col("code").isNotNull() & (F.col("price") > 0)).select(pad_code("code").alias("_pcode"), "price").distinct()
    g = goods_with_cost(products, costs).select(F.col("code").alias("_pcode"), "cost")
    verdicts = pairs.join(g, "_pcode", "inner").groupBy("_pcode", "price").agg(
        F.lit(True).alias("_known"),
        F.max(corridor_accepts(F.col("price"), F.col("cost")).cast("int")).alias("_ok"),
    )
    judged = with_src.join(verdicts, ["_pcode", "price"], "left")
    reason = (
        F.when(F.col("code").isNull(), "no_code")
        .when(F.col("price").isNull(), "no_price")
        .when(F.col("price") <= 0, "price_not_positive")
        .when(F.col("lvl") < 1, "bad_level")
        .when(F.col("_src").isNull(), "unknown_source")
        .when(F.col("_known").isNull(), "unknown_product")
        .when(F.col("_ok") != 1, "implausible")
    )
    return judged.select(*tenant_keys(offers), *OFFER_NAMES, reason.alias("reason")).where(F.col("reason").isNotNull())


def trace_published_prices(offers: DataFrame, formats: DataFrame, products: DataFrame, costs: DataFrame) -> DataFrame:
    """The delivered files behind every price that a batch publishes: ``dateprice, kodpost, product_id, price, path``
    and ``offers``, the number of offers in the file that set the price.

    Offers are judged as in price publishing. Equal offers of a file are counted first, so that hot codes and sources
    travel as one row for each file and price; the windows below see no more than these.
    """
    counted = offers.where("lvl >= 1").groupBy(*FALLBACK_KEYS, "price", "path", (F.col("lvl") == 1).alias("first")).agg(F.count("*").alias("n"))
    preferred = counted.where("first")
    group = Window.partitionBy(*FALLBACK_KEYS)
    fallback = counted.where("not first").join(preferred.select(*SUPPRESS_KEYS).distinct(), SUPPRESS_KEYS, "left_anti").withColumn(
        "_least", F.min("price").over(group)).where("price = _least").drop("_least")
    sourced = join_source_lenient(preferred.unionByName(fallback).where("price > 0"), formats)
    g = goods_with_cost(products, costs).select(F.col("id").alias("product_id"), F.col("code").alias("_gcode"), "cost")
    accepted = sourced.join(g, pad_code("code") == g["_gcode"], "inner").where(corridor_accepts(F.col("price"), F.col("cost")))
    files = accepted.groupBy(*PRICE_KEY, "price", "path").agg(F.sum("n").alias("offers"))
    return files.withColumn("_least", F.min("price").over(Window.partitionBy(*PRICE_KEY))).where("price = _least").select(
        *PRICE_KEY, "price", "path", "offers")


def disputed_rival_codes(offers: DataFrame, products: DataFrame, formats: DataFrame, links: DataFrame, rivalcodes: DataFrame) -> DataFrame:
    """Competitor codes for which offers and crosswalk name different products, one row for each product.

    ``known`` tells whether the crosswalk has the mapping, ``offers`` how many offers teach it and ``last_seen``
    their latest price date. Codes are compared as stored.
    """
    sources = [f"_k_{c}" for c in SOURCE_KEYS]
    carried = lenient_source_keys(offers.where(F.trim("extcode") != "")).groupBy(*sources, "code", "extcode").agg(
        F.count("*").alias("offers"), F.max("dateprice").alias("last_seen"))
    competitors = bounded_broadcast(source_competitors(formats, links).drop("kodpost").distinct())
    evidence = carried.join(competitors, sources, "inner").join(products.select("id", "code"), "code", "inner").select(
        "idrival", "extcode", "id", F.lit(False).alias("known"), "offers", "last_seen")
    recorded = rivalcodes.select("idrival", "extcode", "id", F.lit(True).alias("known"), F.lit(0).alias("offers"), F.lit(None).cast("date").alias("last_seen"))
    keys = evidence.unionByName(recorded).groupBy("idrival", "extcode", "id").agg(
        F.max("known").alias("known"), F.sum("offers").alias("offers"), F.max("last_seen").alias("last_seen"))
    code = Window.partitionBy("idrival", "extcode")
    return keys.withColumn("_disputed", F.min("id").over(code) != F.max("id").over(code)).where("_disputed").drop("_disputed")


def rival_price_level(history: DataFrame, links: DataFrame) -> DataFrame:
    """Each competitor's monthly price level against the cheapest other competitor on the same product and day.

    ``comparisons`` counts these pairs, ``cheaper`` those with a lower price, and ``level`` is 100 times the geometric
    mean of price by the others' lowest price.
    """
    own = history.where("price > 0").join(bounded_broadcast(links.select("kodpost", "idrival")), "kodpost", "inner").groupBy(
        "dateprice", "product_id", "idrival").agg(F.min("price").alias("price"))
    # One row for each competitor of a product and day: the cheapest is compared with the next, all others with the cheapest.
    cheapest = Window.partitionBy("dateprice", "product_id").orderBy("price", "idrival")
    place, lowest, second = F.row_number().over(cheapest), F.first("price").over(cheapest), F.lead("price").over(cheapest)
    pairs = own.withColumn("other", F.when(place == 1, second).otherwise(lowest)).where("other is not null")
    ratio = F.col("price").cast("double") / F.col("other").cast("double")
    return pairs.groupBy("idrival", F.trunc("dateprice", "month").alias("month")).agg(
        F.count("*").alias("comparisons"), F.count_if(F.col("price") < F.col("other")).alias("cheaper"), (100 * F.exp(F.avg(F.ln(ratio)))).alias("level"))


# ---------------------------------------------------------------- configuration

# Layouts whose price columns come from configuration, and the field naming them.
COLUMN_RANGE_FIELDS = {"iafivemin": "id2", "top1000": "id1"}


def configured_column_range(formats: DataFrame, fields: dict[str, str] = COLUMN_RANGE_FIELDS) -> DataFrame:
    """Per matrix-layout mask, the lowest and highest configured price column
    (1-based). Values that are not integers are ignored."""
    fmt = F.lower(F.col("format"))
    value = None
    for layout, field in fields.items():
        cond = fmt == F.lit(layout)
        value = F.when(cond, parse_int(F.col(field))) if value is None else value.when(cond, parse_int(F.col(field)))
    rows = formats.where(fmt.isin(list(fields))).select("mask", fmt.alias("format"), value.alias("v"))
    return rows.where(F.col("v").isNotNull()).groupBy("mask", "format").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi")
    )


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Set-aside rows per mask and reason: rows, distinct codes, first and last
    price date, to size feed and catalogue errors by source layout."""
    return quarantined.groupBy("mask", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("code").alias("codes"),
        F.min("dateprice").alias("first_seen"), F.max("dateprice").alias("last_seen"),
    )


def price_spread_by_day(history: DataFrame) -> DataFrame:
    """Dispersion of competitor prices per product and day: lowest and highest
    source price, number of sources, and the spread of the highest over the
    lowest in percent (null when the lowest is not positive)."""
    h = history.where(F.col("price").isNotNull())
    agg = h.groupBy("dateprice", "product_id").agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"), F.count(F.lit(1)).alias("sources"))
    spread = F.when(F.col("min_price") > 0,
                    (F.col("max_price") - F.col("min_price")).cast("double") / F.col("min_price").cast("double") * 100)
    return agg.withColumn("spread_pct", spread)
