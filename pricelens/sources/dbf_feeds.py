"""Feeds of decoded DBF records: supplier files in a DOS code page, and platform
exports that carry every supplier's offers for the same goods.

Records arrive as ``(path, modified, rec_no)`` and the fields of their layout, which have the
names given here whatever the files call them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.dims import bounded_broadcast, keys_of_platform, on_platform
from pricelens.sources.feed import FeedOutput, delivery_columns, routed_rows, setting, split_outcome, staged, tenant_keys

# Fields of the two layouts in their files, and the record columns they become.
UNICO_SCHEMA = "NAME string, PRICERUB decimal(18,2), CODE_GRAND string, CODEPOST string, PRICEDATA date"
UNICO_COLUMNS = {"NAME": "name", "PRICERUB": "pricerub", "CODE_GRAND": "own_code", "CODEPOST": "codepost", "PRICEDATA": "pricedata"}
SKLIT_SCHEMA = ("ID_NAME bigint, ID_MAK bigint, PRICE0 decimal(18,2), ID_P bigint, KOD string, ZAKAZ_MIN int, "
                "CNOTE string")
SKLIT_COLUMNS = {n: n.lower() for n in ("ID_NAME", "ID_MAK", "PRICE0", "ID_P", "KOD", "ZAKAZ_MIN", "CNOTE")}
UNICO_ENCODING = "cp866"
# Offer notes that mark goods not sold at the regular price (markdown, short
# expiry, return); matched at the start of the note in any case.
FLAGGED_NOTES = ["уценка", "срок", "возврат"]
SKLIT_PLATFORM = "склит"


def records(decoded: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Records of decoded DBF files (see :mod:`pricelens.sources.dbf`) under the names the feeds read;
    ``error`` marks those that could not be read."""
    return decoded.select("path", "modified", F.col("record").alias("rec_no"), *[F.col(a).alias(b) for a, b in columns.items()], "error")


def _unreadable(rows: DataFrame):
    return F.col("error") if "error" in rows.columns else F.lit(None).cast("string")


def feed_unico(rows: DataFrame, routed: DataFrame, formats: DataFrame, links: DataFrame, rivalcodes: DataFrame,
               products: DataFrame) -> FeedOutput:
    """Supplier files: source name, price, own code, supplier code and date.

    A blank own code (``''``) is looked up through the source's competitor
    and the supplier code; the lookup may fan out, and a miss keeps the row
    with a null code. A non-blank or null code is kept as delivered. Records without a date are rejected.
    """
    rows = routed_rows(rows, routed, "unico")
    good, bad = split_outcome(rows, F.coalesce(_unreadable(rows), F.when(F.col("pricedata").isNull(), "no_date")), "rec_no")
    place = delivery_columns(rows)
    t = good.select(*place, F.col("name").alias("id1"), F.col("pricerub").alias("price"), F.col("own_code").alias("_own"),
                    F.col("codepost").alias("extcode"), F.col("pricedata").alias("dateprice"))
    competitors = bounded_broadcast(formats.select("id1", "mask", "kodpost").join(links.select("kodpost", "idrival"), "kodpost", "left").drop("kodpost"))
    by = tenant_keys(rivalcodes)
    codes = rivalcodes.select(*by, "extcode", "idrival", F.col("id").alias("_id"), F.lit("").alias("_own"))
    found = t.join(competitors, ["id1", "mask"], "left").join(codes, [*by, "extcode", "idrival", "_own"], "left").join(
        products.select(F.col("id").alias("_id"), "code"), "_id", "left")
    out = found.withColumns({"code": F.coalesce(F.nullif("_own", F.lit("")), "code"), "lvl": F.lit(1)})
    return FeedOutput(staged(out), bad)


def feed_sklit_client(rows: DataFrame, routed: DataFrame, formats: DataFrame, links: DataFrame, rivalcodes: DataFrame,
                      platforms: DataFrame, platformcodes: DataFrame, products: DataFrame,
                      own: int | None, run_date: dt.date) -> FeedOutput:
    """Platform exports: the best offer per supplier, product and supplier code.

    Rows of configured suppliers and of the owner are kept unless their note
    starts with a flagged word. The owner's rows teach platform keys (product and maker ids
    of its own codes), which also confirms known ones. Other suppliers' positive
    prices resolve by platform key and by competitor code, against the crosswalks as they were; of the distinct
    union, the row with the smallest order quantity, then the lowest price,
    is staged per delivery, supplier, product code and supplier code. Without the owner's supplier
    id nothing is staged or learned, and a note says so.
    """
    rows = routed_rows(rows, routed, "sklit_client")
    rows = rows.withColumn("own_supplier", setting(rows, "own_supplier", own).cast("bigint"))
    place = delivery_columns(rows)
    readable, bad = split_outcome(rows, _unreadable(rows), "rec_no")
    configured = bounded_broadcast(formats.where(F.col("format") == "sklit_client").select(
        F.trim("id1").try_cast("bigint").alias("id_p"), F.lit(True).alias("_known")).distinct())
    flagged = F.lower(F.coalesce("cnote", F.lit(""))).rlike("^(" + "|".join(FLAGGED_NOTES) + ")")
    kept = readable.where(~flagged).join(configured, "id_p", "left").where(F.col("_known") | (F.col("id_p") == F.col("own_supplier")))
    kept = kept.withColumns({"ext_prodid": F.col("id_name").cast("string"), "ext_mfid": F.col("id_mak").cast("string")})
    catalog = products.select("id", "code")
    owned = kept.where("id_p = own_supplier and ext_prodid is not null and ext_mfid is not null").select(
        *tenant_keys(rows), F.col("kod").alias("code"), "ext_prodid", "ext_mfid").distinct().join(catalog, "code", "inner")
    learned = on_platform(owned, platforms, SKLIT_PLATFORM).select(
        *tenant_keys(rows), "id", "pid", "ext_prodid", "ext_mfid", F.lit(True).alias("touch"))
    others = kept.where("price0 > 0 and id_p != own_supplier")
    cols = [*place, "id", "price0", "id_p", "kod", "zakaz_min"]
    by = tenant_keys(platformcodes)
    known = keys_of_platform(platformcodes, platforms, SKLIT_PLATFORM).select(*by, "ext_prodid", "ext_mfid", "id")
    by_platform = others.join(known, [*by, "ext_prodid", "ext_mfid"], "inner").select(*cols)
    competitors = bounded_broadcast(formats.select(F.col("id1").alias("_id1"), "mask", "kodpost").join(
        links.select("kodpost", "idrival"), "kodpost", "inner").drop("kodpost"))
    codes = rivalcodes.select(*tenant_keys(rivalcodes), F.col("extcode").alias("kod"), "idrival", "id")
    by_code = others.withColumn("_id1", F.col("id_p").cast("string")).join(competitors, ["_id1", "mask"], "inner").join(
        codes, [*tenant_keys(rivalcodes), "kod", "idrival"], "inner").select(*cols)
    hits = by_platform.unionByName(by_code).join(catalog, "id", "inner")
    # The smallest order quantity comes first, an unknown one last; repeated rows can't change a minimum.
    order = F.struct(F.col("zakaz_min").isNull().alias("unknown"), "zakaz_min", "price0")
    best = hits.groupBy(*place, "id_p", "code", "kod").agg(F.min(order).alias("best"))
    out = best.select(
        *place, "code", F.col("best.price0").alias("price"), F.col("id_p").cast("string").alias("id1"), F.col("kod").alias("extcode"),
        F.lit(run_date).alias("dateprice"), F.lit(1).alias("lvl"))
    notes = rows.where("own_supplier is null").select(*tenant_keys(rows), "path", "modified").distinct().withColumn(
        "note", F.lit("no own supplier id: nothing staged"))
    return FeedOutput(staged(out), bad, notes, platform_keys=learned)
