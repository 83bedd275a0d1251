"""Feeds of spreadsheet price lists, read from decoded sheet rows.

Every workbook layout reads ``sheet_rows(path, modified, sheet_idx, sheet,
row, date1904, cells)`` by cell position. Matrix layouts take the header rows of a sheet
to each of its rows once, pair them with the row's cells and only then turn cells into
rows, so nothing is shuffled for single cells and no cell carries its whole row along.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.cleaning import (
    before_first_dot, clean_manuscript_code, normalize_code, numeric_code, parse_date, parse_int, serial_to_date,
    strip_unicode, text_after, to_money,
)
from pricelens.operators.crosswalk import resolve_rival_codes, resolve_through_source
from pricelens.operators.dims import barcodes, bounded_broadcast, goods, keys_of_platform, on_platform
from pricelens.operators.merge import merge_insert_new, merge_touch
from pricelens.plans.reports import configured_column_range
from pricelens.sources.feed import (
    FeedOutput, cell, cell_kind, cell_price, cell_text, delivery_columns, rejects, routed_rows, split_outcome, staged, tenant_keys,
)

# Sheet of a code-mapping workbook that holds the mapping.
MAPPING_SHEET = "втяжка"
# Caption of minimum-price columns in regional report matrices.
MIN_PRICE_CAPTION = "Мин цена"


def _rows(sheets: DataFrame, routed: DataFrame, fmt: str, start_row: int) -> DataFrame:
    return routed_rows(sheets, routed, fmt).where(F.col("row") >= start_row)


def _sheet_key(rows: DataFrame) -> list[str]:
    return [*tenant_keys(rows), "path", "modified", "sheet_idx"]


def _simple(sheets: DataFrame, routed: DataFrame, fmt: str, start_row: int, price_col: int,
            code, id1, run_date, dateprice=None, extra_reason=None) -> tuple[DataFrame, DataFrame]:
    rows = _rows(sheets, routed, fmt, start_row)
    parsed = rows.select(
        *delivery_columns(rows), "sheet_idx", "row",
        code.alias("code"), id1.alias("id1"), cell_price(price_col).alias("_num"),
        (dateprice if dateprice is not None else F.lit(run_date)).alias("dateprice"),
        *( [extra_reason.alias("_extra")] if extra_reason is not None else [] ),
    )
    reason = F.when(F.col("_num").isNull(), "bad_price")
    if extra_reason is not None:
        reason = F.when(F.col("_extra").isNotNull(), F.col("_extra")).otherwise(reason)
    good, bad = split_outcome(parsed, reason)
    out = good.select("code", to_money(F.col("_num")).alias("price"), "id1", "dateprice",
                      F.lit(1).alias("lvl"), *delivery_columns(good))
    return out, bad


def feed_iaprotek(sheets: DataFrame, routed: DataFrame, run_date: dt.date) -> FeedOutput:
    """Wholesaler workbooks: each sheet is a source; raw code in column 0,
    price in column 7, from row 6."""
    out, bad = _simple(sheets, routed, "iaprotek", 6, 7, cell_text(0), F.col("sheet"), run_date)
    return FeedOutput(staged(out), bad)


def feed_katrenvrn(sheets: DataFrame, routed: DataFrame, run_date: dt.date) -> FeedOutput:
    """Single-table workbooks: raw code, price in column 2, warehouse in column 3."""
    out, bad = _simple(sheets, routed, "katrenvrn", 1, 2, cell_text(0), cell_text(3), run_date)
    return FeedOutput(staged(out), bad)


def feed_april_krd(sheets: DataFrame, routed: DataFrame, run_date: dt.date) -> FeedOutput:
    """Regional workbooks whose rows carry a date serial (column 6) and a warehouse (column 7)."""
    # A date-formatted cell holds the same serial as a number cell.
    is_num = cell_kind(6).isin("number", "date")
    date = F.when(is_num, serial_to_date(cell(6).getField("num"), F.col("date1904")))
    out, bad = _simple(
        sheets, routed, "april_krd", 1, 2, cell_text(1), cell_text(7), run_date,
        dateprice=date, extra_reason=F.when(~F.coalesce(is_num, F.lit(False)), F.lit("bad_date")),
    )
    return FeedOutput(staged(out), bad)


def feed_april(sheets: DataFrame, routed: DataFrame, products: DataFrame, run_date: dt.date) -> FeedOutput:
    """Pharmacy workbooks keyed by barcode (column 5), warehouse in column 4;
    each barcode resolves to its parent catalogue row."""
    rows = _rows(sheets, routed, "april", 1)

    def ok_kind(i):
        return F.coalesce(cell_kind(i).isin("text", "empty"), F.lit(False))

    parsed = rows.select(
        *delivery_columns(rows), "sheet_idx", "row",
        strip_unicode(cell_text(5)).alias("_barcode"), strip_unicode(cell_text(4)).alias("id1"),
        cell_price(2).alias("_num"), ok_kind(4).alias("_k4"), ok_kind(5).alias("_k5"),
    )
    reason = F.when(~(F.col("_k4") & F.col("_k5")), "bad_cell").when(F.col("_num").isNull(), "bad_price")
    good, bad = split_outcome(parsed, reason)
    b = barcodes(products).select(F.col("code").alias("_barcode"), F.col("pid").alias("_parent"))
    parents = products.select(F.col("id").alias("_parent"), F.col("code").alias("code"))
    out = good.join(b, "_barcode", "inner").join(parents, "_parent", "inner").select(
        "code", to_money(F.col("_num")).alias("price"), "id1", *delivery_columns(good),
        F.lit(run_date).alias("dateprice"), F.lit(1).alias("lvl"),
    )
    return FeedOutput(staged(out), bad)


def _rival_feed(sheets, routed, fmt, start_row, ext_expr, price_col, formats, links, rivalcodes, products, run_date,
                pair_format=None):
    rows = _rows(sheets, routed, fmt, start_row)
    parsed = rows.select(*delivery_columns(rows), "sheet_idx", "row",
                         ext_expr.alias("extcode"), cell_price(price_col).alias("_num"))
    good, bad = split_outcome(parsed, F.when(F.col("_num").isNull(), "bad_price"))
    if pair_format is None:
        hits = resolve_rival_codes(good, formats, links, rivalcodes, products, match_id1=False)
        id1 = F.lit(None).cast("string")
    else:
        # Pair every row with every configuration row of the mask and format,
        # taking that row's id1, then resolve by (mask, id1).
        pairs = bounded_broadcast(
            formats.where(F.col("format") == pair_format).select(F.col("mask").alias("_pm"), F.col("id1"), "kodpost")
        )
        paired = good.join(pairs, good["mask"] == pairs["_pm"], "inner").drop("_pm")
        hits = resolve_through_source(paired, links, rivalcodes, products)
        id1 = F.col("id1")
    out = hits.select(F.col("_p_code").alias("code"), to_money(F.col("_num")).alias("price"), id1.alias("id1"),
                      *delivery_columns(hits), F.lit(run_date).alias("dateprice"), F.lit(1).alias("lvl"))
    return FeedOutput(staged(out), bad)


def feed_yugfarm(sheets, routed, formats, links, rivalcodes, products, run_date) -> FeedOutput:
    """Competitor workbooks keyed by the competitor's codes (column 6, as
    stored), price in column 3, translated through the mask's competitor."""
    return _rival_feed(sheets, routed, "yugfarm", 4, cell_text(6), 3, formats, links, rivalcodes, products, run_date)


def feed_manuscript(sheets, routed, formats, links, rivalcodes, products, run_date) -> FeedOutput:
    """Competitor code workbooks: cleaned code in column 0, price in column 3,
    each row paired with every configured source of the mask."""
    return _rival_feed(sheets, routed, "manuscript", 0, clean_manuscript_code(cell_text(0)), 3,
                       formats, links, rivalcodes, products, run_date, pair_format="manuscript")


def _sheet_values(rows: DataFrame, **values: tuple[int, Column]) -> DataFrame:
    """One row for each sheet, with expressions evaluated in fixed rows; null where a sheet has no such row."""
    return rows.groupBy(*_sheet_key(rows)).agg(*[F.max(F.when(F.col("row") == r, e)).alias(n) for n, (r, e) in values.items()])


def _number_cells(rows: DataFrame, wanted: Callable[[Column], Column] | None = None, headers: dict[str, int] | None = None,
                  right: str | None = None, start_row: int = 0, **fields: Column) -> DataFrame:
    """One row for each number cell from ``start_row`` on that is ``wanted`` by its header texts and ``col``.

    Each has ``col`` (0-based), ``num``, the texts of the ``headers`` rows in its column ('' for an empty
    cell, null past the row's end), the text of the cell to its ``right`` if asked for, and ``fields`` of its row.
    """
    data = rows.where(F.col("row") >= start_row)
    if headers:
        key = _sheet_key(rows)
        texts = F.transform("cells", lambda c: c["text"])
        heads = rows.where(F.col("row").isin(*headers.values())).groupBy(*key).agg(
            *[F.max(F.when(F.col("row") == r, texts)).alias(f"_{n}") for n, r in headers.items()])
        data = data.join(heads, key, "left")

    def paired(c: Column, i: Column) -> Column:
        beside = [F.get(f"_{n}", i).alias(n) for n in headers or {}]
        beside += [F.get("cells", i + 1)["text"].alias(right)] if right else []
        return F.struct(i.alias("col"), c["kind"].alias("kind"), c["num"].alias("num"), *beside)

    numbers = F.filter(F.transform("cells", paired), lambda x: (x["kind"] == "number") & (wanted(x) if wanted else F.lit(True)))
    where = [c for c in (*_sheet_key(rows), "mask", "row", "sheet") if c in rows.columns]
    return data.select(*where, *[e.alias(n) for n, e in fields.items()], numbers.alias("_numbers")).select(
        *where, *fields, F.inline("_numbers")).drop("kind")


def _with_column_range(rows: DataFrame, formats: DataFrame, fmt: str) -> DataFrame:
    """Rows of masks with configured price columns, from ``lo`` to ``hi`` (1-based)."""
    ranges = configured_column_range(formats).where(F.col("format") == fmt).select("mask", "lo", "hi")
    return rows.join(bounded_broadcast(ranges), "mask", "inner")


def _configured(x: Column) -> Column:
    return x["col"].between(F.col("lo") - 1, F.col("hi") - 1)


def numeric_cells(sheets: DataFrame) -> DataFrame:
    """One row per number cell with the text of row 0 in the same column
    ('' for an empty header cell, null when row 0 is shorter)."""
    return _number_cells(sheets, headers={"header": 0}).select("path", "modified", "sheet_idx", "row", "col", "sheet", "num", "header")


def feed_iafivemin(sheets, routed, formats, run_date) -> FeedOutput:
    """Report matrices: price columns from configuration (``id2`` range), date
    from the banner at (0, 0) after ``создан``; a sheet with an unreadable
    banner is rejected as a whole."""
    rows = routed_rows(sheets, routed, "iafivemin")
    banner = _sheet_values(rows, dateprice=(0, parse_date(text_after(cell_text(0), "создан", 7), "d.M.yyyy H:m:s")))
    dated = rows.join(banner.where("dateprice is not null"), _sheet_key(rows), "inner")
    cells = _number_cells(_with_column_range(dated, formats, "iafivemin"), _configured, start_row=7,
                          dateprice=F.col("dateprice"), code=normalize_code(cell_text(0)))
    out = cells.select("code", to_money(F.col("num")).alias("price"), F.col("sheet").alias("id1"), (F.col("col") + 1).cast("string").alias("id2"),
                       "dateprice", *delivery_columns(cells), F.lit(1).alias("lvl"))
    return FeedOutput(staged(out), rejects(banner.where("dateprice is null"), F.lit("bad_banner_date"), None))


def feed_top1000(sheets, routed, formats, run_date) -> FeedOutput:
    """Top-seller matrices: price columns from configuration (``id1`` range),
    date serial at (3, 2), and column 14 listing several own codes split on
    ``;``; a sheet without a readable date is rejected as a whole."""
    rows = routed_rows(sheets, routed, "top1000")
    serial = F.when(cell_kind(2).isin("number", "date"), serial_to_date(cell(2).getField("num"), F.col("date1904")))
    banner = _sheet_values(rows, dateprice=(3, serial))
    listed = rows.join(banner.where("dateprice is not null"), _sheet_key(rows), "inner").where(F.coalesce(cell_text(14), F.lit("")) != "")
    cells = _number_cells(_with_column_range(listed, formats, "top1000"), _configured, start_row=7,
                          dateprice=F.col("dateprice"), codes=F.split(cell_text(14), ";", -1))
    out = cells.select("*", F.explode("codes").alias("_item")).select(
        normalize_code(F.col("_item")).alias("code"), to_money(F.col("num")).alias("price"), (F.col("col") + 1).cast("string").alias("id1"),
        "dateprice", *delivery_columns(cells), F.lit(1).alias("lvl"))
    return FeedOutput(staged(out), rejects(banner.where("dateprice is null"), F.lit("bad_sheet_date"), None))


def _dated_columns(rows, headers, first_col, step, start_row, pattern, code, **fields) -> FeedOutput:
    """Matrices with a source name (``id1``) and a date in two header rows of each price column."""
    cells = _number_cells(rows, lambda x: (x["col"] >= first_col) & ((x["col"] - first_col) % step == 0), headers, start_row=start_row,
                          code=normalize_code(code), **fields)
    parsed = cells.withColumns({"price": to_money(F.col("num")), "dateprice": parse_date(F.col("stamp"), pattern), "lvl": F.lit(1)})
    good, bad = split_outcome(parsed, F.when(F.col("dateprice").isNull(), "bad_date"))
    return FeedOutput(staged(good), bad)


def feed_iametr(sheets, routed, run_date) -> FeedOutput:
    """Matrices of pharmacies in every other column from column 11: source
    name in row 0 and timestamp in row 1 of the column, prices from row 3."""
    rows = routed_rows(sheets, routed, "iametr")
    # Only rows with a text code have prices; the header rows are needed whatever they start with.
    rows = rows.where((F.col("row") < 3) | (cell_kind(0) == "text"))
    return _dated_columns(rows, {"id1": 0, "stamp": 1}, 11, 2, 3, "d.M.yyyy H:m:s", cell_text(0), id2=F.col("sheet"))


def feed_pharmmarket(sheets, routed, run_date) -> FeedOutput:
    """Pharmacy-chain matrices: prices from row 6, column 6 onward; source name
    in row 3 and date (``d.M.yyyy``) in row 4 of each column; own code in
    column 2, which must not be empty."""
    rows = routed_rows(sheets, routed, "pharmmarket")
    rows = rows.where((F.col("row") < 6) | (F.coalesce(cell_text(2), F.lit("")) != ""))
    return _dated_columns(rows, {"id1": 3, "stamp": 4}, 6, 1, 6, "d.M.yyyy", cell_text(2))


def feed_tsk(sheets: DataFrame, mapping: DataFrame, products: DataFrame, rivalcodes: DataFrame,
             now: dt.datetime) -> FeedOutput:
    """Code-mapping workbooks: sheet ``втяжка`` from row 1, own code in column 0
    (normalised), competitor code in column 1 up to its first ``.``. Distinct
    matches to goods are upserted into the competitor crosswalk; the result's
    ``offers`` holds the new crosswalk and ``rival_keys`` what was learned. Workbooks without the sheet are noted."""
    rows = sheets.join(mapping, ["path", "modified"], "inner")
    by = tenant_keys(rows)
    pairs = rows.where((F.col("sheet") == MAPPING_SHEET) & (F.col("row") >= 1)).select(
        *by, "idrival", normalize_code(cell_text(0)).alias("code"),
        F.coalesce(before_first_dot(cell_text(1)), F.lit("")).alias("extcode"),
    ).distinct()
    g = goods(products).select("id", "code")
    learned = pairs.join(g, "code", "inner").select(*by, "id", "extcode", "idrival").distinct()
    new = merge_touch(rivalcodes.select(*by, "id", "extcode", "idrival", "lastupd"), learned,
                      [*by, "id", "extcode", "idrival"], F.lit(now))
    has_sheet = rows.groupBy(*by, "path", "modified").agg(
        F.max((F.col("sheet") == MAPPING_SHEET).cast("int")).alias("_has")
    )
    notes = has_sheet.where(F.col("_has") == 0).select(*by, "path", "modified", F.lit("no mapping sheet").alias("note"))
    return FeedOutput(new, None, notes, rival_keys=learned)


# ---------------------------------------------------------------- platform-learning workbook feeds

FARMNET_PLATFORM = "фармнет"
# Platform id under which regional report matrices record learned keys.
REPORT_PLATFORM_ID = 4
MEDLINE_PLATFORM = "медлайн"


def feed_farmnet(sheets, routed, platforms, platformcodes, products, run_date) -> FeedOutput:
    """Platform matrices: platform code (whole number in column 0), own code in
    column 1, one source per column from column 4 (name in row 0).

    Every number cell teaches a platform key (maker ''). Offers with a positive price are resolved by platform
    code against the crosswalk as it was before this batch. Rows with prices but no platform code are rejected.
    """
    rows = routed_rows(sheets, routed, "farmnet")
    code = F.when(cell_kind(0) == "number", numeric_code(cell(0).getField("num"))).when(
        cell_kind(0) == "text", parse_int(F.trim(cell_text(0))).cast("string"))
    cells = _number_cells(rows, lambda x: x["col"] >= 4, {"id1": 0}, start_row=1, ext_prodid=code, own=normalize_code(cell_text(1)))
    good, bad = split_outcome(cells, F.when(F.col("ext_prodid").isNull(), "bad_platform_code"))
    by = tenant_keys(rows)
    catalog = products.select("id", F.col("code").alias("own"))
    learned = on_platform(good.select(*by, "own", "ext_prodid").distinct().join(catalog, "own", "inner"), platforms, FARMNET_PLATFORM).select(
        *by, "id", "pid", "ext_prodid", F.lit("").alias("ext_mfid"), F.lit(False).alias("touch"))
    known = keys_of_platform(platformcodes, platforms, FARMNET_PLATFORM).select(*tenant_keys(platformcodes), "ext_prodid", "id")
    hits = good.where(F.col("num") > 0).join(known, [*tenant_keys(platformcodes), "ext_prodid"], "inner").join(products.select("id", "code"), "id", "inner")
    out = hits.select("code", to_money(F.col("num")).alias("price"), "id1", *delivery_columns(hits), F.lit(run_date).alias("dateprice"), F.lit(1).alias("lvl"))
    return FeedOutput(staged(out), bad, platform_keys=learned)


def feed_fefivemin(sheets, routed, platformcodes, products) -> FeedOutput:
    """Regional report matrices: price columns are those whose row-4 caption
    contains ``Мин цена``; the cell to the right of a price names its source
    (``id2``). Row fields: name (column 0), own codes (column 1, a number is
    zero-padded to its last 6 digits, text is split on ``,``) and maker
    (column 2). The sheet's region (``id1``) is the stripped text after ``:``
    at (3, 0); the date is the third space-separated token of (0, 0). A sheet without either is rejected as a whole.

    Codes only teach platform keys (name and maker under the report platform
    id); offers resolve by (name, maker) against the crosswalk of any platform
    as it was before the batch, one staged row per listed code.
    """
    rows = routed_rows(sheets, routed, "fefivemin")
    region = F.when(F.instr(cell_text(0), ":") > 0, strip_unicode(F.split_part(cell_text(0), F.lit(":"), F.lit(2))))
    banner = _sheet_values(
        rows, dateprice=(0, parse_date(F.split_part(cell_text(0), F.lit(" "), F.lit(3)), "d.M.yyyy")), id1=(3, region))
    readable = F.col("dateprice").isNotNull() & F.col("id1").isNotNull()
    codes = F.when(cell_kind(1) == "number", F.array(
        F.substring(F.concat(F.lit("000000"), numeric_code(cell(1).getField("num"))), -6, 6))).otherwise(F.split(cell_text(1), ",", -1))
    cells = _number_cells(
        rows.join(banner.where(readable), _sheet_key(rows), "inner"), lambda x: x["caption"].contains(MIN_PRICE_CAPTION), {"caption": 4},
        right="id2", start_row=5, dateprice=F.col("dateprice"), id1=F.col("id1"), ext_prodid=strip_unicode(cell_text(0)),
        ext_mfid=strip_unicode(cell_text(2)), codes=codes)
    priced = cells.select("*", F.explode("codes").alias("_code")).withColumns({"_code": strip_unicode("_code"), "id2": strip_unicode("id2")})
    by = tenant_keys(rows)
    learned = priced.where(F.col("_code") != "").select(*by, "_code", "ext_prodid", "ext_mfid").distinct().join(
        products.select("id", F.col("code").alias("_code")), "_code", "inner").select(
        *by, "id", F.lit(REPORT_PLATFORM_ID).cast("bigint").alias("pid"), "ext_prodid", "ext_mfid", F.lit(False).alias("touch"))
    known = platformcodes.select(*tenant_keys(platformcodes), "ext_prodid", "ext_mfid", "id")
    hits = priced.join(known, [*tenant_keys(platformcodes), "ext_prodid", "ext_mfid"], "inner").join(products.select("id", "code"), "id", "inner")
    out = hits.select("code", to_money(F.col("num")).alias("price"), "id1", "id2", "dateprice", F.lit(1).alias("lvl"), *delivery_columns(hits))
    return FeedOutput(staged(out), rejects(banner.where(~readable), F.lit("bad_banner"), None), platform_keys=learned)


def feed_medlineklg(sheets, routed, formats, links, rivalcodes, platforms, platformcodes, products, run_date, now,
                    own_dealer: str | None) -> FeedOutput:
    """Platform workbooks listing every dealer's offers (from row 1): price in
    column 1, dealer in column 4, barcode 18, dealer code 28, platform product
    37 and maker 38. Rows of configured dealers (stripped name) and the owner
    are read; without ``own_dealer``, the owner's name among the dealers,
    nothing is learned, and a note says so.

    First both crosswalks learn: the owner's rows whose code is catalogued
    are linked, within the same delivery, to configured dealers' rows with the
    same platform product and maker, or the same non-blank barcode; the links
    give the owner's platform key and the dealer's code. Then offers resolve
    through the crosswalks with these keys, by dealer code and by platform
    key, and the distinct union is staged.
    """
    rows = _rows(sheets, routed, "medlineklg", 1)
    by = tenant_keys(rows)
    delivery = [*by, "path", "modified"]
    dealers = bounded_broadcast(formats.where(F.col("format") == "medlineklg").select("mask", F.col("id1").alias("_dealer"), F.lit(True).alias("_known")).distinct())
    t = rows.select(
        *delivery_columns(rows), "sheet_idx", "row", cell_price(1).alias("_num"), cell_text(4).alias("id1"), strip_unicode(cell_text(4)).alias("_dealer"),
        cell_text(18).alias("ean"), cell_text(28).alias("extcode"),
        numeric_code(cell(37).getField("num")).alias("ext_prodid"), numeric_code(cell(38).getField("num")).alias("ext_mfid"),
    ).join(dealers, ["mask", "_dealer"], "left").where(F.col("_known") | (F.col("_dealer") == F.lit(own_dealer)))
    good, bad = split_outcome(t, F.when(F.col("ext_prodid").isNull() | F.col("ext_mfid").isNull(), "bad_platform_ids")
                              .when(F.col("_num").isNull(), "bad_price"))
    competitors = bounded_broadcast(formats.select("id1", "mask", "kodpost").join(links.select("kodpost", "idrival"), "kodpost", "left"))
    configured = good.join(competitors, ["id1", "mask"], "inner")
    us = good.where(F.col("id1") == F.lit(own_dealer)).join(products.select("id", F.col("code").alias("extcode")), "extcode", "inner").select(
        *delivery, "id", "ext_prodid", "ext_mfid", "ean")
    # Two equi-joins within the same delivery, unioned (never one join on an OR).
    theirs = configured.select(*delivery, "ext_prodid", "ext_mfid", "ean", F.col("extcode").alias("their_code"), "idrival")
    pick = [*by, "id", "ext_prodid", "ext_mfid", "their_code", "idrival"]
    by_key = us.join(theirs.drop("ean"), [*delivery, "ext_prodid", "ext_mfid"], "inner").select(*pick)
    by_ean = us.where(F.coalesce(F.trim("ean"), F.lit("")) != "").join(theirs.drop("ext_prodid", "ext_mfid"), [*delivery, "ean"], "inner").select(*pick)
    linked = by_key.unionByName(by_ean)
    platform_keys = on_platform(linked.select(*by, "id", "ext_prodid", "ext_mfid").distinct(), platforms, MEDLINE_PLATFORM).select(
        *by, "id", "pid", "ext_prodid", "ext_mfid", F.lit(False).alias("touch"))
    rival_keys = linked.where("idrival is not null and their_code is not null").select(*by, "id", F.col("their_code").alias("extcode"), "idrival").distinct()
    codes = merge_insert_new(rivalcodes, rival_keys, [*tenant_keys(rivalcodes), "id", "extcode", "idrival"], F.lit(now))
    keys = merge_insert_new(platformcodes, platform_keys, [*tenant_keys(platformcodes), "id", "pid", "ext_prodid", "ext_mfid"], F.lit(now))
    sourced = configured.where("idrival is not null")
    by_code = sourced.join(codes.select(*tenant_keys(codes), "extcode", "idrival", "id"), [*tenant_keys(codes), "extcode", "idrival"], "inner")
    by_platform = sourced.join(keys_of_platform(keys, platforms, MEDLINE_PLATFORM).select(*tenant_keys(keys), "ext_prodid", "ext_mfid", "id"),
                               [*tenant_keys(keys), "ext_prodid", "ext_mfid"], "inner")
    cols = ["id", to_money(F.col("_num")).alias("price"), "id1", *delivery_columns(rows)]
    hits = by_code.select(*cols).unionByName(by_platform.select(*cols)).distinct().join(products.select("id", "code"), "id", "inner")
    out = hits.drop("id").distinct().withColumns({"lvl": F.lit(1), "dateprice": F.lit(run_date)})
    notes = None if own_dealer else rows.select(*delivery).distinct().withColumn("note", F.lit("the owner's dealer name is not set: no codes learned"))
    return FeedOutput(staged(out), bad, notes, rival_keys, platform_keys)
