"""Feeds of delimited price lists, one delivered text line per row.

Lines arrive as ``(path, modified, line_no, line)``; splitting and parsing are
native column expressions, so a large file is processed by as many tasks as
its lines span, never by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.cleaning import (
    number_or_zero, parse_date, parse_decimal_comma, parse_int, to_money, to_quantity,
)
from pricelens.operators.crosswalk import resolve_rival_codes
from pricelens.sources.feed import FeedOutput, delivery_columns, routed_rows, setting, split_outcome, staged, tenant_keys
from pricelens.sources.routing import file_name

# Stock value (stock x price) a platform price-list line must exceed to be staged.
STOCK_VALUE_THRESHOLD = 200.0
# Header aliases of the platform price list, first present wins.
CODE_COLUMNS = ["GCCODE", "AXCODE"]
EXTCODE_COLUMNS = ["SELLER_CODE", "SUPCODE"]
HEADER_COLUMNS = ["PRICE", "STOCK", "SUP_ID", "PRICE_ID", "DATE", "LEVEL", "PRODUCT_ID", "PRODUCER_ID"]


def _unquote(x):
    quoted = (F.char_length(x) >= 2) & x.startswith('"') & x.endswith('"')
    return F.when(quoted, F.substring(x, F.lit(2), F.char_length(x) - 2)).otherwise(x)


def _fields(line, quoted: bool):
    """The fields of a line. With ``quoted``, enclosing quotes are removed, and a ``;`` between them belongs to the
    field; a quote that is never closed is text like any other."""
    parts = F.split(line, ";", -1)
    if not quoted:
        return parts
    # Only a quoted ";" leaves a part that starts with a quote and doesn't end with one.
    cut = F.exists(parts, lambda x: x.startswith('"') & ~((F.char_length(x) >= 2) & x.endswith('"')))
    whole = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(r';("[^"]*+(?:""[^"]*+)*+"(?=;|$)|[^;]*)'), F.lit(1))
    return F.transform(F.when(cut, whole).otherwise(parts), _unquote)


def _field(i: int):
    return F.try_element_at(F.col("f"), F.lit(i + 1))


def feed_iacsv(lines: DataFrame, routed: DataFrame, run_date: dt.date,
               threshold: float = STOCK_VALUE_THRESHOLD) -> FeedOutput:
    """Platform price lists with a header line of varying columns.

    Columns are found by header name (the first present alias wins, even if
    its value is empty). A line is kept when ``stock * price > threshold`` and
    the header has a code, ``SUP_ID`` and ``PRICE_ID`` column with non-null
    values; stock and price that are not plain numbers count as 0, and the
    price's decimal comma is read as a point. Files without ``STOCK`` yield
    nothing and are noted. An unreadable ``DATE`` or ``LEVEL`` rejects the line.
    """
    rows = routed_rows(lines, routed, "iacsv")
    # Column positions are found once per file header (0 when absent), so a
    # data line only indexes its own fields.
    names = sorted({*CODE_COLUMNS, *EXTCODE_COLUMNS, *HEADER_COLUMNS})
    h = _fields(F.col("line"), True)
    key = [*tenant_keys(rows), "path", "modified"]
    header = rows.where(F.col("line_no") == 0).select(
        *key, *[F.array_position(h, n).cast("int").alias(f"_pos_{n}") for n in names]
    )
    data = rows.where(F.col("line_no") > 0).select(
        *delivery_columns(rows), "line_no", setting(rows, "threshold", threshold).alias("threshold"), _fields(F.col("line"), True).alias("f"))
    j = data.join(header, key, "inner")

    def pos(name):
        return F.col(f"_pos_{name}")

    def value(name):
        return F.when(pos(name) > 0, F.try_element_at(F.col("f"), pos(name)))

    def first_alias(names):
        expr = None
        for n in names:
            expr = F.when(pos(n) > 0, value(n)) if expr is None else expr.when(pos(n) > 0, value(n))
        return expr

    code = first_alias(CODE_COLUMNS)
    has_code = None
    for n in CODE_COLUMNS:
        has_code = pos(n) > 0 if has_code is None else has_code | (pos(n) > 0)
    price = number_or_zero(F.replace(value("PRICE"), F.lit(","), F.lit(".")))
    stock = number_or_zero(value("STOCK"))
    keep = (
        (pos("STOCK") > 0) & has_code & (pos("SUP_ID") > 0) & (pos("PRICE_ID") > 0)
        & code.isNotNull() & value("SUP_ID").isNotNull() & value("PRICE_ID").isNotNull()
        & (stock * price > F.col("threshold"))
    )
    date_txt = value("DATE")
    level_txt = value("LEVEL")
    parsed = j.where(keep).select(
        *delivery_columns(rows), "line_no",
        code.alias("code"),
        to_money(price).alias("price"),
        value("SUP_ID").alias("id1"),
        value("PRICE_ID").alias("id2"),
        first_alias(EXTCODE_COLUMNS).alias("extcode"),
        F.when(pos("DATE") > 0, parse_date(date_txt, "yyyy-M-d", 10)).otherwise(F.lit(run_date)).alias("dateprice"),
        F.when(pos("LEVEL") > 0, parse_int(level_txt)).otherwise(F.lit(1)).alias("lvl"),
        value("PRODUCT_ID").alias("product_id"),
        value("PRODUCER_ID").alias("producer_id"),
        to_quantity(stock).alias("qnt"),
        (pos("DATE") > 0).alias("_has_date"),
        (pos("LEVEL") > 0).alias("_has_level"),
    )
    reason = (
        F.when(F.col("_has_date") & F.col("dateprice").isNull(), "bad_date")
        .when(F.col("_has_level") & F.col("lvl").isNull(), "bad_level")
        .when(F.col("price").isNull(), "bad_price")
    )
    good, bad = split_outcome(parsed, reason, "line_no")
    notes = header.where(F.col("_pos_STOCK") == 0).select(
        *key, F.lit("no STOCK column").alias("note")
    )
    return FeedOutput(staged(good), bad, notes)


def _plain_lines(lines: DataFrame, routed: DataFrame, fmt: str, skip: int) -> DataFrame:
    rows = routed_rows(lines, routed, fmt).where(F.col("line_no") >= skip)
    return rows.select(*delivery_columns(rows), "line_no", _fields(F.col("line"), False).alias("f"))


def feed_eprica(lines: DataFrame, routed: DataFrame, formats: DataFrame, links: DataFrame,
                rivalcodes: DataFrame, products: DataFrame, run_date: dt.date) -> FeedOutput:
    """Two-column competitor lists ``extcode;price`` translated through the
    competitor of the mask's sources; misses drop out, several hits fan out."""
    rows = _plain_lines(lines, routed, "eprica", 0)
    parsed = rows.select(
        *delivery_columns(rows), "line_no",
        _field(0).alias("extcode"),
        parse_decimal_comma(_field(1)).alias("_num"),
        F.size("f").alias("_n"),
    )
    reason = F.when(F.col("_n") < 2, "too_few_fields").when(F.col("_num").isNull(), "bad_price")
    good, bad = split_outcome(parsed, reason, "line_no")
    hits = resolve_rival_codes(good, formats, links, rivalcodes, products, match_id1=False)
    out = hits.select(
        F.col("_p_code").alias("code"), to_money(F.col("_num")).alias("price"), *delivery_columns(hits),
        F.lit(run_date).alias("dateprice"), F.lit(1).alias("lvl"),
    )
    return FeedOutput(staged(out), bad)


def feed_mapteka(lines: DataFrame, routed: DataFrame, formats: DataFrame, links: DataFrame,
                 rivalcodes: DataFrame, products: DataFrame, run_date: dt.date) -> FeedOutput:
    """Directories of branch lists; each file name is the source ``id1``. Two
    banner lines are skipped; competitor code in field 0, price in field 5."""
    rows = _plain_lines(lines, routed, "mapteka", 2)
    parsed = rows.select(
        *delivery_columns(rows), "line_no",
        _field(0).alias("extcode"),
        parse_decimal_comma(_field(5)).alias("_num"),
        file_name(F.col("path")).alias("id1"),
    )
    good, bad = split_outcome(parsed, F.when(F.col("_num").isNull(), "bad_price"), "line_no")
    hits = resolve_rival_codes(good, formats, links, rivalcodes, products, match_id1=True)
    out = hits.select(
        F.col("_p_code").alias("code"), to_money(F.col("_num")).alias("price"), "id1", *delivery_columns(hits),
        F.lit(run_date).alias("dateprice"), F.lit(1).alias("lvl"),
    )
    return FeedOutput(staged(out), bad)


def feed_april_krdcsv(lines: DataFrame, routed: DataFrame) -> FeedOutput:
    """Regional lists with two banner lines: code in field 1, price in field 2,
    date in the first 10 characters of field 6 (``d.M.yyyy``), warehouse in field 7."""
    rows = _plain_lines(lines, routed, "april_krdcsv", 2)
    parsed = rows.select(
        *delivery_columns(rows), "line_no",
        _field(1).alias("code"),
        parse_decimal_comma(_field(2)).alias("_num"),
        _field(7).alias("id1"),
        parse_date(_field(6), "d.M.yyyy", 10).alias("dateprice"),
        F.size("f").alias("_n"),
    )
    reason = (
        F.when(F.col("_n") < 8, "too_few_fields")
        .when(F.col("_num").isNull(), "bad_price")
        .when(F.col("dateprice").isNull(), "bad_date")
    )
    good, bad = split_outcome(parsed, reason, "line_no")
    out = good.select("code", to_money(F.col("_num")).alias("price"), "id1", "dateprice",
                      F.lit(1).alias("lvl"), *delivery_columns(good))
    return FeedOutput(staged(out), bad)
