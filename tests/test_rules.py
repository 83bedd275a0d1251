"""Edge cases of the cleaning rules, the corridor and level preference,
on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelens.functions import cleaning
from pricelens.plans import publish


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_normalize_code(spark):
    cases = {
        "123.0": "000123", "45_b.7": "000045", "_7": "000000", "12 34": None, "999123": "999123",
        "9991234": "1234", "999123999": "123", "9212345": "2-12345", "9212392": "2-1232-",
        "1234567": "1234567", "": None, "   ": None, " 77 ": "000077", " 12 ": "000012",
    }
    got = one_col(spark, list(cases), cleaning.normalize_code)
    assert got == list(cases.values())


def test_manuscript_codes_and_dots(spark):
    assert one_col(spark, ["123.0", "77:1", "10.05"], cleaning.clean_manuscript_code) == ["123", "77", "105"]
    assert one_col(spark, ["85669563.2", "14834838", ""], cleaning.before_first_dot) == ["85669563", "14834838", ""]


def test_plain_numbers(spark):
    vals = ["1", "-2.5", ".5", "3.", "1e5", "nan", "1d", " 4", "", "99,50"]
    assert one_col(spark, vals, cleaning.parse_number) == [1.0, -2.5, 0.5, 3.0, None, None, None, None, None, None]
    assert one_col(spark, ["99,50"], cleaning.parse_decimal_comma) == [99.5]


def test_money_rounds_half_away_from_zero(spark):
    got = one_col(spark, [2.675, 1.005, -0.125, 0.115, 12.0], cleaning.to_money, "double")
    assert got == [Decimal("2.68"), Decimal("1.01"), Decimal("-0.13"), Decimal("0.12"), Decimal("12.00")]
    assert one_col(spark, [2.5, 3.5, -2.5], cleaning.to_quantity, "double") == [3, 4, -3]


def test_serial_dates(spark):
    df = spark.createDataFrame([(45000.0, False), (43538.0, True), (59.0, False), (61.5, False)], "n double, e boolean")
    got = [r[0] for r in df.select(cleaning.serial_to_date("n", "e")).collect()]
    assert got == [dt.date(2023, 3, 15), dt.date(2023, 3, 15), dt.date(1900, 2, 28), dt.date(1900, 3, 1)]


def test_day_first_dates(spark):
    got = one_col(spark, ["1.2.2026", "27.10.2026 08:00", "2026-01-02", "31.02.2026"],
                  lambda c: cleaning.parse_date(c, "d.M.yyyy", 10))
    assert got == [dt.date(2026, 2, 1), dt.date(2026, 10, 27), None, None]


OFFER = "code string, price decimal(18,2), id1 string, id2 string, mask string, dateprice date, lvl int"
DAY = dt.date(2026, 12, 1)


def _publish(spark, offers):
    # Made-up catalogue: one product with cost 100, one configured source.
    products = spark.createDataFrame([(1, "000001", 14745601, 14745601, None)], "id bigint, code string, class int, type int, pid bigint")
    costs = spark.createDataFrame([(1, Decimal("100"))], "id bigint, svss decimal(18,2)")
    formats = spark.createDataFrame([("feed", "iacsv", "7", "1", 10)], "mask string, format string, id1 string, id2 string, kodpost bigint")
    df = spark.createDataFrame(offers, OFFER)
    return [r["price"] for r in publish.daily_min_prices(df, products, costs, formats).collect()]


@pytest.mark.parametrize("rows,want", [
    ([(1, "120"), (2, "90")], [Decimal("120.00")]),
    ([(2, "110"), (3, "95")], [Decimal("95.00")]),
    ([(1, "10"), (1, "110")], [Decimal("110.00")]),
    ([(2, "10"), (2, "110")], []),
    ([(1, "10"), (2, "110")], []),
])
def test_level_preference_and_corridor(spark, rows, want):
    offers = [("1", Decimal(p), "7", "1", "feed", DAY, lvl) for lvl, p in rows]
    assert _publish(spark, offers) == want
