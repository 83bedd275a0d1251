"""Tenants do not affect each other: levels, thresholds and stock switches
apply within a tenant's own drop folder only (rows made up for the test)."""

import datetime as dt
from decimal import Decimal

from pricelens.plans.tenants import TENANT_SCHEMA, attach_tenants, tenant_daily_prices, tenant_stocks

OFFERS = ("code string, price decimal(18,2), id1 string, id2 string, mask string, extcode string, dateprice date, "
          "lvl int, product_id string, producer_id string, qnt int, path string")
DAY = dt.date(2026, 12, 1)


def test_tenants_are_isolated(spark):
    settings = spark.createDataFrame([("a", "drop/", None, 200.0, True), ("b", "drop/b/", None, 1000.0, False)], TENANT_SCHEMA)
    offers = spark.createDataFrame([
        ("000001", Decimal("120"), "7", "1", "m", None, DAY, 1, None, None, None, "drop/x/f1.csv"),
        ("000001", Decimal("90"), "7", "1", "m", None, DAY, 2, None, None, None, "drop/b/f2.csv"),
        ("000001", Decimal("300"), "7", "1", "m", None, DAY, 1, "P1", "M1", 2, "drop/b/f3.csv"),
        ("000001", Decimal("300"), "7", "1", "m", None, DAY, 1, "P1", "M1", 4, "drop/x/f4.csv"),
    ], OFFERS)
    assert sorted((r.path, r.tenant) for r in attach_tenants(offers, settings).collect()) == [
        ("drop/b/f2.csv", "b"), ("drop/b/f3.csv", "b"), ("drop/x/f1.csv", "a"), ("drop/x/f4.csv", "a")]
    products = spark.createDataFrame([(1, "000001", 14745601, 14745601, None)], "id bigint, code string, class int, type int, pid bigint")
    costs = spark.createDataFrame([], "id bigint, svss decimal(18,2)")
    formats = spark.createDataFrame([("m", "f", "7", "1", 10)], "mask string, format string, id1 string, id2 string, kodpost bigint")
    got = sorted((r.tenant, r.price) for r in tenant_daily_prices(offers, settings, products, costs, formats).collect())
    # Tenant b's fallback at 90 is not suppressed by tenant a's level-1 row,
    # and b's platform row (stock value 600) misses b's threshold of 1000.
    assert got == [("a", Decimal("120.00")), ("b", Decimal("90.00"))]
    links = spark.createDataFrame([(10, 3, 30, None)], "kodpost bigint, idrival bigint, idrivalfilial bigint, lastupd date")
    stocks = [(r.tenant, r.stock) for r in tenant_stocks(offers, settings, formats, links).collect()]
    assert stocks == [("a", 4)]
