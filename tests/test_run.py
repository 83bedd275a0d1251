"""Full runs on stored tables: a batch that stopped after any of its writes gives the same tables when
it is run again, the same deliveries change nothing, and tenants have tables of their own."""

import datetime as dt
import tempfile
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pricelens import jobs
from pricelens.plans import run
from pricelens.plans.tenants import TENANT_SCHEMA

from tests.support import data_dir

NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
TABLES = ["prices_storage", "rivalcodes", "platformcodes", "rivalconnections", "stocks_storage", "offers_rejected", "offers_quarantined",
          "delivery_notes", "deliveries_unmatched", "ingest_report", "ledger"]


def _tables(spark, path):
    found = {}
    for t in TABLES:
        if [*Path(path, t).rglob("*.parquet")]:
            df = spark.read.parquet(f"{path}/{t}")
            found[t] = sorted((tuple(map(str, r)) for r in df.select(*sorted(c for c in df.columns if c != "processed")).collect()))
    return found


@pytest.fixture(scope="module")
def inputs(spark):
    """Deliveries of every kind of input; fewer layouts keep the runs short."""
    folder = data_dir("sf0.001")
    given = jobs._all_deliveries(spark, folder)
    kept = F.substring_index("path", "/", -1).rlike("^(ia_price|farmnet|dealers_day|TSK)")
    store = jobs._store(spark, folder, dealers=True)
    return replace(given, lines=given.lines.where(kept), sheets=given.sheets.where(kept)), replace(store, prices=store.prices.where("dateprice > '2026-12-20'"))


def test_keys_learned_by_feeds_keep_their_policy(spark):
    """Made-up keys: confirmed ones get the new time, others keep theirs; new ones come once."""
    from pricelens.operators.merge import weigh_learned

    keys = ["id", "code"]
    old = spark.createDataFrame([(1, "a", None), (2, "b", dt.datetime(2026, 1, 1)), (3, "c", dt.datetime(2026, 1, 1))], "id long, code string, lastupd timestamp")
    learned = spark.createDataFrame([(1, "a", False), (2, "b", False), (2, "b", True), (4, "d", False), (4, "d", False)], "id long, code string, touch boolean")
    found = weigh_learned(old, learned, keys, F.lit(NOW)).select("id", F.year("lastupd"), "changed").collect()
    assert sorted(map(tuple, found)) == [(1, None, False), (2, 2027, True), (3, 2026, False), (4, 2027, True)]
