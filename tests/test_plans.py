"""Physical plans stay JVM-side and free of nested-loop joins, and the
catalogue filter reaches the Parquet scan."""

import contextlib
import io

import pytest

from pricelens import jobs

from tests.support import data_dir

# Jobs whose plans must be pure native Spark with equi-joins only.
NATIVE = [
    "publish_prices", "publish_stocks", "learn_rival_codes", "learn_platform_codes", "publish_freshness",
    "source_coverage", "level_fallback_offers", "corridor_verdicts", "quarantine_offers", "resolve_extcodes",
    "market_min_by_day", "cheapest_source_latest", "price_change_log", "unresolved_extcodes",
    "feed_iacsv", "feed_eprica", "feed_iaprotek", "feed_top1000", "feed_iametr",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", NATIVE)
def test_native_plan(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct"):
        assert node not in text, f"{name} plan has {node}"
    if not name.startswith("feed_"):
        # Feeds match file names against masks in a bounded theta join; nothing else may.
        assert "BroadcastNestedLoopJoin" not in text, name


def test_catalogue_filter_is_pushed_to_the_scan(spark):
    text = plan_text(jobs.goods_with_cost(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(class), IsNotNull(type), EqualTo(class,14745601), EqualTo(type,14745601)" in text
    assert "ReadSchema: struct<id:bigint,code:string,class:int,type:int>" in text


def test_copies_meet_before_they_are_counted(spark):
    """Counting where rows are read would keep every different row of a file split in memory."""
    offers = spark.read.parquet(f"{data_dir('sf0.001')}/offers.parquet")
    twice = offers.unionByName(offers)
    text = plan_text(jobs.reports.offer_duplicates(twice))
    order = [line for line in text.split("\n\n")[0].splitlines() if "Aggregate" in line or "Exchange" in line]
    assert "Exchange" in order[-1] and "Aggregate" in order[0], order
    distinct = offers.groupBy(*offers.columns).count()
    found = jobs.reports.offer_duplicates(twice)
    assert found.exceptAll(distinct.selectExpr(*offers.columns, "2 * count as copies")).isEmpty() and found.count() == distinct.count()
