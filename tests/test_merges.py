"""Keyed merges: idempotence, order independence and the stock blend."""

import datetime as dt

from hypothesis import given, settings, strategies as st

from pricelens.operators.merge import merge_advance, merge_blend, merge_least, merge_touch

KEYS = ["k"]
SCHEMA = "k int, v int"
rows = st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(-50, 50))), max_size=8,
                unique_by=lambda r: r[0])


def _set(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=15, deadline=None)
@given(a=rows, b=rows)
def test_least_is_idempotent_and_commutative(spark, a, b):
    da, db = spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA)
    once = merge_least(da, db, KEYS, "v")
    assert _set(merge_least(once, db, KEYS, "v")) == _set(once)
    assert _set(merge_least(db, da, KEYS, "v")) == _set(once)


def test_blend_is_integer_half_sum(spark):
    old = spark.createDataFrame([(1, 3), (2, 5), (3, None)], SCHEMA)
    new = spark.createDataFrame([(1, 6), (3, 4), (4, 7)], SCHEMA)
    assert _set(merge_blend(old, new, KEYS, "v")) == [(1, 4), (2, 5), (3, None), (4, 7)]


def test_touch_and_advance(spark):
    now = dt.datetime(2027, 1, 1)
    old = spark.createDataFrame([(1, dt.datetime(2020, 1, 1)), (2, None)], "k int, lastupd timestamp")
    new = spark.createDataFrame([(2,), (3,)], "k int")
    got = _set(merge_touch(old, new, KEYS, now))
    assert got == [(1, dt.datetime(2020, 1, 1)), (2, now), (3, now)]
    links = spark.createDataFrame([(1, dt.date(2026, 1, 1)), (2, None), (3, dt.date(2026, 5, 1))], "k int, lastupd date")
    adv = spark.createDataFrame([(1, dt.date(2026, 3, 1)), (2, dt.date(2026, 2, 1)), (3, dt.date(2026, 4, 1)), (9, dt.date(2026, 1, 1))],
                                "k int, lastupd date")
    once = merge_advance(links, adv, ["k"], "lastupd")
    assert _set(once) == [(1, dt.date(2026, 3, 1)), (2, dt.date(2026, 2, 1)), (3, dt.date(2026, 5, 1))]
    assert _set(merge_advance(once, adv, ["k"], "lastupd")) == _set(once)
