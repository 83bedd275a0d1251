"""Durable writes: a replayed stock batch is not blended twice, and the
intake ledger lists each consumed delivery (rows made up for the test)."""

import datetime as dt
import os
import tempfile

import pytest

from pricelens.plans import store
from pricelens.plans.store import STOCK_SCHEMA, apply_stock_batch, read_or_empty, record_consumed
from pricelens.sources.routing import pending_deliveries

DAY = dt.date(2026, 12, 1)
BATCH = "date date, idrival bigint, idrivalfilial bigint, af_prodid string, af_mfid string, stock int"


def test_stock_batches_blend_once(spark):
    root = tempfile.mkdtemp(prefix="stocks-")
    path, ledger = os.path.join(root, "stocks"), os.path.join(root, "ledger")
    a = spark.createDataFrame([(DAY, 1, 2, "P", "M", 3), (DAY, 1, 2, "Q", "M", 5)], BATCH)
    b = spark.createDataFrame([(DAY, 1, 2, "P", "M", 6)], BATCH)
    assert apply_stock_batch(a, path, ledger, "a")
    assert apply_stock_batch(b, path, ledger, "b")
    assert not apply_stock_batch(b, path, ledger, "b")
    got = sorted((r.af_prodid, r.stock) for r in read_or_empty(spark, path, STOCK_SCHEMA).collect())
    assert got == [("P", 4), ("Q", 5)]


def test_stopped_stock_batch_is_completed(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="stocks-")
    path, ledger = os.path.join(root, "stocks"), os.path.join(root, "ledger")
    apply_stock_batch(spark.createDataFrame([(DAY, 1, 2, "P", "M", 3)], BATCH), path, ledger, "a")
    batch = spark.createDataFrame([(DAY, 1, 2, "P", "M", 7)], BATCH)
    record = store.append_ledger

    def stop(spark, path, batch_id, kind, when=None):
        if kind == "stocks":
            raise RuntimeError("stopped")
        record(spark, path, batch_id, kind, when)

    monkeypatch.setattr(store, "append_ledger", stop)
    with pytest.raises(RuntimeError):
        apply_stock_batch(batch, path, ledger, "b")
    monkeypatch.undo()
    assert apply_stock_batch(batch, path, ledger, "b")
    assert [r.stock for r in read_or_empty(spark, path, STOCK_SCHEMA).collect()] == [5]


def test_ledger_hides_consumed_deliveries(spark):
    root = tempfile.mkdtemp(prefix="ledger-")
    t0, t1 = dt.datetime(2026, 12, 1, 8), dt.datetime(2026, 12, 2, 8)
    sizes = spark.createDataFrame([("drop/a.csv", t0, 3), ("drop/a.csv", t1, 4), ("drop/b.csv", t0, 1)],
                                  "path string, modified timestamp, rows bigint")
    ledger_path = os.path.join(root, "ledger")
    record_consumed(sizes.where("path = 'drop/b.csv' or modified = timestamp'2026-12-01 08:00:00'"), ledger_path,
                    dt.datetime(2027, 1, 1))
    ledger = read_or_empty(spark, ledger_path, "path string, modified timestamp, processed timestamp")
    assert [(r.path, r.modified, r.rows) for r in pending_deliveries(sizes, ledger).collect()] == [("drop/a.csv", t1, 4)]
