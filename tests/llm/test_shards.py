"""The external shuffle: complete, even, gapless and repeatable."""

import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from pricelens.llm import jobs, shards
from pricelens.llm.shards import shuffle_records, write_shards
from tests.support import data_dir


def test_shards_are_complete_even_and_gapless(spark, monkeypatch):
    monkeypatch.setattr(shards, "BUCKET_ROWS", 150)
    # Made-up rows: a third share one id, some ids are null, ids beyond 2**53 must survive.
    rows = [(7 if i % 3 == 0 else None if i % 50 == 1 else 2**60 + i, "x", i) for i in range(1003)]
    records = spark.createDataFrame(rows, "doc_id long, shard string, row int").repartition(4, "row")
    found = shuffle_records(records, 7).collect()
    assert sorted((repr(r.record.doc_id), r.record.row) for r in found) == sorted((repr(a), c) for a, _, c in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted(map(repr, found)) == sorted(map(repr, shuffle_records(records, 7).collect()))
    moved = sorted(found, key=lambda r: (r.slot, r.shard))
    assert sum(a.record.row < b.record.row for a, b in zip(moved, moved[1:])) in range(430, 570)


def test_written_shards_keep_their_order(spark, tmp_path):
    records = spark.range(500).withColumnRenamed("id", "slot")
    write_shards(shuffle_records(records, 3), str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == 500 and back.where("shard = 2").count() == 166


def test_whole_documents_are_written_in_order(spark, monkeypatch):
    monkeypatch.setattr(shards, "BUCKET_BYTES", 300_000)
    written = []
    monkeypatch.setattr(shards, "write_shards", lambda shuffled, path: (written.append(path), write_shards(shuffled, path)))
    folder = data_dir("sf0.001")
    digests = jobs.shuffle_into_shards(spark, folder).collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert sorted((r.doc_id, r.text_crc32) for r in digests) == sorted((i, zlib.crc32((t or "").encode())) for i, t in docs.items())
    for shard in range(40):
        files = sorted(Path(written[0].removeprefix("file:"), f"shard={shard}").glob("*.parquet"))
        rows = [r for f in files for r in pq.ParquetFile(f).read().to_pylist()]
        assert [r["slot"] for r in rows] == list(range(len(rows))) and rows
        assert all(r["record"]["text"] == docs[r["record"]["doc_id"]] for r in rows)


def test_empty_table(spark):
    assert shuffle_records(spark.range(0), 4).count() == 0
