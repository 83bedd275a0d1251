"""Delivered files become rows: text is read in splits by several tasks, with the line numbers that reading
files whole gives, and files that cannot be decoded are reported."""

import os
import tempfile

from pyspark.sql import functions as F

from pricelens.plans.run import Store
from pricelens.streaming.ingest import read_deliveries, text_lines


def test_lines_of_split_files(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    texts = {"большой файл.csv": [f"строка {i};{'x' * (i % 50)}" for i in range(20_000)], "b.csv": ["one", "", "три", ""], "empty.csv": []}
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write("".join(x + "\n" for x in lines).encode("cp1251"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        df = text_lines(spark, [os.path.join(folder, n) for n in texts])
        assert df.rdd.getNumPartitions() > 5
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    found = {}
    for r in sorted(rows, key=lambda r: r["line_no"]):
        found.setdefault(os.path.basename(r["uri"]), []).append((r["line_no"], bytes(r["content"]).decode("cp1251")))
    assert found == {n: [*enumerate(lines)] for n, lines in texts.items() if lines}


def test_files_by_kind(spark):
    folder = tempfile.mkdtemp(prefix="drop-")
    contents = {"eprica_1.csv": "код;1,5\r\nb;2".encode("cp1251"), "krd_csv_1.csv": "é;ж\n".encode(), "protek_1.xls": b"not a workbook",
                "supplier_1.dbf": b"broken"}
    for name, data in contents.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    formats = spark.createDataFrame(
        [("eprica", "eprica"), ("krd_csv", "april_krdcsv"), ("protek", "iaprotek"), ("supplier", "unico")], "mask string, format string")
    files = spark.read.format("binaryFile").load(folder).select(
        F.col("path").alias("uri"), F.concat(F.lit("drop/d/"), F.substring_index("path", "/", -1)).alias("path"), F.col("modificationTime").alias("modified"), "content")
    delivered, unreadable = read_deliveries(files, Store(*[None] * 2, formats, *[None] * 5))
    assert sorted((r["path"], r["line_no"], r["line"]) for r in delivered.lines.collect()) == [
        ("drop/d/eprica_1.csv", 0, "код;1,5"), ("drop/d/eprica_1.csv", 1, "b;2"), ("drop/d/krd_csv_1.csv", 0, "é;ж")]
    assert delivered.sheets.count() == 0 and [(r["path"], r["format"]) for r in unreadable.collect()] == [("drop/d/protek_1.xls", "iaprotek")]
    assert [r["error"] is not None for r in delivered.records["unico"].collect()] == [True]
