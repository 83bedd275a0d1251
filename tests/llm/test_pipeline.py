"""The corpus pipeline on the sample tables, stage by stage."""

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, mix_sources, run
from pricelens.llm.mixture import cut_texts, mix
from pricelens.llm.text import word_count
from pricelens.plans.store import materialize
from tests.support import data_dir


def test_stages_keep_what_they_should(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = [docs]
    for _, stage in STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    good, unique, apart, mixed, encoded = results[1:]
    assert all(r.columns == docs.columns for r in results[:-1])
    assert docs.count() > good.count() > unique.count() >= apart.count() > 0
    assert unique.count() == good.selectExpr("regexp_replace(text, '[\\\\x20\\\\x09-\\\\x0D]', '')").distinct().count()
    assert apart.join(unique, "doc_id", "left_anti").count() == 0
    words = lambda df: {r.doc_id: r.n for r in df.groupBy("doc_id").agg(F.sum(word_count(F.col("text"))).alias("n")).collect()}
    before, after = words(apart), words(mixed)
    assert after and all(0 < n <= 3 * before[i] for i, n in after.items())
    assert encoded.count() == mixed.count() and encoded.where("size(ids) = 0").count() == 0


def test_odd_rows_pass_through_every_stage(spark):
    docs = spark.createDataFrame(
        [(None, None, None, None, None), (1, "", "en", None, 0), (1, "", "en", None, 0), (2, "word " * 60, None, "a", 5)],
        "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in STAGES:
        assert stage(spark, docs, "").count() >= 0
        assert stage(spark, docs.limit(0), "").count() == 0


def test_every_source_gets_its_target(spark):
    # Made-up texts: the first source has a single document, more than twice as long as its target.
    rows = [(1, " \n" + " ".join(f"a{i}" for i in range(9000)), "en", "a", 0)] + [(i, f"b{i}  c\n" * 50, "en", "b", 0) for i in range(2, 12)] + [(2, "b2  c\n" * 50, "en", "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for weights in ((1, 2, 3), (1, 20)):
        documents, pieces = mix(docs, weights)
        target = {r.source: round(r.target) for r in documents.select("source", "target").distinct().collect()}
        mixed = cut_texts(docs, pieces).collect()
        assert {s: sum(len(r.text.split()) for r in mixed if r.source == s) for s in target} == target
        assert all(r.n_chars == len(r.text) and r.text in rows[r.doc_id - 1][1] for r in mixed)
    mixed = mix_sources(spark, spark.createDataFrame([(1, "w " * 9000, "en", "a", 0), (9, "v " * 1000, "en", "b", 0)], docs.schema), "").collect()
    assert {s: sum(len(r.text.split()) for r in mixed if r.source == s) for s in "ab"} == {"a": 7000, "b": 3000}


def test_run(spark):
    assert run(spark, data_dir("sf0.001")).count() > 0
