"""The source mix: targets, exact shares, limits and an even schedule."""

import random

import pytest

from pricelens.llm.mixture import mix

SCHEMA = "doc_id long, text string, source string, size string"


def shares(words, weights, most=3):
    """Targets by resharing the excess again and again."""
    names = sorted((s for s in words if s is not None)) + [None] * (None in words)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(words.values()), set()
    while True:
        rest = total - sum(most * words[s] for s in full)
        free = sum(w for s, w in weight.items() if s not in full)
        target = {s: most * words[s] if s in full else rest * weight[s] / free for s in names}
        over = {s for s in names if s not in full and target[s] > most * words[s]}
        if not over:
            return target
        full |= over


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    # Made-up corpus: one source has a third of the documents, another a single short one.
    rows = [(i, "w " * rng.randint(0, 90), rng.choice(["a"] * 4 + ["b", "c", "d", "É", None, ""]), "x") for i in range(900)]
    return rows + [(900, "w w w", "tiny", "x"), (901, None, "c", "x"), (902, "w " * 30000, "d", "x"), (None, "w w", "b", "x"), (903, "w w", "b", "x"), (903, "w w", "b", "x"), (904, "", "hollow", "x")]


def test_shares_and_limits(spark, corpus):
    documents, pieces = mix(spark.createDataFrame(corpus, SCHEMA), block_words=100)
    rows = documents.collect()
    words = {}
    for _, text, source, _ in corpus:
        words[source] = words.get(source, 0) + len((text or "").split())
    want = shares(words, (1, 2, 3))
    assert len(rows) == len(corpus)
    for source in words:
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {words[source]}
        assert own[0].target == pytest.approx(want[source])
        assert sum(r.taken for r in own) == round(own[0].target)
    assert all(r.taken <= 3 * r.size for r in rows)
    assert pieces.where("first_word < 0 or n_words < 1").count() == 0
    again, _ = mix(spark.createDataFrame(corpus, SCHEMA), block_words=100)
    assert sorted(map(repr, again.drop("row").collect())) == sorted(map(repr, documents.drop("row").collect()))


def test_any_stretch_of_the_mix_holds_the_shares(spark, corpus):
    documents, pieces = mix(spark.createDataFrame(corpus, SCHEMA), block_words=100)
    half = pieces.agg({"slot": "max"}).first()[0] // 2
    first = {r.source: r.n for r in pieces.where(f"slot < {half}").join(documents.select("row", "source"), "row").selectExpr(
        "source", "n_words").groupBy("source").agg({"n_words": "sum"}).toDF("source", "n").collect()}
    for r in documents.select("source", "target").distinct().collect():
        assert abs(first.get(r.source, 0) - r.target / 2) <= 600


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mix(none)[0].count() == 0
    wordless = spark.createDataFrame([(1, None, "a", "x"), (2, " ", None, "x")], SCHEMA)
    assert [(r.taken, r.target) for r in mix(wordless)[0].collect()] == [(0, 0.0)] * 2
