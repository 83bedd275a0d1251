"""Periodic runs against testing every stretch at every lag."""

import random

import numpy as np

from pricelens.llm.periods import LEAST_WORDS, find_runs, periodic_runs


def plain(words):
    """Start, end and period of every run, by extending each lag at each place."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(LEAST_WORDS, 2 * p):
                found.setdefault((i, j + p), p)
            i = max(j, i) + 1
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def samples():
    rng = random.Random(5)
    for n in (0, 1, 12, 64, 200, 700):
        yield [0] * n
        yield list(range(n))
    for _ in range(150):
        few = rng.choice([1, 2, 3, 50])
        words = [rng.randint(0, few) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 4)):
            root = [rng.randint(0, few) for _ in range(rng.choice([1, 2, 5, 31, 32, 33, 70, 130]))]
            if rng.random() < 0.5:
                root = (root[: rng.randint(1, 5)] * 100)[: rng.randint(20, 150)]  # the period is itself periodic
            words += (root * 5)[: int(len(root) * rng.uniform(1.5, 4.2))] + [rng.randint(0, few)]
        yield words


def test_finds_every_run_with_its_smallest_period():
    total = 0
    for words in samples():
        expected = plain(words)
        assert [tuple(r) for r in find_runs(np.array(words, np.int32)).tolist()] == expected
        total += sum(p >= 32 for _, _, p in expected)
    assert total > 200


def test_texts_in_one_array_stay_apart():
    texts = [t for t in samples()][:60]
    joined, expected = [-1], []
    for i, t in enumerate(texts):
        expected += [(s + len(joined), e + len(joined), p) for s, e, p in plain(t)]
        joined += [*t, -2 - i]
    assert [tuple(r) for r in find_runs(np.array(joined, np.int32)).tolist()] == expected


def test_very_long_periodic_text_takes_little_time():
    words = np.zeros(1_000_000, np.int32)
    assert find_runs(words).tolist() == [[0, 1_000_000, 1]]
    assert find_runs(np.tile(np.arange(300_000, dtype=np.int32), 3)).tolist() == [[0, 900_000, 300_000]]


def test_rows_of_any_kind(spark):
    phrase = "and then it said "
    texts = [None, "", " \n\t", "one two three", phrase * 5 + "end", phrase * 5 + "end", " a\x0bb" * 70_000 + "  c ", "é x " * 12]
    docs = spark.createDataFrame([(i % 3, t, "r", "c") for i, t in enumerate(texts)], "doc_id long, text string, runs string, collapsed string")
    rows = {r["text"]: r for r in periodic_runs(docs.selectExpr("*", "text as `text copy`")).selectExpr(
        "doc.doc_id", "doc.`text copy` as text", "doc.runs as other", "runs", "collapsed").collect()}
    assert periodic_runs(docs).count() == len(texts)
    assert all(r["other"] == "r" for r in rows.values())
    assert [(len(rows[t]["runs"]), rows[t]["collapsed"]) for t in texts[:4]] == [(0, ""), (0, ""), (0, ""), (0, "one two three")]
    assert [tuple(x) for x in rows[texts[4]]["runs"]] == [(0, 20, 4)] and rows[texts[4]]["collapsed"] == "and then it said end"
    assert [tuple(x) for x in rows[texts[6]]["runs"]] == [(0, 140_000, 2)] and rows[texts[6]]["collapsed"] == "a b c"
    assert [tuple(x) for x in rows[texts[7]]["runs"]] == [(0, 12, 1)]
    assert periodic_runs(docs.limit(0)).collect() == []
