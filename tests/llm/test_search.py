"""Ranked search against scoring every document in plain Python."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from pricelens.llm import search
from pricelens.llm.search import search as find

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, queries, top):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    documents, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for q, text in dict.fromkeys(queries):
        scores = []
        for i, c in counted:
            spread = 75 + 25 * sum(c.values()) * documents // max(1, total)
            s = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * spread))
                    for t in terms(text) if t in c)
            scores.append((-s, i is None, i))
        out += [(q, n, i, -s) for n, (s, _, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:top], 1)]
    return sorted(out, key=str)


def corpus():
    rng = random.Random(3)
    common, rare = [f"w{i}" for i in range(40)], [f"rare{i}é" for i in range(400)]
    texts = [" ".join(rng.choices(common, k=rng.randint(1, 60)) + rng.choices(rare, k=rng.randint(0, 9))) for _ in range(700)]
    texts += [texts[5]] * 60 + ["W1, w2;W3\x00rare7É " * 3000, None, "", "...", "w1 " * 70_000]
    docs = [(i, t) for i, t in enumerate(texts)]
    rng.shuffle(docs)
    queries = [(i, " ".join(rng.sample(common, 5) + rng.choices(rare, k=4)) + " unseen w1 w1") for i in range(30)]
    return docs + [docs[3], docs[3]], queries + [queries[0], (90, None), (91, ""), (92, "unseen"), (93, "-"), (94, texts[5])]


@pytest.mark.parametrize("block", [1000, 7])
def test_ranks_like_scoring_everything(spark, monkeypatch, block):
    monkeypatch.setattr(search, "QUERY_BLOCK", block)
    docs, queries = corpus()
    got = find(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
               spark.createDataFrame(queries, "item_id long, text string"), top=20)
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, queries, 20)


def test_few_texts_are_scored_exactly(spark, monkeypatch):
    """Bounds leave out most documents without the query's rare terms."""
    docs, queries = corpus()
    block = search._parse([{"text": t} for _, t in queries[:30]])
    batch = pa.RecordBatch.from_pydict({"doc": [{"doc_id": i, "hash": 0} for i, _ in docs], "text": [t for _, t in docs]})
    rows = list(search._indexer(block.terms)([batch]))
    counts = {k: sum(r[k][0].as_py() or 0 for r in rows) for k in ("n_docs", "n_terms")}
    holding = Counter({h["term"]: h["n"] for r in rows for h in r["holding"][0].as_py() or []})
    block.learn(counts["n_docs"], counts["n_terms"], holding)
    exact = {(r[0], r[2]): r[3] for r in plain(docs, queries[:30], len(docs))}
    above = total = 0
    for found, bounds in search._each_block(block, rows):
        for column, doc in enumerate(found.to_pylist()):
            for q in range(30):
                assert bounds[q, column] >= exact.get((q, doc["doc_id"]), 0)
                above += bounds[q, column] - exact.get((q, doc["doc_id"]), 0)
                total += exact.get((q, doc["doc_id"]), 0)
    assert above < 0.5 * total


def test_tables_without_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 5, "x"), (None, "a b", 5, "x")], "doc_id long, text string, rank int, query string")
    queries = spark.createDataFrame([("q", "A", 1)], "item_id string, text string, score int")
    assert [tuple(r)[:3] for r in find(docs, queries).orderBy("rank").collect()] == [("q", 1, 1), ("q", 2, None)]
    assert find(docs.limit(0), queries).collect() == [] and find(docs, queries.limit(0)).collect() == []
