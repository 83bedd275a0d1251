"""Repeated strings against a table of all strings."""

import random
from collections import Counter

import pytest

from pricelens.llm import repeats


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("crowded, shard", [(3000, 2 << 20), (3000, 500), (1, 2 << 20)])
def test_removed_bytes_equal_a_table_of_all_strings(spark, monkeypatch, crowded, shard):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard)
    monkeypatch.setattr(repeats, "PORTION", 500)
    rng = random.Random(6)
    fresh = lambda n: "".join(rng.choice("abcdeéß \n") for _ in range(n))
    passages = [fresh(rng.randint(30, 150)) for _ in range(12)]
    # Made-up texts: shared passages of many lengths, short periods, copies, null and empty texts.
    texts = [None, "", "short", "a" * 300, "ab" * 100, "a" * 63, "a" * 64, "xyz" * 50 + fresh(90)]
    for _ in range(160):
        texts.append("".join(rng.choice([fresh(rng.randint(0, 90)), rng.choice(passages)]) for _ in range(rng.randint(1, 12))))
    texts += [texts[20], texts[20], texts[21]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(4)
    found = {r.doc.doc_id: (r.n_bytes, r.n_bytes - len(r.kept), len(r.starts), bytes(r.kept)) for r in repeats.remove_repeats(docs, 64).collect()}
    for i, want in enumerate(expected(texts, 64)):
        assert found[i] == want, i


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
