"""Language identification: exact code lengths, held-out accuracy and edge cases."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricelens.llm.language import ORDER, ContextTrees, identify, sample_texts

VOCABULARY = {"en": "the of and water house running through", "de": "der die und wasser haus laufen durch", "fr": "le la et eau maison courir à travers"}


def sentence(lang, rng, n=12):
    return " ".join(rng.choice(VOCABULARY[lang].split()) for _ in range(n))


def plain_length(train, text):
    """Bits of ``text`` by walking the context tree byte by byte."""
    follow = {}
    for t in train:
        data = b"\0" * ORDER + t.encode()
        for i in range(ORDER, len(data)):
            for k in range(ORDER + 1):
                follow.setdefault(data[i - k : i], Counter())[data[i]] += 1
    data, bits = b"\0" * ORDER + text.encode(), 0.0
    for i in range(ORDER, len(data)):
        for k in range(ORDER, -1, -1):
            seen = follow.get(data[i - k : i])
            if seen is None:
                continue
            weight = seen.total() + len(seen)
            if data[i] in seen:
                bits -= math.log2(seen[data[i]] / weight)
                break
            bits -= math.log2(len(seen) / weight)
        else:
            bits += 8
    return bits


def test_code_lengths_equal_a_walk_through_the_tree():
    rng = random.Random(1)
    train = {lang: [sentence(lang, rng) for _ in range(8)] for lang in VOCABULARY}
    trees = ContextTrees.train(train)
    from pricelens.llm.language import _codes
    for text in [sentence("de", rng), "zebra ☃ über", "t", "the the qqq"]:
        total = trees.lengths(_codes(text.encode())).sum(0)
        for i, lang in enumerate(trees.languages):
            assert total[i] == pytest.approx(plain_length(train[lang], text), rel=1e-4)


def test_held_out_accuracy_and_edge_cases(spark):
    rng = random.Random(2)
    rows = [(i, sentence(lang := rng.choice(list(VOCABULARY)), rng), lang, "x") for i in range(600)]
    odd = [(1000, None, "en", "x"), (1001, "12 -- ☃", "en", "x"), (1002, "", None, "x"), (None, sentence("fr", rng) * 2000, None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    found = {r.doc.doc_id: r for r in identify(docs, F.col("doc_id") % 3 != 1).collect()}
    held_out = [(found[i].lang_pred, lang) for i, _, lang, _ in rows if i % 3 == 1]
    assert sum(a == b for a, b in held_out) >= 0.99 * len(held_out)
    assert [found[i].lang_pred for i in (1000, 1001, 1002, None)] == ["und", "und", "und", "fr"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_a_language_of_long_texts_only_is_learned_within_the_bound(spark):
    rng = random.Random(7)
    rows = [(i, sentence("en", rng), "en") for i in range(50)] + [(100 + i, sentence("de", rng, 60_000), "de") for i in range(6)] + [(1, sentence("de", rng), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert identify(docs, F.lit(True)).where("doc.lang is null").first().lang_pred == "de"
    sample = sample_texts(docs, "text", "lang", 500_000, 42)
    assert 200_000 < sum(map(len, sample["de"])) < 900_000


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert identify(docs, F.lit(True)).first().lang_pred == "und"
    assert identify(docs.limit(0), F.lit(True)).count() == 0
