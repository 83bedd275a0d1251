"""Language-model scores: exact counts and baseline, better than the baseline on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricelens.llm import context_mixing as cm
from pricelens.plans.store import materialize


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    stems = ["river", "stone", "light", "paper", "winter", "garden"]
    word = lambda: rng.choice(["the", "of", "and"]) if rng.random() < 0.5 else rng.choice(stems) + rng.choice(["s", "ing", "less", "y"]) + rng.choice(stems)
    rows = [(i, " ".join(word() for _ in range(rng.randint(1, 80))).title()) for i in range(700)]
    return rows + [(1001, None), (1002, ""), (1005, " \n"), (None, "The null id"), (1003, "word " * 9000), (1004, "É ☃ unseen"), (1004, "É ☃ unseen")]


def test_scores(spark, rows):
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in rows], "doc_id long, text string, score double").repartition(3)
    found = cm.score_texts(docs, F.col("doc_id") % 5 == 1).collect()
    tokens = lambda t: (t or "").encode().lower().split() + [None]
    counts = Counter(w for i, t in rows if i is None or i % 5 != 1 for w in tokens(t))
    norm = counts.total() + 0.5 * (len(counts) + 1)
    want = sorted((repr(i), i is not None and i % 5 == 1, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), counts.total(),
                   round(sum(math.log10((counts[w] + 0.5) / norm) for w in tokens(t)), 4)) for i, t in rows)
    assert sorted((repr(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == want
    held_out = [r for r in found if r.held_out]
    # Unlike the baseline, the model spreads its chances over all possible words.
    assert sum(r.score for r in held_out) > 1.02 * sum(r.base_score for r in held_out)
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)


def test_rare_words_keep_their_counts_in_a_large_vocabulary(spark):
    rng = random.Random(6)
    spelled = lambda: "".join(rng.choices("abcdefghij", k=9))
    common, rare, unseen = [spelled() for _ in range(101_000)], [spelled() for _ in range(300)], [spelled() for _ in range(300)]
    texts = [common[i : i + 1000] * 3 for i in range(0, len(common), 1000)] + [rare * 2]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([rare[::-1], unseen, *texts])], "doc_id long, text string")
    known, new = (r.score for r in cm.score_texts(docs, F.col("doc_id") < 2).orderBy("doc_id").limit(2).collect())
    assert known > new + 300  # ten times as likely for each word


def test_order_of_words_matters_and_partitions_hardly(spark):
    rng = random.Random(4)
    names = [rng.choice("bdfgklm") + rng.choice("aeiou") + rng.choice("nrst") + str(i) for i in range(60)]
    follow = {w: rng.sample(names, 3) for w in names}

    def text():
        words = [rng.choice(names)]
        while len(words) < 60:
            words.append(rng.choice(follow[words[-1]]))
        return words

    texts = [text() for _ in range(400)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(1000 + i, " ".join(rng.sample(t, len(t)))) for i, t in enumerate(texts[:40])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held_out = (F.col("doc_id") < 40) | (F.col("doc_id") >= 1000)
    score = lambda d: {r.doc_id: r.score for r in cm.score_texts(d, held_out).collect()}
    one, many = score(docs.coalesce(1)), score(docs.repartition(7))
    assert all(one[i] > 0.7 * one[1000 + i] for i in range(40))
    # Each task learns weights from its own texts, so single scores may differ, but not the model's quality.
    assert sum(many.values()) == pytest.approx(sum(one.values()), rel=0.1)


def mixer_of(*texts):
    """A model of some lists of words, and its log2 probabilities of the tokens of a text."""
    code = cm.ByteCode.of(np.bincount(np.frombuffer(b" ".join(w for t in texts for w in t), np.uint8), minlength=256))
    learner = cm.Learner(code, 16)
    for text in texts:
        learner.add(passage(text))
    *_, (_, sums, _, _) = learner.parts()
    table = np.stack([cm.pack(c[::2], c[1::2]) for c in learner.counts])
    return cm.Mixer(code, 16, table, learner.names, learner.votes, np.frombuffer(sums))


def passage(*texts):
    words = sorted({w for t in texts for w in t})
    return cm.Passage.of(words, np.array([words.index(w) for t in texts for w in t], np.int64), np.array([len(t) for t in texts]))


def test_chances_are_a_distribution_and_independent():
    mixer = mixer_of([b"abc", b"abd", b"abc", b"x" * 70_000], [b"abc", b"abd", b"abc"], [])
    some = [[b"abc", b"abd", b"new"], [], [b"x" * 70_000, b"abc"]]
    together = mixer.log2_chances(passage(*some))
    assert together == pytest.approx(np.concatenate([mixer.log2_chances(passage(t)) for t in some]))
    # The choices of a byte after the same beginning cover all bytes.
    spelled = cm.Spelling.of([b"ab" + bytes([b]) for b in range(256)], mixer.code, 16)
    packed = [mixer.table[k].take(s) for k, s in enumerate(spelled.slots)]
    bits = mixer._bits([*packed, np.zeros(len(spelled.bit), np.int16)], spelled.bit, spelled.node)
    last = np.concatenate([np.arange(e - mixer.code.length[b], e) for b, e in enumerate(spelled.first[1:])])
    assert sum(2 ** np.bincount(np.repeat(np.arange(256), mixer.code.length), bits[last])) == pytest.approx(1)


def test_counts_travel_whole():
    counts = np.array([[0, 254, 255], [256, 2_000_000_000, 1]], np.int32)
    assert cm.expand(cm.squeeze(counts)).tolist() == counts.ravel().tolist()
    assert cm.expand(cm.squeeze(counts[:, :0])).tolist() == []


def test_expected_words_are_voted_for():
    names, votes = np.array([5, 5, 5, 0], np.uint32), np.array([3, 3, 1, 0])
    cm.vote(names, votes, np.arange(4), np.array([5, 6, 6, 7], np.uint32), np.array([2, 1, 4, 1]))
    assert names.tolist() == [5, 5, 6, 7] and votes.tolist() == [5, 2, 3, 1]


def test_adapted_probabilities_equal_a_walk():
    texts, chance = [[0, 1, 0, 0], [], [2], [1, 1]], np.array([-3.0, -5.0, -7.0])
    want = []
    for t in texts:
        total = 0
        for share in cm.REUSE:
            p = 1.0
            for i, w in enumerate(t):
                p *= share * t[:i].count(w) / i + (1 - share) * 2 ** chance[w] if i else 2 ** chance[w]
            total += p / len(cm.REUSE)
        want.append(math.log2(total))
    every = np.array([w for t in texts for w in t])
    assert cm.adapted(chance[every], every, np.array([len(t) for t in texts])) == pytest.approx(want)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    r = cm.score_texts(docs, F.lit(True)).first()
    assert (r.train_tokens, r.n_known, r.base_score) == (0, 0, 0) and math.isfinite(r.score)
    assert cm.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_slices_are_stored_one_by_one(spark, monkeypatch):
    """A reader holds a group of stored rows in memory, and each row is a whole slice of texts."""
    stored = []

    def keep(df, **options):
        stored.append(materialize(df, **options))
        return stored[-1]

    monkeypatch.setattr(cm, "materialize", keep)
    monkeypatch.setattr(cm, "SLICE_BYTES", 100)
    docs = spark.createDataFrame([(i, "some words " * 9) for i in range(20)], "doc_id long, text string").coalesce(1)
    cm.score_texts(docs, F.lit(False))
    files = [pq.ParquetFile(f.removeprefix("file:")) for f in stored[0].inputFiles()]
    assert sum(f.num_row_groups for f in files) == stored[0].count() > 1
