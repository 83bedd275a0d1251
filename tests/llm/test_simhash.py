"""SimHash groups against comparing every pair of fingerprints."""

import random
import re

import numpy as np
import pytest
import xxhash

from pricelens.llm.simhash import fingerprint, fuzzy_keys, links_in_bucket, near_copies, nearby_codewords


def plain(text, k):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[i : i + k]) for i in range(max(1, len(w) - k + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(prints, most):
    """For each fingerprint, the smallest one connected with it."""
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for p in label:
            best = min(label[q] for q in label if (p ^ q).bit_count() <= most)
            if best < label[p]:
                label[p], changed = best, True
    return label


def test_fingerprint_equals_the_definition():
    for text in ["", None, " \n", "One", "one two THREE", "É a b\x0bc d e F", "w " * 70000 + "x y z"]:
        assert fingerprint(text, 4) % 2**64 == plain(text, 4)


def test_every_word_has_its_codeword():
    near = nearby_codewords(np.arange(0, 1 << 23, 97))
    assert set(np.count_nonzero(near >= 0, axis=1)) == {1, 6}


def test_close_fingerprints_always_share_a_key():
    rng = random.Random(1)
    base = np.array([rng.getrandbits(64) for _ in range(4000)], np.uint64)
    flips = np.array([sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in base], np.uint64)
    keys = [[set() for _ in base] for _ in range(2)]
    for side, prints in enumerate((base, base ^ flips)):
        for key, at in zip(*fuzzy_keys(prints.view(np.int64))):
            keys[side][at].add(key)
    assert all(a & b for a, b in zip(*keys))


def test_bucket_links_connect_the_same_fingerprints():
    rng = random.Random(2)
    prints = [sum(1 << b for b in rng.sample(range(24), rng.randint(0, 6))) for _ in range(150)]
    links = list(links_in_bucket(np.array(prints), 4))
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    assert len(links) == len(set(prints)) - len(set(components(prints, 4).values()))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", " ", "one", "one"]
    for _ in range(40):  # made-up documents with edited copies
        own = rng.choices(words, k=rng.choice([30, 200, 600]))
        texts.append(" ".join(own))
        for _ in range(rng.randint(0, 8)):
            own[rng.randrange(len(own))] = rng.choice(words)
            texts.append(" ".join(own))
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [rows[0], (None, "one", "x"), (None, "null id", "x")]


def test_groups_equal_a_comparison_of_all_pairs(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = near_copies(docs).collect()
    label = components({fingerprint(t, 4) % 2**64 for _, t, _ in rows}, 4)
    smallest = {}
    for i, t, _ in rows:
        c = label[fingerprint(t, 4) % 2**64]
        smallest[c] = min([x for x in (i, smallest.get(c)) if x is not None], default=None)
    want = [(i, smallest[label[fingerprint(t, 4) % 2**64]]) for i, t, _ in rows]
    assert sorted(map(repr, ((r.doc_id, r.component_id) for r in found))) == sorted(map(repr, want))
    assert len({(r.doc_id, r.text_hash) for r in found if r.kept}) == len(smallest)


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
