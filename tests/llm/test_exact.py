"""Exact duplicates against a plain grouping in Python."""

import hashlib
import re
from collections import defaultdict

import pytest

from pricelens.llm.exact import mark_copies, select_rows

LONG = "long text " * 5000
# Made-up rows with copies, other whitespace, shared prefixes, nulls and repeated rows.
ROWS = [
    (1, "a b"), (2, "ab"), (3, "a  b\n"), (4, "a\x0bb "), (5, None), (6, ""), (7, " \t"), (8, LONG), (9, LONG + " "), (10, LONG + "x"),
    (11, "é b"), (12, "éb"), (None, "ab"), (None, "solo"), (14, "twin"), (14, "twin"), (15, LONG[:-2] + "u"),
]
SCHEMA = "doc_id long, text string"


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i or 0))
    out = []
    for bare, members in groups.items():
        first = min(members)
        keep = None if first[1] else first[2]
        for n, m in enumerate(sorted(members)):
            out.append((None if m[1] else m[2], keep, len(members), n == 0, hashlib.sha256(bare.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("digest_all", [True, False])
def test_groups_equal_a_plain_grouping(spark, digest_all):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ROWS], SCHEMA + ", digest string").repartition(5)
    found = mark_copies(docs, digest_all=digest_all).select("doc_id", "keep_id", "group_size", "kept", "digest").collect()
    want = expected(ROWS)
    if not digest_all:
        want = [(*w[:4], w[4] if w[2] > 1 else None) for w in want]
        found = [(*f[:4], f.digest if f.group_size > 1 else None) for f in found]
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_kept_rows_come_back_once_with_all_columns(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ROWS], SCHEMA + ", hash string")
    kept = select_rows(docs, mark_copies(docs).where("kept"))
    assert kept.columns == docs.columns
    assert kept.count() == sum(r[3] for r in expected(ROWS))


def test_empty_table(spark):
    assert mark_copies(spark.createDataFrame([], SCHEMA)).count() == 0
