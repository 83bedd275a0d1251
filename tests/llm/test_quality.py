"""Document quality: measures against a plain Python count, and the verdicts."""

import re
from collections import Counter

import pytest

from pricelens.llm.quality import Rule, judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")

PROSE = " ".join(f"the word{i} of a page{i * 7} is written for reader{i}" for i in range(12))
# Made-up rows: ordinary prose, junk and edge cases.
TEXTS = [
    PROSE, PROSE.replace(" is ", " ### "), "spam " * 80, "", "   \n\t ", None, "one", "a b c a b c",
    "x y\nx y\n \n\nx y\r\nz", "é è ünï \x0b☃ & |", "a b a b a b a", PROSE + "\n" + PROSE, "w\n" * 3000, "a b c d " * 9000,
]


def counted(text):
    w = WORD.findall(text or "")
    windows = list(zip(w, w[1:], w[2:]))
    often = Counter(windows)
    marked = {i + k for i, t in enumerate(windows) if often[t] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(w) < 50 or 100 * len(marked) > 50 * len(w)
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(marked), failed)


@pytest.fixture(scope="module")
def judged(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, measures string")
    return {r.doc.doc_id: r for r in judge(docs).collect()}


def test_measures_equal_a_plain_count(judged):
    for i, text in enumerate(TEXTS):
        m = judged[i].measures
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, judged[i].base_failed) == counted(text), text


def test_prose_is_kept_and_junk_is_not(judged):
    assert [i for i, r in judged.items() if r.kept] == [0]
    assert judged[0].doc.measures == "kept"


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, PROSE)] * 3, "doc_id long, text string")
    assert judge(docs).where("kept").count() == 3
    assert judge(docs.limit(0)).count() == 0


def test_rules_are_a_parameter(spark):
    docs = spark.createDataFrame([("one two",)], "text string")
    assert judge(docs, base_rules=[Rule("n_words", low=2)], rules=[]).first().kept
