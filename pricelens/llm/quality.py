"""Rule-based document quality: a table of thresholds compiled into one projection.

Every measure is a built-in Spark expression over the document's own text, so a
corpus of any size is judged in one scan, without a shuffle and without user
functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.text import WORD, words

SYMBOLS = "[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and a in that have with is it for on was as by at this are from "
    "der die und das den von zu mit sich des auf für nicht ist im dem ein eine "
    "le la les de et en un du une que est pour qui sur dans par au pas avec "
    "el y los se del las por con no para es al su lo"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``; ``None`` leaves a side open."""

    measure: str
    low: float | None = None
    high: float | None = None


# Too short, or mostly made of repeated phrases.
BASE_RULES = (
    Rule("n_words", low=50),
    Rule("repeated_word_ratio", high=0.5),
)

# Prose has words of ordinary length, few symbols, some function words and few repeated lines.
RULES = (
    Rule("mean_word_length", low=2, high=15),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_word_ratio", low=0.02),
    Rule("duplicate_line_ratio", high=0.5),
)


def passes(rules: Sequence[Rule]) -> Column:
    """One boolean expression over the ``measures`` struct that holds when every rule does."""
    verdict = F.lit(True)
    for rule in rules:
        value = F.col("measures")[rule.measure]
        if rule.low is not None:
            verdict = verdict & (value >= F.lit(rule.low))
        if rule.high is not None:
            verdict = verdict & (value <= F.lit(rule.high))
    return verdict


def _windows(w: Column) -> Column:
    """Every three-word window with its position, sorted so that equal windows are neighbours."""
    n = F.greatest(F.size(w) - 2, F.lit(0))
    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.sort_array(F.arrays_zip(
        F.slice(w, 1, n).alias("a"), F.slice(w, 2, n).alias("b"), F.slice(w, 3, n).alias("c"), positions.alias("at")))


def _repeated_words(windows: Column) -> Column:
    """How many words lie in a window that equals another one; each word counts once."""
    n = F.greatest(F.size(windows) - 1, F.lit(0))
    neighbours = F.arrays_zip(F.slice(windows, 1, n).alias("x"), F.slice(windows, 2, n).alias("y"))
    twins = F.filter(neighbours, lambda p: (
        (p["x"]["a"] == p["y"]["a"]) & (p["x"]["b"] == p["y"]["b"]) & (p["x"]["c"] == p["y"]["c"])))
    covered = F.transform(twins, lambda p: F.array(*(p[side]["at"] + k for side in "xy" for k in range(3))))
    return F.size(F.array_distinct(F.flatten(covered)))


def judge(
    docs: DataFrame,
    text: str = "text",
    base_rules: Sequence[Rule] = BASE_RULES,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Measure every document and apply the rules.

    Returns ``doc`` (a struct of all input columns, so their names cannot clash),
    ``measures`` (counts and ratios), ``base_failed`` and ``kept``. One row comes
    back for each input row, repeated rows included. Null, empty and blank texts
    have no words: all measures are 0 and ``base_failed`` is true.
    """
    known = sorted({form for w in stop_words for form in (w, w.capitalize())})
    source = F.coalesce(F.col(f"doc.`{text}`"), F.lit(""))
    with_word = F.filter(F.split(source, "\n"), lambda line: line.rlike(WORD))
    ratio = lambda x, y: F.coalesce(F.try_divide(F.col(x), F.col(y)), F.lit(0.0))
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words"]
    return (
        docs.select(F.struct("*").alias("doc"))
        .select("doc", words(source).alias("words"), with_word.alias("lines"), F.regexp_count(source, F.lit(SYMBOLS)).alias("n_symbols"))
        .select(
            "doc", "n_symbols",
            F.size("words").alias("n_words"),
            F.length(F.array_join("words", "")).alias("word_chars"),
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
            F.size(F.filter("words", lambda w: w.isin(known))).alias("n_stop_words"),
            _windows(F.col("words")).alias("windows"),
        )
        .withColumn("n_repeat_words", _repeated_words(F.col("windows")))
        .select("doc", F.struct(
            *(F.col(c).cast("long").alias(c) for c in counts),
            ratio("n_repeat_words", "n_words").alias("repeated_word_ratio"),
            ratio("word_chars", "n_words").alias("mean_word_length"),
            ratio("n_symbols", "n_words").alias("symbols_per_word"),
            ratio("n_stop_words", "n_words").alias("stop_word_ratio"),
            ratio("n_dup_lines", "n_lines").alias("duplicate_line_ratio"),
        ).alias("measures"))
        .withColumn("base_failed", ~passes(base_rules))
        .withColumn("kept", ~F.col("base_failed") & passes(rules))
    )


def select_good(docs: DataFrame, **options) -> DataFrame:
    """The documents that :func:`judge` keeps, with their own columns.

    The row number holds the filter above the measures; pushed below, it would
    compute them once for every rule.
    """
    judged = judge(docs, **options).withColumn("row", F.monotonically_increasing_id())
    return judged.where("kept and row >= 0").select("doc.*")
