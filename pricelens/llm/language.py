"""Language identification by prediction with partial matching over bytes.

For each language a context tree of variable order is counted from labelled texts: how
often each byte follows the last 0 to 4 bytes. A byte not seen in a context costs
an escape to the next shorter one, down to equal odds for all 256 bytes. The
statistics are frozen after training, so the code length of a byte depends on its
last four bytes only and is tabulated once for all languages. A text's language is
the one whose tree gives the shortest code for the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4  # bytes of context
SAMPLE_BYTES = 1_000_000  # text per language that the trees are counted from, about
PASSAGE = 20_000  # characters; longer texts are sampled in passages
UNDETERMINED = "und"


def _codes(data: bytes) -> np.ndarray:
    """For each byte, it and the ``ORDER`` bytes before it as one number; zeros stand before the start."""
    b = np.frombuffer(b"\0" * ORDER + data, np.uint8).astype(np.int64)
    code = np.zeros(len(data), np.int64)
    for k in range(ORDER + 1):
        code = code << 8 | b[k : k + len(data)]
    return code


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the keys stand in the sorted table, and whether they do."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass(frozen=True)
class ContextTrees:
    """Frozen code lengths in bits, per order: ``grams`` (context and byte) with ``costs``, and
    ``contexts`` with ``escapes``; one column per language."""

    languages: list[str]
    grams: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    @classmethod
    def train(cls, texts: dict[str, list[str]]) -> ContextTrees:
        """Count the trees of all languages; escapes get the weight of the number of different bytes seen."""
        languages = sorted(texts)
        codes = [np.sort(np.concatenate([_codes(t.encode()) for t in texts[x]] or [np.zeros(0, np.int64)])) for x in languages]
        tree = cls(languages, [], [], [], [])
        for order in range(ORDER + 1):
            mask = (1 << 8 * (order + 1)) - 1
            counted = [np.unique(c & mask, return_counts=True) for c in codes]
            grams = np.unique(np.concatenate([np.zeros(0, np.int64), *(g for g, _ in counted)]))
            contexts = np.unique(grams >> 8)
            counts, escapes = np.zeros((len(grams), len(languages))), np.zeros((len(contexts), len(languages)))
            totals = np.zeros_like(escapes)
            for i, (g, n) in enumerate(counted):
                counts[np.searchsorted(grams, g), i] = n
                at = np.searchsorted(contexts, g >> 8)
                escapes[:, i] = np.bincount(at, minlength=len(contexts))
                totals[:, i] = np.bincount(at, n, minlength=len(contexts))
            weight = np.maximum(totals + escapes, 1)
            cost_of_escape = np.where(escapes > 0, np.log2(weight) - np.log2(np.maximum(escapes, 1)), 0)
            above = np.searchsorted(contexts, grams >> 8)
            seen = np.log2(weight[above]) - np.log2(np.maximum(counts, 1))
            unseen = cost_of_escape[above] + tree.lengths(grams, order - 1)
            for parts, values in ((tree.grams, grams), (tree.costs, np.where(counts > 0, seen, unseen).astype(np.float32)),
                                  (tree.contexts, contexts), (tree.escapes, cost_of_escape.astype(np.float32))):
                parts.append(values)
        return tree

    def lengths(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Code lengths of the last byte of each code under contexts of up to ``order`` bytes."""
        out = np.zeros((len(codes), len(self.languages)), np.float32)
        rows = np.arange(len(codes))
        for k in range(order, -1, -1):
            own = codes[rows] & (1 << 8 * (k + 1)) - 1
            at, known = _find(self.grams[k], own)
            out[rows[known]] += self.costs[k][at[known]]
            rows, own = rows[~known], own[~known]
            at, known = _find(self.contexts[k], own >> 8)
            out[rows[known]] += self.escapes[k][at[known]]
        out[rows] += 8
        return out

    def predict(self, text: str, portion: int = 1 << 18) -> tuple[str, float]:
        """The language with the shortest code for the text, and its probability among all, if equally likely before."""
        codes = _codes(text.encode())
        total = sum((self.lengths(codes[i : i + portion]).sum(0, dtype=np.float64) for i in range(0, len(codes), portion)), np.zeros(len(self.languages)))
        best = int(total.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(total[best] - total, -1000)).sum())


def sample_texts(labelled: DataFrame, text: str, lang: str, sample_bytes: int, seed: int) -> dict[str, list[str]]:
    """A seeded sample of about ``sample_bytes`` of text for each language, in whole texts or passages of long ones."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r.lang: r.size for r in rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).collect()}
    if not sizes:
        return {}
    share = F.element_at(F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_bytes / max(n, 1))))), F.col("lang"))
    draw = lambda number: F.pmod(number, F.lit(1 << 30)) / F.lit(float(1 << 30))
    passages = F.sequence(F.lit(0), F.floor(F.greatest(F.length("text") - 1, F.lit(0)) / PASSAGE).cast("int"))
    # As a variable of the outer function, the hash of a text is computed once for all its passages.
    drawn = F.transform(F.array(F.xxhash64(F.lit(seed), "text")), lambda h: F.filter(
        passages, lambda i: draw(F.when(i == 0, h).otherwise(F.xxhash64(h, i))) < share))[0]
    cut = F.transform(drawn, lambda i: F.substr(F.col("text"), i * PASSAGE + 1, F.lit(PASSAGE)))
    chosen = rows.select("lang", F.explode(cut).alias("text")).distinct().toPandas()  # copies of a text are drawn together
    return {k: sorted(chosen.text[chosen.lang == k]) for k in sizes}


def identify(
    docs: DataFrame, train_on: Column, text: str = "text", lang: str = "lang", sample_bytes: int = SAMPLE_BYTES, seed: int = 42
) -> DataFrame:
    """Predict the language of every whole text.

    The trees are counted from a bounded sample of the rows where ``train_on`` holds and
    ``lang`` is given. Returns ``doc`` (a struct of all input columns but the text), ``lang_pred`` and ``score``
    (0 to 1). Texts that are null or have no letter are ``und`` with score 0, as is every text when there is
    nothing to learn from. Ties go to the first language by name. One row comes
    back for each input row.
    """
    trees = ContextTrees.train(sample_texts(docs.where(train_on), text, lang, sample_bytes, seed))
    shared = docs.sparkSession.sparkContext.broadcast(trees)  # bounded by the sample
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    packed = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("doc"), F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            found = [own.predict(t) if t and own.languages else (UNDETERMINED, 0.0) for t in batch["text"].to_pylist()]
            names, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc", "lang_pred", "score"])

    shape = packed.select("doc", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return packed.mapInArrow(run, shape)
