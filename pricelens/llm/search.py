"""Ranked lexical search for a set of queries over all documents, exact although few texts are scored.

An index pass turns texts into bit-sliced Bloom signatures. Documents of similar size form a block; a
slice holds one bit of each of them, and a term belongs to three slices. The documents that have a
bit in all three may hold the term, all others don't. Doubling levels of a term's
frequency are entered like terms of their own, so the slices of a query's terms add up to an upper
bound of every document's score. The leaders by upper bound are scored exactly first. All documents
whose bound reaches the last score on that list are then scored exactly too, and the others provably rank lower.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from pricelens.llm.batches import portions, split_words
from pricelens.operators.dims import bounded_broadcast
from pricelens.plans.store import materialize

SLICES_PER_TERM = 3
BITS_PER_TERM = 12
BLOCK_DOCS = 1024
BLOCK_BITS = 1 << 25
# Queries searched in one pass over the documents.
QUERY_BLOCK = 1000
QUERY_BLOCK_TERMS = 100_000
# Documents to score, as pairs of longs, are broadcast up to this many and joined by a shuffle beyond it.
BROADCAST_DOCS = 1_000_000

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
_PLAIN = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_PLAIN[65:91] += 32


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in one array, and how many each text has."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    plain = _PLAIN[np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]]
    return split_words(pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(plain)))


def _frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Each text's distinct terms: text, place in the vocabulary and frequency; the vocabulary; the terms of each text."""
    terms, sizes = _terms(texts)
    coded = terms.dictionary_encode()
    distinct = max(1, len(coded.dictionary))
    pairs, often = np.unique(np.repeat(np.arange(len(sizes)), sizes) * distinct + coded.indices.to_numpy(), return_counts=True)
    return pairs // distinct, pairs % distinct, often, coded.dictionary, sizes


def _hashes(terms: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(t) for t in terms], np.uint64)


def _slices(hashes: np.ndarray, level: np.ndarray | int, width: int) -> np.ndarray:
    """The slices, out of ``width``, of terms at a level of their frequency."""
    x = (hashes + np.uint64(1) + np.asarray(level, np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    first, step = x >> np.uint64(32), (x & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    return np.array([(first + np.uint64(j) * step) % np.uint64(width) for j in range(SLICES_PER_TERM)], np.int64)


@dataclass
class _Queries:
    """Distinct terms of a block of queries; ``query``, ``term`` and ``times`` say which query has which term how often."""

    terms: list[str]
    query: np.ndarray
    term: np.ndarray
    times: np.ndarray
    size: int
    hashes: np.ndarray = field(init=False)
    weights: np.ndarray = field(init=False)
    documents: int = 0
    all_terms: int = 1

    def __post_init__(self) -> None:
        self.hashes = _hashes([t.encode() for t in self.terms])

    def learn(self, documents: int, all_terms: int, holding: dict[int, int]) -> None:
        """Take the corpus counts: documents with terms, their terms, and documents holding each query term."""
        self.documents, self.all_terms = documents, max(1, all_terms)
        self.weights = np.array(
            [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(self.terms))], np.int64)

    def share(self, often: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
        """What a term that occurs ``often`` in a text of ``sizes`` terms adds to a score, for a weight of 1."""
        spread = 75 + 25 * sizes.astype(np.int64) * self.documents // self.all_terms
        return 1_000_000_000 * often // (1000 * often + 12 * spread)

    def add_up(self, terms: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Queries that have any of ``terms``, and their weighted sums of ``values`` (a row for each term)."""
        row = np.full(len(self.terms), -1)
        row[terms] = np.arange(len(terms))
        has = row[self.term] >= 0
        query, term = self.query[has], self.term[has]
        starts = np.flatnonzero(np.diff(query, prepend=-1))
        if not len(starts):
            return starts, np.zeros((0, values.shape[1]), np.int64)
        return query[starts], np.add.reduceat(values[row[term]] * (self.weights[term] * self.times[has])[:, None], starts, axis=0)


def _parse(rows: list[Row]) -> _Queries:
    """The terms of (query, text) rows."""
    terms, sizes = _terms(pa.array([r["text"] for r in rows], pa.string()))
    counts = Counter(zip(np.repeat(np.arange(len(rows)), sizes).tolist(), terms.to_pylist()))
    known = {t: i for i, t in enumerate(dict.fromkeys(t for _, t in counts))}
    table = np.array(sorted((q, known[t], n) for (q, t), n in counts.items()), np.int64).reshape(-1, 3)
    return _Queries(list(known), table[:, 0], table[:, 1], table[:, 2], len(rows))


def _blocks(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Texts in blocks of similar numbers of keys."""
    order = np.argsort(keys, kind="stable")
    start = 0
    for i in range(1, len(order) + 1):
        if i == len(order) or i - start == BLOCK_DOCS or keys[order[i]] > 1.5 * keys[order[start]] + 8 or (
                (i - start + 8) * BITS_PER_TERM * keys[order[i]] > BLOCK_BITS):
            yield order[start:i]
            start = i


def _indexer(terms: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = pa.array(terms, pa.string())
        for batch in batches:
            for part in portions(batch, batch["text"], most=8_000_000):
                text, term, often, vocabulary, sizes = _frequencies(part["text"])
                place = pc.fill_null(pc.index_in(vocabulary, asked), len(terms)).to_numpy(zero_copy_only=False)
                holding = np.bincount(place[term], minlength=len(terms) + 1)[: len(terms)]
                levels = np.frexp(often)[1]
                level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
                hashes, text = np.repeat(_hashes(vocabulary.cast(pa.binary()).to_pylist())[term], levels), np.repeat(text, levels)
                keys = np.bincount(text, minlength=len(sizes))
                ends = np.cumsum(keys)
                counted = [[int((sizes > 0).sum())], [int(sizes.sum())], [[{"term": int(i), "n": int(holding[i])} for i in np.flatnonzero(holding)]]]
                for block in _blocks(keys):
                    width = BITS_PER_TERM * max(1, int(keys[block].max()))
                    bits = np.zeros((width, -(-len(block) // 8) * 8), bool)
                    own = np.concatenate([np.arange(ends[d] - keys[d], ends[d]) for d in block])
                    bits[_slices(hashes[own], level[own], width), np.repeat(np.arange(len(block)), keys[block])] = True
                    docs = pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), part["doc"].take(pa.array(block)))
                    yield pa.RecordBatch.from_arrays(
                        [docs, pa.array([sizes[block].tolist()], pa.list_(pa.int64())), pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary()),
                         *(pa.array(c, t) for c, t in zip(counted, (pa.int64(), pa.int64(), pa.list_(pa.struct([("term", pa.int32()), ("n", pa.int64())])))))],
                        ["docs", "sizes", "slices", "n_docs", "n_terms", "holding"])
                    counted = [[None]] * 3  # the counts of a part stand beside its first block

    return run


def _bounds(queries: _Queries, sizes: np.ndarray, slices: np.ndarray) -> np.ndarray:
    """An upper bound of each query's score (row) in each document (column) of a block."""
    bounds = np.zeros((queries.size, len(sizes)), np.int64)
    terms, present, below = np.arange(len(queries.terms)), np.uint8(255), 0
    for level in range(63):
        at = _slices(queries.hashes[terms], level, len(slices))
        present = np.bitwise_and.reduce(slices[at], axis=0) & present
        some = present.any(axis=1)
        terms, present = terms[some], present[some]
        if not len(terms):
            break
        share = queries.share(2 ** min(level + 1, 30) - 1 if level < 30 else 2**33, sizes)
        found, sums = queries.add_up(terms, np.unpackbits(present, axis=1, count=len(sizes)))
        bounds[found] += sums * (share - below)
        below = share
    return bounds


def _each_block(queries: _Queries, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            sizes = batch["sizes"][i].values.to_numpy()
            slices = np.frombuffer(batch["slices"][i].as_buffer(), np.uint8).reshape(-1, -(-len(sizes) // 8))
            yield batch["docs"][i].values, _bounds(queries, sizes, slices)


def _leaders(queries: _Queries, top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The documents with the highest bounds for each query, of those that one task reads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, at, docs, seen = np.zeros((queries.size, 0), np.int64), np.zeros((queries.size, 0), np.int64), [], 0
        for block, bounds in _each_block(queries, batches):
            best = np.hstack([best, bounds])
            at = np.hstack([at, np.broadcast_to(np.arange(seen, seen + len(block)), bounds.shape)])
            docs.append(block)
            seen += len(block)
            if best.shape[1] > top:
                first = np.argpartition(-best, top - 1, axis=1)[:, :top]
                best, at = np.take_along_axis(best, first, 1), np.take_along_axis(at, first, 1)
        if docs:
            query, place = np.nonzero(best)
            chosen = pa.concat_arrays(docs).take(pa.array(at[query, place]))
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(best[query, place]), chosen], ["query", "bound", "doc"])

    return run


def _reaching(queries: _Queries, least: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents whose bound for any query reaches its ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, bounds in _each_block(queries, batches):
            yield pa.RecordBatch.from_arrays([docs.filter(pa.array((bounds >= least[:, None]).any(axis=0)))], ["doc"])

    return run


def _scorer(queries: _Queries, top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Exact scores; of each slice of documents only the ``top`` for each query come back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = pa.array(queries.terms, pa.string())
        for batch in batches:
            for portion in portions(batch, batch["text"], most=2_000_000):
                for start in range(0, portion.num_rows, 512):
                    part = portion.slice(start, 512)
                    text, term, often, vocabulary, sizes = _frequencies(part["text"])
                    place = pc.fill_null(pc.index_in(vocabulary, asked), -1).to_numpy(zero_copy_only=False)[term]
                    text, often, place = (x[place >= 0] for x in (text, often, place))
                    terms, row = np.unique(place, return_inverse=True)
                    values = np.zeros((len(terms), len(sizes)), np.int64)
                    values[row, text] = queries.share(often, sizes[text])
                    query, scores = queries.add_up(terms, values)
                    order = pc.sort_indices(part["doc_id"], null_placement="at_end").to_numpy()
                    scores = scores[:, order]
                    first = np.argsort(-scores, axis=1, kind="stable")[:, :top]
                    scores = np.take_along_axis(scores, first, 1)
                    found, column = np.nonzero(scores)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query[found], pa.int32()), part["doc_id"].take(pa.array(order[first[found, column]])), pa.array(scores[found, column])],
                        ["query", "doc_id", "score"])

    return run


def _highest(rows: DataFrame, top: int, *order) -> DataFrame:
    """Each query's ``top`` rows, with their ``rank``."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= top)


def _in_blocks(queries: DataFrame) -> Iterator[list[Row]]:
    block, size = [], 0
    for row in queries.toLocalIterator():
        length = len(row["text"]) // 2
        if block and (len(block) == QUERY_BLOCK or size + length > QUERY_BLOCK_TERMS):
            yield block
            block, size = [], 0
        block.append(row)
        size += length
    if block:
        yield block


def search(docs: DataFrame, queries: DataFrame, top: int = 20, text: str = "text", doc_id: str = "doc_id",
           query_text: str = "text", query_id: str = "item_id") -> DataFrame:
    """Rank all documents for each query: ``item_id`` (named ``query_id`` in general), ``rank`` from 1, ``doc_id`` and ``score``.

    Only documents with a score above 0 are ranked, ``top`` at most; of equal scores the smallest ``doc_id`` comes first
    (null last). Terms ignore the case of A-Z only. Null and empty documents have no terms
    and count nowhere; queries without terms get no rows. Documents that occur in repeated rows are
    ranked as often as they occur, repeated queries once. Whole texts of any length are indexed. Queries
    are searched in blocks of ``QUERY_BLOCK``, each with its own pass over the documents.
    """
    keyed = docs.select(F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("hash")).alias("doc"), F.col(text).alias("text"))
    kind = docs.schema[doc_id].dataType.simpleString()
    doc = f"struct<doc_id:{kind},hash:bigint>"
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).where("text is not null").distinct()
    found = None
    for rows in _in_blocks(asked):
        block = _parse(rows)
        if not block.terms:
            continue
        index = materialize(keyed.mapInArrow(_indexer(block.terms), f"docs array<{doc}>, sizes array<long>, slices binary, n_docs long, n_terms long, "
                                             "holding array<struct<term:int,n:long>>"))
        total = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        holding = index.select(F.inline("holding")).groupBy("term").agg(F.sum("n")).collect()  # a row for each query term at most
        block.learn(total[0] or 0, total[1] or 0, dict(map(tuple, holding)))
        signatures = index.select("docs", "sizes", "slices")

        def score(chosen: DataFrame) -> DataFrame:
            chosen = bounded_broadcast(materialize(chosen.select("doc.*").distinct()), BROADCAST_DOCS)
            texts = keyed.select("doc.*", "text")
            same = (texts["hash"] == chosen["hash"]) & texts["doc_id"].eqNullSafe(chosen["doc_id"])
            scored = texts.join(chosen, same, "left_semi").select("doc_id", "text").mapInArrow(
                _scorer(block, top), f"query int, doc_id {kind}, score long")
            return _highest(scored, top, F.desc("score"), F.asc_nulls_last("doc_id"))

        leaders = _highest(signatures.mapInArrow(_leaders(block, top), f"query int, bound long, doc {doc}"), top, F.desc("bound"))
        least = np.ones(block.size, np.int64)
        for r in score(leaders).where(F.col("rank") == top).collect():  # a row for each query at most
            least[r["query"]] = r["score"]
        best = score(signatures.mapInArrow(_reaching(block, least), f"doc {doc}"))
        ids = docs.sparkSession.createDataFrame([(i, r["id"]) for i, r in enumerate(rows)], f"query int, {query_id} {asked.schema['id'].dataType.simpleString()}")
        named = best.join(F.broadcast(ids), "query").select(query_id, "rank", "doc_id", "score")
        found = named if found is None else found.unionByName(named)
    if found is None:
        found = docs.sparkSession.createDataFrame([], f"{query_id} {asked.schema['id'].dataType.simpleString()}, rank int, doc_id {kind}, score long")
    return found
