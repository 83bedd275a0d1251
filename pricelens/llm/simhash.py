"""Near-duplicates by SimHash, found with fuzzy hashing through the Golay code.

Texts with similar shingles have 64-bit fingerprints that differ in few bits. The
binary Golay code (23, 12) covers every 23-bit word: exactly one codeword lies
within three bits, and at most six within four. Two words that differ in two bits or
fewer always have one of these codewords in common, so the codewords near a
segment of a fingerprint serve as its fuzzy keys.

A fingerprint has three segments. If two fingerprints differ in at most four bits,
then either one segment is equal and another differs in two bits at most, or each
of the three differs in one or two bits. Both cases share a key, so no pair is
missed; every pair found is verified on all 64 bits. Fingerprints that occur more
than once count once, and a bucket of many close fingerprints yields links that
connect them, never all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.components import connected_components
from pricelens.plans.store import materialize

SEED = 42
MAX_DISTANCE = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, repeats included.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are
    split at ASCII white space and A-Z lower-cased; a shorter text is one shingle, a
    text without words has fingerprint 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    n = max(1, len(words) - shingle + 1)
    spans = zip((ends - sizes)[:n].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), "<u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def _nearby_table() -> np.ndarray:
    """For each syndrome, the error patterns of up to four bits that have it, filled up with -1."""
    patterns = [sum(1 << b for b in bits) for k in range(5) for bits in combinations(range(23), k)]
    table = [[] for _ in range(1 << 11)]
    for p in patterns:
        table[_remainder(p)].append(p)
    return np.array([row + [-1] * (6 - len(row)) for row in table], np.int64)


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


_NEARBY = _nearby_table()
_HIGH = np.array([_remainder(i << 11) for i in range(1 << 12)], np.int64)


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of all codewords within four bits of each word; -1 where there are fewer than six."""
    errors = _NEARBY[_HIGH[words >> 11] ^ (words & 0x7FF)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the fingerprints, as ``(key, position in prints)``."""
    bits = prints.view(np.uint64)
    parts = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    near = [nearby_codewords(p) for p in parts]
    keys = []
    for kind, (same, other) in enumerate(permutations(range(3), 2)):
        keys.append(np.where(near[other] < 0, -1, kind << 36 | parts[same][:, None] << 12 | near[other]))
    a, b, c = near[0][:, :, None, None], near[1][:, None, :, None], near[2][:, None, None, :]
    every = np.where((a < 0) | (b < 0) | (c < 0), -1, 6 << 36 | a << 24 | b << 12 | c)
    keys = np.concatenate([*keys, every.reshape(len(bits), -1)], axis=1)
    at, column = np.nonzero(keys >= 0)
    return keys[at, column], at


def links_in_bucket(prints: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect exactly those fingerprints which chains of close pairs connect.

    Walks from one fingerprint to all close ones not reached yet, so dense groups
    take few comparisons and give one link for each member.
    """
    rest = np.unique(prints)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            x = reached.pop()
            close = np.bitwise_count((rest ^ x).view(np.uint64)) <= max_distance
            yield from ((int(y), int(x)) for y in rest[close])
            reached.extend(rest[close])
            rest = rest[~close]


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(zero_copy_only=False)
        for i in range(0, len(prints), 2000):
            part = prints[i : i + 2000]
            keys, at = fuzzy_keys(part)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[at])], ["key", "fingerprint"])


def _link(max_distance: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches come sorted by key; a bucket cut by the end of a batch is carried over."""
        seen: set[tuple[int, int]] = set()
        carry: list[np.ndarray] = []
        carried = None

        def give(found):
            new = [x for x in dict.fromkeys(found) if x not in seen]
            if len(seen) < 100_000:  # only spares repeats
                seen.update(new)
            u, v = zip(*new) if new else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])

        for batch in batches:
            keys, prints = (batch[c].to_numpy(zero_copy_only=False) for c in ("key", "fingerprint"))
            if not len(keys):
                continue
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            ends = np.r_[starts[1:], len(keys)]
            if carried is not None and keys[0] == carried:
                carry.append(prints[: ends[0]])
                starts, ends = starts[1:], ends[1:]
                if not len(starts):
                    continue
            found = list(links_in_bucket(np.concatenate(carry), max_distance)) if carry else []
            carry, carried = [prints[starts[-1] :]], keys[-1]
            starts, ends = starts[:-1], ends[:-1]
            sizes = ends - starts
            pairs = starts[sizes == 2]  # most buckets with company hold two
            close = np.bitwise_count((prints[pairs] ^ prints[pairs + 1]).view(np.uint64)) <= max_distance
            found += zip(prints[pairs[close]].tolist(), prints[pairs[close] + 1].tolist())
            for a, b in zip(starts[sizes > 2], ends[sizes > 2]):
                found += links_in_bucket(prints[a:b], max_distance)
            yield give(found)
        if carry:
            yield give(links_in_bucket(np.concatenate(carry), max_distance))

    return link


def fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``text_hash`` (XXH64 of the text) and ``fingerprint`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(prints, pa.int64())], ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(run, f"doc_id {kind}, text_hash long, fingerprint long")


def near_copies(
    docs: DataFrame, shingle: int = 4, max_distance: int = MAX_DISTANCE, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Group documents connected by fingerprints that differ in ``max_distance`` bits at most (up to 4).

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the smallest id in the group; null only if
    all its ids are null) and ``kept``: true for one document of each group, that
    with the smallest id. Null, empty and blank texts have fingerprint 0 and are
    linked like any other. Of repeated rows that would stay, all are marked.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance is {max_distance}; the keys reach {MAX_DISTANCE} bits")
    prints = materialize(fingerprints(docs, shingle, text, doc_id))
    distinct = prints.select("fingerprint").distinct()
    keys = distinct.mapInArrow(_expand, "key long, fingerprint long")
    links = materialize(keys.repartition("key").sortWithinPartitions("key").mapInArrow(_link(max_distance), "u long, v long"))
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    placed = prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = placed.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
    return placed.join(first, "component").select(
        "doc_id", "text_hash", "fingerprint", F.col("first.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))).alias("kept"))
