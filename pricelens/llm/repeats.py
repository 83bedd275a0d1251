"""Remove byte strings that occur more than once anywhere in the corpus, with suffix arrays.

A suffix array over the whole corpus fits no machine, so the corpus is first cut
into pieces that can be compared apart. Every string of ``length`` bytes is put down to its
anchor, the short substring with the smallest hash. Equal strings have equal anchors,
so it is enough to compare strings with the same anchor. Neighbouring strings that share
an anchor form a context; each string of the corpus lies in exactly one.

Anchors that occur once are settled, and so are contexts that occur again as a whole. The
rest, the edges of repeated passages, is gathered by anchor into shards. In each, a
suffix array brings equal strings together, and common prefixes tell which reach the
full length. An anchor with too many different contexts for one task has its strings
compared by their hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from pricelens.llm.suffixes import common_prefixes, suffix_array
from pricelens.operators.dims import bounded_broadcast
from pricelens.plans.store import materialize

GRAM = 16  # bytes of an anchor
SHARD_BYTES = 2 << 20
CROWDED = 3000  # different contexts of an anchor that one shard takes
PORTION = 1 << 20
BROADCAST_ROWS = 2_000_000  # of one or two longs; larger tables are joined by a shuffle

_ODD = 0x9E3779B97F4A7C15


def _key(text: Column) -> Column:
    """Stands for a text: equal texts have the same repeats."""
    return F.struct(F.xxhash64(text).alias("hash"), F.octet_length(text).alias("size"))


def find_contexts(data: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor hash, first and last string start of each context of a text, portion by portion."""
    grams = length - GRAM + 1  # where the anchor of a string can be
    for begin in range(0, len(data) - length + 1, PORTION):
        part = np.frombuffer(data, np.uint8)[begin : begin + PORTION + length - 1]
        n = len(part)
        h = (part.astype(np.uint64) + np.uint64(1)) * np.uint64(_ODD)
        width, factor = 1, 0xD6E8FEB86659FD93
        while width < GRAM:
            h = h[:-width] * np.uint64(factor) + h[width:]
            factor, width = factor * factor % 2**64, width * 2
        h = (h ^ h >> np.uint64(31)) * np.uint64(_ODD)
        # The smallest hash in reach, the first one if several are equal.
        least = h & ~np.uint64(0x3FFFFF) | np.arange(len(h), dtype=np.uint64)
        width = 1
        while width * 2 <= grams:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        if width < grams:
            least = np.minimum(least[: n - length + 1], least[grams - width : grams - width + n - length + 1])
        anchor = (least & np.uint64(0x3FFFFF)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        last = np.r_[first[1:], len(anchor)] - 1
        yield h[anchor[first]].view(np.int64), first + begin, last + begin


def _contexts(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                data = text.as_py().encode()
                for anchor, first, last in find_contexts(data, length):
                    spans = zip(first.tolist(), (last + length).tolist())
                    content = np.fromiter((xxhash.xxh64_intdigest(data[a:b]) for a, b in spans), np.uint64, len(first)).view(np.int64)
                    yield pa.RecordBatch.from_pydict({
                        "key": pa.repeat(key, len(first)), "anchor": pa.array(anchor), "content": pa.array(content),
                        "first": pa.array(first, pa.int32()), "last": pa.array(last, pa.int32())})

    return run


def repeated_starts(contexts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where strings start that also start elsewhere in any of the (different) contexts.

    Returns the context's number, the first and the last start of each unbroken run.
    """
    joined = np.frombuffer(b"\0".join([*contexts, b""]), np.uint8).astype(np.int16)
    ends = np.cumsum([len(c) + 1 for c in contexts])
    symbols = joined + 1
    symbols[ends - 1] = 0  # no string reaches across a separator
    order = suffix_array(symbols)
    before, common = common_prefixes(np.minimum(symbols, 255), order, 4 * length)  # parts of two contexts at most are equal
    found = common >= length
    found[before[found]] = True
    starts = np.flatnonzero(found)
    owner = np.searchsorted(ends, starts, "right")
    inside = starts + length < ends[owner]
    starts, owner = starts[inside], owner[inside]
    new = np.r_[True, (np.diff(starts) > 1) | (np.diff(owner) > 0)][: len(starts)]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(starts)][: len(first)] - 1
    begin = (ends - [len(c) + 1 for c in contexts])[owner]
    return owner[first], (starts - begin)[first], (starts - begin)[last]


def _slice(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, contexts in zip(batch["key"], batch["text"], batch["contexts"]):
                data, own = text.as_py().encode(), pa.RecordBatch.from_struct_array(contexts.values)
                cuts = [data[a : b + length] for a, b in zip(own["first"].to_pylist(), own["last"].to_pylist())]
                yield pa.RecordBatch.from_pydict({
                    "key": pa.repeat(key, len(cuts)), "anchor": own["anchor"], "content": own["content"], "first": own["first"],
                    "crowded": own["crowded"], "bytes": pa.array(cuts, pa.binary())})

    return run


def _compare(length: int):
    def give(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts).combine_chunks()
        owner, begin, end = repeated_starts(rows["bytes"].to_pylist(), length)
        offset = rows["first"].to_numpy()[owner]
        yield from pa.table({
            "key": rows["key"].take(pa.array(owner)), "first": pa.array(offset + begin, pa.int32()), "last": pa.array(offset + end, pa.int32())}).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor; a shard ends with an anchor."""
        parts, size, anchor = [], 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors, start = batch["anchor"].to_numpy(), 0
            total = np.r_[0, np.cumsum(pc.binary_length(batch["bytes"]).to_numpy(), dtype=np.int64)]
            new = np.flatnonzero(np.r_[anchors[0] != anchor, np.diff(anchors) != 0])
            for i, before in zip(new.tolist(), total[new].tolist()):
                if size + before > SHARD_BYTES:
                    yield from give([*parts, batch.slice(start, i - start)])
                    parts, size, start = [], -before, i
            parts.append(batch.slice(start))
            size += int(total[-1])
            anchor = anchors[-1]
        if parts:
            yield from give(parts)

    return run


def _hash_strings(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, first, data in zip(batch["key"], batch["first"].to_pylist(), batch["bytes"].to_pylist()):
                hashes = [xxhash.xxh64_intdigest(data[i : i + length]) for i in range(len(data) - length + 1)]
                yield pa.RecordBatch.from_pydict({
                    "key": pa.repeat(key, len(hashes)), "string": pa.array(np.array(hashes, np.uint64).view(np.int64)),
                    "first": pa.array(np.arange(first, first + len(hashes)), pa.int32())})

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, runs in zip(batch["doc"], batch["text"], batch["runs"].to_pylist()):
                data, starts, ends, kept, at = text.as_py().encode(), [], [], [], 0
                for first, last in sorted((r["first"], r["last"]) for r in runs or ()):
                    if ends and first <= ends[-1]:
                        ends[-1] = max(ends[-1], last + length)
                    else:
                        starts.append(first)
                        ends.append(last + length)
                for a, b in zip(starts, ends):
                    kept.append(data[at:a])
                    at = b
                yield pa.RecordBatch.from_pydict({
                    "doc": pa.repeat(doc, 1), "n_bytes": pa.array([len(data)]), "starts": pa.array([starts], pa.list_(pa.int64())),
                    "ends": pa.array([ends], pa.list_(pa.int64())), "kept": pa.array([b"".join([*kept, data[at:]])], pa.binary())})

    return run


def remove_repeats(docs: DataFrame, length: int = 200, text: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``length`` UTF-8 bytes that also starts anywhere else.

    Other places in the same text count, also overlapping ones; strings don't reach
    across texts, and are judged on the input. Returns ``doc`` (a struct of all input columns but
    the text), ``n_bytes``, ``starts`` and ``ends`` of the removed runs, and ``kept``, the bytes that are left. Null texts are
    empty. One row comes back for each input row; a repeated row repeats its text, so
    both lose it if it is long enough.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    whole = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(_key(whole).alias("key"), whole.alias("text"))
    place = "key struct<hash:long,size:int>, "
    contexts = materialize(texts.where(F.octet_length("text") >= length).mapInArrow(
        _contexts(length), place + "anchor long, content long, first int, last int"))
    anchors = materialize(contexts.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("content") == F.max("content")).alias("alike")).where("n > 1").drop("n"))
    shared = materialize(contexts.join(bounded_broadcast(anchors, BROADCAST_ROWS), "anchor"))
    # Contexts found again as a whole, and one place of every different context of the other anchors.
    different = materialize(shared.where("not alike").groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first", "last")).alias("at")))
    again = shared.where("alike").select("key", "first", "last").unionByName(
        shared.where("not alike").join(different.where("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi").select("key", "first", "last"))
    crowded = different.groupBy("anchor").agg((F.count("*") > CROWDED).alias("crowded"))
    wanted = different.join(crowded, "anchor").groupBy("at.key").agg(
        F.collect_list(F.struct("anchor", "content", "at.first", "at.last", "crowded")).alias("contexts"))  # within one text
    wanted = materialize(wanted)
    concerned = texts.join(bounded_broadcast(wanted.select("key"), BROADCAST_ROWS), "key", "left_semi")
    pieces = materialize(concerned.join(wanted, "key").mapInArrow(
        _slice(length), place + "anchor long, content long, first int, crowded boolean, bytes binary").dropDuplicates(["anchor", "content"]))
    edges = pieces.where("not crowded").select("key", "anchor", "first", "bytes").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _compare(length), place + "first int, last int")
    strings = pieces.where("crowded").select("key", "first", "bytes").mapInArrow(_hash_strings(length), place + "string long, first int")
    twice = strings.groupBy("string").count().where("count > 1")
    single = edges.unionByName(strings.join(twice, "string", "left_semi").select("key", "first", F.col("first").alias("last")))
    runs = again.unionByName(single).distinct().groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))  # within one text
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    packed = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("doc"), whole.alias("text"), _key(whole).alias("key"))
    shape = packed.select("doc").schema
    for name, kind in (("n_bytes", LongType()), ("starts", ArrayType(LongType())), ("ends", ArrayType(LongType())), ("kept", BinaryType())):
        shape = shape.add(name, kind)
    return packed.join(runs, "key", "left").select("doc", "text", "runs").mapInArrow(_cut(length), shape)
