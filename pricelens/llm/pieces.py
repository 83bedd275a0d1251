"""SentencePiece byte-pair encoding that keeps every piece's place in the original text.

A text is first normalised: at each position the longest prefix found in the model's
compiled character map is replaced, and for every resulting character its place in
the source is recorded. The normalised text is cut where no piece can reach across,
the library merges the characters of each part, and the pieces are projected back
to byte spans of the original text. Parts repeat a lot, so each worker remembers
those it has seen.
"""

from __future__ import annotations

import codecs
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from pricelens.llm.batches import portions

SPACE = "▁"  # stands for a blank inside pieces
REMEMBERED = 100_000  # parts kept by a worker before it starts over

NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


class CharacterMap:
    """The compiled map of a normaliser: a double-array trie of UTF-8 prefixes and their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.replacements = compiled[4 + size :]

    def longest_prefix(self, data: bytes, at: int) -> tuple[str, int] | None:
        """What replaces the longest known prefix of ``data[at:]``, and its length in bytes."""
        found, node = None, 0
        step = lambda unit: (unit >> 10) << ((unit & 1 << 9) >> 6)
        node ^= step(self.units[0])
        for n in range(at, len(data)):
            node ^= data[n]
            unit = self.units[node]
            if unit & 0x800000FF != data[n]:
                break
            node ^= step(unit)
            if unit >> 8 & 1:
                found = self.units[node] & 0x7FFFFFFF, n + 1 - at
        if not found:
            return None
        start = found[0]
        return self.replacements[start : self.replacements.index(b"\0", start)].decode(), found[1]


def _one_by_one(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one-by-one", _one_by_one)


class PieceModel:
    """Encoder and decoder for a byte-pair model with byte fallback, read from a ``.model`` file's contents."""

    def __init__(self, serialized: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        spec, trainer = model.normalizer_spec, model.trainer_spec
        kinds = {p.type for p in model.pieces}
        if trainer.model_type != 2 or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only byte-pair models with byte fallback and without user-defined or unused pieces are supported")
        self.characters = CharacterMap(spec.precompiled_charsmap)
        self.dummy_prefix, self.trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        # How many characters a piece adds; of the bytes of a character only the first counts.
        self.advances = np.array([
            len(p.piece) if p.type == NORMAL else p.type == BYTE and int(p.piece[1:-1], 16) & 0xC0 != 0x80 for p in model.pieces], np.int64)
        surfaces = {NORMAL: lambda p: p.replace(SPACE, " ").encode(), BYTE: lambda p: bytes([int(p[1:-1], 16)]),
                    CONTROL: lambda p: b"", UNKNOWN: lambda p: " ⁇ ".encode()}
        self.surfaces = [surfaces[p.type](p.piece) for p in model.pieces]
        # A text is cut before blanks and around line breaks, unless some piece reaches across.
        blank = SPACE if spec.escape_whitespaces else " "
        longer = [p.piece for p in model.pieces if p.type == NORMAL and len(p.piece) > 1]
        self.cut_blanks = not any(blank in p.lstrip(blank) for p in longer)
        self.cut_breaks = not any("\n" in p for p in longer)
        self.known: dict[str, bytes] = {}  # the ids of a part, as 32-bit integers
        # Merges the characters of parts that are normalised already.
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        self.merger = SentencePieceProcessor(model_proto=model.SerializeToString())

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, for each of its characters and its end, the byte of ``text`` where it starts."""
        if not self.characters.units and not self.trim:
            codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
            sizes = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
            starts = np.r_[0, np.cumsum(sizes)]
        else:
            text, starts = self._replaced(text)
        if text and self.dummy_prefix:
            text, starts = " " + text, np.r_[starts[0], starts]
        return text, starts

    def _replaced(self, text: str) -> tuple[str, np.ndarray]:
        data, at, out, starts = text.encode(), 0, [], []
        blank = self.trim  # drop blanks at the start and after another one
        while at < len(data):
            found = self.characters.longest_prefix(data, at) if self.characters.units else None
            if not found:
                first = data[at]
                size = 1 + (first > 0xBF) + (first > 0xDF) + (first > 0xEF)
                found = data[at : at + size].decode(), size
            new = found[0].lstrip(" ") if blank else found[0]
            out.append(new)
            starts += [at] * len(new)
            if new:
                blank = self.trim and new.endswith(" ")
            at += found[1]
        joined = "".join(out)
        if self.trim:
            kept = joined.rstrip(" ")
            at = starts[len(kept)] if len(kept) < len(joined) else at
            joined, starts = kept, starts[: len(kept)]
        return joined, np.array([*starts, at], np.int64)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text the ids of its pieces, and the first and the last byte (exclusive) of each in the text.

        All bytes of a character that no piece covers have the span of that character.
        """
        if not texts:
            return []
        normal, starts = zip(*map(self.normalize, texts))
        data = [n.encode() for n in normal]
        bounds = np.r_[0, np.cumsum([len(d) for d in data])]
        codes, found, first_parts = self._parts(b"".join(data), bounds)
        sizes = np.array([len(f) // 4 for f in found], np.int64)
        pool = np.frombuffer(b"".join(found), np.int32)
        # Every part takes its run of ids out of the pool.
        taken = sizes[codes]
        ends = np.r_[0, np.cumsum(taken)]
        ids = pool[np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], taken) + np.arange(ends[-1])]
        out = []
        for own, places in zip(np.split(ids, ends[first_parts[1:-1]]), starts):
            advance = self.advances[own]
            after = np.cumsum(advance)
            out.append((own, places[after - np.maximum(advance, 1)], places[after]))
        return out

    def _parts(self, data: bytes, bounds: np.ndarray) -> tuple[np.ndarray, list[bytes], np.ndarray]:
        """Cut normalised texts, given as one string and their bounds in it.

        Returns the number of every part's distinct string, the ids of each distinct string, and
        the first part of each text.
        """
        cut = np.zeros(len(data) + 1, bool)
        before, here = np.frombuffer(data, np.uint8)[:-1], np.frombuffer(data, np.uint8)[1:]
        if self.cut_blanks:
            # A blank may join one before it, also one written as U+2581, whose last byte is 0x81.
            cut[1:-1] = (here == 0x20) & (before != 0x20) & (before != 0x81)
            if self.cut_breaks:
                cut[1:-1] |= (here == 0x0A) | (before == 0x0A)
        cut[bounds] = True
        places = np.flatnonzero(cut)
        strings = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        names, known = strings.dictionary.to_numpy(zero_copy_only=False).tolist(), self.known
        if len(known) > REMEMBERED:
            known.clear()
        new = [n for n in names if n not in known]
        known.update(zip(new, [array("i", ids).tobytes() for ids in self.merger.encode(new, num_threads=1)]))
        return strings.indices.to_numpy(), [known[n] for n in names], np.searchsorted(places, bounds)

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; bytes that are not valid UTF-8 become U+FFFD one by one."""
        surfaces = self.surfaces
        data = b"".join([surfaces[i] for i in ids])
        if self.dummy_prefix or self.trim:
            data = data.removeprefix(b" ")
        return data.decode("utf-8", "one-by-one")


@lru_cache(maxsize=2)
def _model(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


def read_model(path: str) -> bytes:
    """A model file's contents, to be sent to the workers (about half a megabyte)."""
    with open(path, "rb") as file:
        return file.read()


def _lists(values: list, kind: pa.DataType) -> pa.ListArray:
    offsets = np.r_[0, np.cumsum([len(v) for v in values])]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*map(np.asarray, values), []]).astype(kind.to_pandas_dtype()), kind))


def encode(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Encode every whole text, without begin and end ids.

    Returns ``doc`` (a struct of all input columns but the text), ``ids``, ``starts`` and ``ends``: the ids of
    the pieces and their byte spans in the original text. Null and empty texts have no
    pieces. One row comes back for each input row.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    packed = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _model(model)
        for batch in batches:
            for part in portions(batch, batch["text"], most=1_000_000):
                found = encoder.encode(part["text"].to_pylist())
                ids, starts, ends = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [part["doc"], _lists(ids, pa.int32()), _lists(starts, pa.int32()), _lists(ends, pa.int32())], ["doc", "ids", "starts", "ends"])

    shape = packed.select("doc", *(F.array().cast("array<int>").alias(c) for c in ("ids", "starts", "ends"))).schema
    return packed.mapInArrow(run, shape)


def decode(encoded: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ids; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _model(model)
        for batch in batches:
            for part in portions(batch, batch["row"].field(place)):
                lists = part["row"].field(place)
                flat, sizes = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                texts = [decoder.decode(x.tolist()) for x in np.split(flat, np.cumsum(sizes)[:-1])]
                yield pa.RecordBatch.from_arrays([part["row"], pa.array(texts, pa.string())], ["row", "decoded"])

    # The ids travel once, inside the row.
    place = encoded.columns.index(ids)
    packed = encoded.select(F.struct("*").alias("row"))
    shape = packed.select("row", F.lit("").alias("decoded")).schema
    return packed.mapInArrow(run, shape).select("row.*", "decoded")
