"""Stretches of text that repeat with a fixed period, such as a phrase that a generator got stuck on.

A run is a longest stretch of words in which words one period apart are equal. Short periods are
found by comparing the text with itself at every lag. Longer ones are found scale by scale, each scale
covering the periods from 2w to 4w - 1: of every w neighbouring blocks of w words the one with the
smallest hash is marked. Inside a run the marks repeat at period distance, so pairs of equal marks
give all lags worth extending. Blocks that are themselves periodic are never marked, because runs of
shorter periods already hold them; what that hides lies where two such runs meet, and is looked up there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.batches import portions, split_words

LEAST_WORDS = 12
# Block length of the first scale; shorter periods than twice this are compared directly.
FIRST_BLOCK = 16

_NEVER = np.uint64(2**64 - 1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _slide(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values, a power of two."""
    step = 1
    while step < width:
        x = pick(x[:-step], x[step:])
        step *= 2
    return x


def _equal_ahead(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on (or back, for step -1) equal those ``lag`` further on."""
    total, size = 0, 64
    while True:
        if step > 0:
            a, b = words[at + total : at + total + size], words[at + lag + total : at + lag + total + size]
            a = a[: len(b)]
        else:
            a = words[max(0, at + 1 - total - size) : at + 1 - total][::-1]
            b = words[max(0, at + 1 - total - size) + lag : at + 1 - total + lag][::-1]
        unequal = a != b
        if unequal.any():
            return total + int(unequal.argmax())
        if len(a) < size:
            return total + len(a)
        total, size = total + size, size * 2


class _Runs:
    """Runs found so far; the same stretch counts once, with its smallest period."""

    def __init__(self) -> None:
        self.periods: dict[tuple[int, int], int] = {}

    def add(self, start: int, end: int, period: int) -> None:
        if end - start >= max(LEAST_WORDS, 2 * period):
            self.periods.setdefault((start, end), period)

    def table(self) -> np.ndarray:
        """Rows of start, end and period, by start, then period."""
        rows = np.array([(*stretch, period) for stretch, period in self.periods.items()], np.int64).reshape(-1, 3)
        return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _compare_directly(words: np.ndarray, found: _Runs) -> None:
    for lag in range(1, min(2 * FIRST_BLOCK, len(words))):
        breaks = np.r_[-1, np.flatnonzero(words[lag:] != words[:-lag]), len(words) - lag]
        equal = np.diff(breaks) - 1
        for i in np.flatnonzero(equal >= max(LEAST_WORDS, 2 * lag) - lag):
            found.add(int(breaks[i]) + 1, int(breaks[i] + 1 + equal[i] + lag), lag)


def _equal_marks(hashes: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of marked blocks, with lags from 2 to 4 widths at which an equal block is marked."""
    lowest = _slide(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    marks = np.flatnonzero((_slide(np.r_[edge, lowest, edge], width, np.maximum) == hashes) & (hashes != _NEVER))
    marks = marks[np.argsort(hashes[marks], kind="stable")]
    values = hashes[marks]
    for ahead in range(1, len(marks)):  # equal blocks are over half a width apart, so this ends soon
        lags = marks[ahead:] - marks[:-ahead]
        near = (values[ahead:] == values[:-ahead]) & (lags < 4 * width)
        if not near.any():
            return
        near &= lags >= 2 * width
        yield marks[:-ahead][near], lags[near]


def _meeting_lags(words: np.ndarray, runs: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """Where two runs of one short period meet or overlap: the end of the first, and lags that carry it into the second."""
    runs = runs[runs[:, 2] <= width // 2]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    meet = (runs[1:, 2] == runs[:-1, 2]) & (runs[1:, 0] <= runs[:-1, 1]) & (runs[1:, 0] > runs[:-1, 0])
    for i in np.flatnonzero(meet):
        (start, end, period), (second, last, _) = runs[i].tolist(), runs[i + 1].tolist()
        once, size = words[second : second + period].tobytes(), words.itemsize
        first = words[start : start + 2 * period].tobytes()
        at = first.find(once)
        while at % size and at >= 0:
            at = first.find(once, at + 1)
        if at >= 0:
            lag = 2 * width + (second - start - at // size - 2 * width) % period
            yield from ((end, k) for k in range(lag, min(4 * width, end - start + 1, last - second + period + 1), period))


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs in ``words``: rows of start, end and smallest period, by start, then period.

    A run has ``LEAST_WORDS`` words and two periods at least, and can't be extended. ``words`` holds
    numbers for words; it may hold many texts, each between negative numbers that occur once.
    """
    found = _Runs()
    _compare_directly(words, found)
    borders = np.flatnonzero(words < 0)
    longest = int(np.diff(np.r_[-1, borders, len(words)]).max(initial=0))
    hashes, width = _mix(words.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)), 1
    place = np.arange(len(words))
    while 4 * max(width, FIRST_BLOCK) <= longest:
        if width >= FIRST_BLOCK:
            runs = found.table()
            periodic = np.zeros(len(words) + 1, np.int64)
            inside = runs[(runs[:, 2] <= width // 2) & (runs[:, 1] - runs[:, 0] >= width)]
            np.add.at(periodic, inside[:, 0], 1)
            np.add.at(periodic, inside[:, 1] - width + 1, -1)
            usable = np.where(np.cumsum(periodic)[place], _NEVER, hashes)
            pairs = [(place[at], lags) for at, lags in _equal_marks(usable, width)]
            if pairs:
                at, lags = (np.concatenate(x) for x in zip(*pairs))
                order, done = np.lexsort((at, lags)), (0, 0)
                for i in order:
                    start, lag = int(at[i]), int(lags[i])
                    if (lag, start) < done:  # the stretch before has covered it
                        continue
                    end = start + lag + _equal_ahead(words, start, lag, 1)
                    found.add(start - _equal_ahead(words, start - 1, lag, -1) if start else 0, end, lag)
                    done = lag, end - lag
            for end, lag in _meeting_lags(words, runs, width):
                at = end - lag
                found.add(at - _equal_ahead(words, at - 1, lag, -1) if at else 0, at + lag + _equal_ahead(words, at, lag, 1), lag)
        if len(hashes) <= width:
            break
        hashes = _mix(hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:])
        width *= 2
        # Texts too short for the next periods drop out; each stays whole with the border after it.
        place, hashes = _long_texts(place[: len(hashes)], hashes, borders, len(words), 4 * width)
    return found.table()


def _long_texts(place: np.ndarray, hashes: np.ndarray, borders: np.ndarray, end: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    edges = np.r_[-1, borders, end]
    long = np.diff(edges) > least
    stay = long[np.searchsorted(borders, place)]
    return place[stay], hashes[stay]


def _describe(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of each text."""
    words, sizes = split_words(texts)
    codes = words.dictionary_encode().indices.to_numpy()
    # Each text is followed by a border, and the first has one before it.
    places = np.arange(len(codes)) + 1 + np.repeat(np.arange(len(sizes)), sizes)
    borders = np.r_[0, np.cumsum(sizes + 1)]
    numbers = np.empty(len(codes) + len(sizes) + 1, np.int32)
    numbers[places], numbers[borders] = codes, -1 - np.arange(len(borders))
    runs = find_runs(numbers)
    of = np.searchsorted(borders, runs[:, 0]) - 1
    fields = [runs[:, 0] - borders[of] - 1, runs[:, 1] - runs[:, 0], runs[:, 2]]
    lists = pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(np.bincount(of, minlength=len(sizes)))], pa.int32()),
        pa.StructArray.from_arrays([pa.array(f, pa.int32()) for f in fields], ["start", "length", "period"]))
    repeats = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 1], -1)
    kept = np.cumsum(repeats)[places] == 0
    left = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[kept], minlength=len(sizes))
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(left)], pa.int32()), words.filter(pa.array(kept))), " ")
    return lists, joined


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find every periodic run of words in whole texts.

    Returns ``doc`` (a struct of all input columns but the text), ``runs`` (structs of ``start``, the
    number of the first word, ``length`` and ``period``, by start, then period) and ``collapsed``: the
    text's words joined by one space, without those after the first period of a run. One row comes back for
    each input row, repeated rows included. Null, empty and blank texts have no runs and an empty
    ``collapsed``. Texts of any length are searched whole, in time that grows little faster than the text.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    packed = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("doc"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, batch["text"]):
                yield pa.RecordBatch.from_arrays([part["doc"], *_describe(part["text"])], ["doc", "runs", "collapsed"])

    run_type = "array<struct<start:int,length:int,period:int>>"
    return packed.mapInArrow(run, packed.select("doc", F.lit(None).cast(run_type).alias("runs"), F.lit("").alias("collapsed")).schema)
