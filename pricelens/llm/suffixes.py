"""Suffix arrays by induced sorting, and the common prefixes of their neighbours.

The usual linear algorithm with its loops turned into array operations: suffixes are
induced bucket by bucket, all suffixes of a bucket at once.
"""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last is not."""
    n = len(text)
    differs = np.r_[text[:-1] != text[1:], True]
    following = np.minimum.accumulate(np.where(differs, np.arange(n, dtype=np.int32), np.int32(n))[::-1])[::-1]
    after = np.r_[text[1:], np.int16(-1)]
    return text[following] < after[following]


def _spread(found: np.ndarray, text: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append suffixes to the buckets of their first symbols, in order."""
    if len(found):
        symbols = text[found]
        order = np.argsort(symbols, kind="stable")
        cuts = np.flatnonzero(np.diff(symbols[order])) + 1
        for part in np.split(found[order], cuts):
            buckets[text[part[0]]].append(part)


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sort all suffixes, given the leftmost smaller ones in order."""
    size = int(text.max()) + 1
    larger, first, last = ([[] for _ in range(size)] for _ in range(3))
    _spread(seeds, text, first)
    _spread(np.array([len(text) - 1], np.int32), text, larger)  # before it stands the end of the text
    none = np.zeros(0, np.int32)

    def grow(wave: np.ndarray, c: int, kind: bool, buckets: list[list[np.ndarray]]) -> np.ndarray:
        """Induce from suffixes starting with ``c``; runs of ``c`` extend the bucket itself."""
        every = [wave]
        while len(wave):
            wave = wave[wave > 0] - 1
            wave = wave[(smaller[wave] == kind) & (text[wave] == c)]
            every.append(wave)
        whole = np.concatenate(every)
        others = whole[whole > 0] - 1
        _spread(others[(smaller[others] == kind) & (text[others] != c)], text, buckets)
        return whole

    for c in range(size):
        larger[c] = grow(np.concatenate([none, *larger[c]]), c, False, larger)
        seeded = np.concatenate([none, *first[c]])
        before = seeded[seeded > 0] - 1
        _spread(before[~smaller[before]], text, larger)
    # Now from the end; parts of a bucket are collected in falling order.
    for c in range(size - 1, -1, -1):
        last[c] = grow(np.concatenate([none, *last[c]]), c, True, last)
        before = larger[c][::-1]
        before = before[before > 0] - 1
        _spread(before[smaller[before]], text, last)
    return np.concatenate([part for c in range(size) for part in (larger[c], last[c][::-1])])


def _order_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names: ranks of 1, 2, 4 ... names are paired until all differ."""
    rank, step, n = names.astype(np.int64), 1, len(names)
    while True:
        pair = rank * (n + 1) + np.r_[rank[step:] + 1, np.zeros(min(step, n), np.int64)]
        order = np.argsort(pair)  # equal pairs get equal ranks in any order
        new = np.r_[0, np.cumsum(np.diff(pair[order]) > 0)]
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1 or step >= n:
            return order
        step *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a string of numbers below 32,767, in lexical order."""
    text = text.astype(np.int16)  # short numbers are sorted digit by digit
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    smaller = _smaller(text)
    marks = np.flatnonzero(smaller & np.r_[False, ~smaller[:-1]]).astype(np.int32)
    if len(marks):
        # Induce from the marks in any order: that sorts the substrings between them.
        marked = np.zeros(n, bool)
        marked[marks] = True
        order = _induce(text, smaller, marks)
        order = order[marked[order]]
        powers = np.full(n, 0x9E3779B97F4A7C15, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        sums = np.r_[np.uint64(0), np.cumsum((text + np.int16(1)).astype(np.uint64) * powers)]
        ends = np.r_[marks[1:] + 1, n]  # up to the next mark, inclusive
        digest = (sums[ends] - sums[marks]) * powers[::-1][marks]
        number = np.empty(n, np.int32)
        number[marks] = np.arange(len(marks))
        at = number[order]
        length = (ends - marks)[at]
        new = (digest[at][1:] != digest[at][:-1]) | (length[1:] != length[:-1])
        names = np.empty(len(marks), np.int64)
        names[at] = np.r_[0, np.cumsum(new)]
        marks = marks[_order_names(names)]
    return _induce(text, smaller, marks)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the suffix before it in ``order`` and the length of their common prefix.

    Lengths are exact below ``most``. If the symbols before both suffixes are equal, the length is
    one less than that of the position before, so only the others are compared.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    # Eight symbols at a time, as one number; what follows the text differs from it.
    padded = np.r_[text.astype(np.uint8), np.zeros(16 + most, np.uint8)]
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    chained = np.r_[False, (before[1:] > 0) & (text[:-1] == text[np.maximum(before[1:] - 1, 0)])]
    heads = np.flatnonzero(~chained & (before >= 0))
    length = np.zeros(n, np.int64)
    left, offset = heads, 0
    while len(left) and offset < most + 8:
        same = eight[left + offset] == eight[before[left] + offset]
        run = np.where(same.all(1), 8, same.argmin(1))
        length[left] += run
        left, offset = left[run == 8], offset + 8
        left = left[np.maximum(left, before[left]) + offset < n]
    start = np.maximum.accumulate(np.where(chained, 0, np.arange(n)))
    return before, np.where(chained, np.maximum(length[start] - (np.arange(n) - start), 0), length)
