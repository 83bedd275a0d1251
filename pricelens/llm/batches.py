"""Arrow batches in slices of bounded size, for tasks that work on many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def portions(batch: pa.RecordBatch, values: pa.Array, most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in slices with about ``most`` bytes or items of ``values`` (texts or lists; nulls have none)."""
    sizes = pc.binary_length(values) if pa.types.is_string(values.type) else pc.list_value_length(values)
    start = total = 0
    for i, n in enumerate(accumulate(pc.fill_null(sizes, 0).to_pylist())):
        if n - total > most:
            yield batch.slice(start, i + 1 - start)
            start, total = i + 1, n
    if start < batch.num_rows:
        yield batch.slice(start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The whitespace-separated words of all texts in one array, and how many each text has (nulls have none)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, sizes = lists.flatten(), lists.value_lengths().to_numpy()
    filled = pc.not_equal(flat, "")
    text = np.repeat(np.arange(len(sizes)), sizes)[filled.to_numpy(zero_copy_only=False)]
    return flat.filter(filled), np.bincount(text, minlength=len(sizes))
