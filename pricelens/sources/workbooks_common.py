"""Cell rendering and number-format rules shared by the workbook readers."""

from __future__ import annotations

import re

# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = set(range(14, 23)) | set(range(45, 48))
_DATE_CODE = re.compile(r"[dmyhs]", re.IGNORECASE)
EMPTY = ("empty", "", None)


def render_number(value: float) -> str:
    """Text of a numeric cell: Python's shortest form, so whole numbers read ``123.0``."""
    return repr(float(value))


def is_date_format(code: str) -> bool:
    """Whether a number-format code displays a date or time (quoted text,
    bracketed colours and escaped characters are ignored)."""
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(_DATE_CODE.search(stripped))


def pad_grid(grid: dict[int, dict[int, tuple]]) -> list[list[tuple]]:
    """Rows 0..last, each padded with empty cells to the sheet's width."""
    if not grid:
        return []
    nrows = max(grid) + 1
    width = max((max(c) + 1 for c in grid.values() if c), default=0)
    return [[grid.get(r, {}).get(c, EMPTY) for c in range(width)] for r in range(nrows)]
