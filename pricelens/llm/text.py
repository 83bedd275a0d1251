"""Column expressions for words and characters, shared by the corpus operators.

Whitespace is the six ASCII characters ``[\\x20\\x09-\\x0D]``; a word is a run of
anything else. ``bytes.split()`` in Python cuts at exactly the same characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array when it has none or is null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITESPACE + "+"), "")


def word_count(text: Column) -> Column:
    """How many words ``text`` has (a long); 0 when null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def without_whitespace(text: Column) -> Column:
    """``text`` with all whitespace deleted; empty when null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITESPACE + "+", "")
