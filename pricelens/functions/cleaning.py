"""Column-level cleaning rules shared by all feeds.

Every function maps ``Column -> Column`` and stays inside Spark's JVM
expression engine (no Python UDF), so the feeds keep whole-stage code
generation over arbitrarily large inputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Plain integer with optional sign.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
# Unicode-aware surrounding white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove surrounding white space of any kind (not only ASCII spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_code(c) -> Column:
    """Bring an own product code as delivered to catalogue form.

    Strip; empty or containing a space gives null. Cut at the first ``_``,
    then at the first ``.``. Shorter than 6 characters: left-pad with ``0``.
    Longer than 6: a ``999`` prefix deletes every ``999``; otherwise a ``92``
    prefix replaces every ``92`` with ``2-``. The result is not padded again.
    """
    s = strip_unicode(c)
    cut = F.substring_index(F.substring_index(s, "_", 1), ".", 1)
    n = F.char_length(cut)
    longer = (
        F.when(cut.startswith("999"), F.replace(cut, F.lit("999"), F.lit("")))
        .when(cut.startswith("92"), F.replace(cut, F.lit("92"), F.lit("2-")))
        .otherwise(cut)
    )
    shaped = F.when(n < 6, F.lpad(cut, 6, "0")).when(n > 6, longer).otherwise(cut)
    return F.when((s == "") | s.contains(" "), F.lit(None).cast("string")).otherwise(shaped)


def pad_code(c) -> Column:
    """Zero-pad a code to 6 characters only when it is shorter (never truncate)."""
    c = _col(c)
    return F.when(F.char_length(c) < 6, F.lpad(c, 6, "0")).otherwise(c)


def source_key(c) -> Column:
    """Lenient source discriminator: spaces trimmed, null read as ''."""
    return F.coalesce(F.trim(_col(c)), F.lit(""))


def parse_number(c) -> Column:
    """A plain decimal number as double, or null (``nan``, ``1d``, ``1e5`` are not plain)."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def number_or_zero(c) -> Column:
    """A plain decimal number as double, otherwise 0."""
    return F.coalesce(parse_number(c), F.lit(0.0))


def parse_decimal_comma(c) -> Column:
    """Text with a decimal comma (``99,50``) as double, or null."""
    return parse_number(F.replace(_col(c), F.lit(","), F.lit(".")))


def parse_int(c) -> Column:
    """An integer written as text, surrounding white space allowed, or null."""
    s = strip_unicode(c)
    return F.when(s.rlike(PLAIN_INTEGER), s.try_cast("int"))


def to_money(c) -> Column:
    """Round half away from zero to cents; a double rounds from its shortest
    decimal form. Values that do not fit decimal(18,2) become null."""
    return F.round(_col(c), 2).try_cast("decimal(18,2)")


def to_quantity(c) -> Column:
    """Round half away from zero to an integer."""
    return F.round(_col(c), 0).try_cast("int")


def parse_date(c, pattern: str, prefix: int | None = None) -> Column:
    """Text as a date using a Spark datetime pattern (``yyyy-M-d``, ``d.M.yyyy``,
    ``d.M.yyyy H:m:s``), optionally on the first ``prefix`` characters only.
    Unreadable text gives null."""
    c = _col(c)
    if prefix is not None:
        c = F.substring(c, 1, prefix)
    return F.try_to_timestamp(c, F.lit(pattern)).cast("date")


def serial_to_date(num, date1904) -> Column:
    """Spreadsheet date serial to a date, time of day dropped.

    1900 system: days after 1899-12-30, or after 1899-12-31 below serial 60
    (the phantom 1900-02-29). 1904 system: days after 1904-01-01.
    """
    num = _col(num)
    days = F.floor(num).cast("int")
    base = (
        F.when(_col(date1904), F.lit("1904-01-01").cast("date"))
        .when(num < 60, F.lit("1899-12-31").cast("date"))
        .otherwise(F.lit("1899-12-30").cast("date"))
    )
    return F.when(num.isNotNull(), F.date_add(base, days))


def text_after(c, marker: str, offset: int) -> Column:
    """Text starting ``offset`` characters after the start of the first ``marker``."""
    c = _col(c)
    pos = F.instr(c, marker)
    return F.when(pos > 0, c.substr(pos + offset, F.lit(1 << 30)))


def numeric_code(num) -> Column:
    """Numeric cell value truncated to integer text (``1234.0`` -> ``1234``)."""
    return _col(num).cast("long").cast("string")


def clean_manuscript_code(c) -> Column:
    """Delete every ``.0``, then every ``:1``, then every ``:0``."""
    c = _col(c)
    for token in (".0", ":1", ":0"):
        c = F.replace(c, F.lit(token), F.lit(""))
    return c


def before_first_dot(c) -> Column:
    """Text up to its first ``.``, the whole text when there is none."""
    return F.substring_index(_col(c), ".", 1)
