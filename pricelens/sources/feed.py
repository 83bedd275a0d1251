"""Shared shape of a feed's result and helpers every feed uses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.tables import conform_offers, tenant_keys

# Address of a rejected place: the line, record or sheet row, with its sheet where there is one;
# a whole sheet has no row.
REJECT_COLUMNS = ["path", "modified", "sheet_idx", "row", "reason"]


@dataclass
class FeedOutput:
    """Staged offers of a feed, places it rejected (with a reason), and notes
    about whole deliveries (for example a missing column). Feeds that learn
    foreign keys also give those keys: ``rival_keys`` and ``platform_keys``,
    the latter with ``touch``, whether a known key counts as confirmed anew."""

    offers: DataFrame
    rejects: DataFrame | None = None
    notes: DataFrame | None = None
    rival_keys: DataFrame | None = None
    platform_keys: DataFrame | None = None


def delivery_columns(rows: DataFrame) -> list[str]:
    """What says where a delivered row comes from."""
    return [*tenant_keys(rows), "path", "modified", "mask"]


def setting(rows: DataFrame, name: str, value) -> Column:
    """A setting of a run: the tenant's own where the rows carry it, else ``value``."""
    return F.col(name) if name in rows.columns else F.lit(value)


def routed_rows(rows: DataFrame, routed: DataFrame, fmt: str) -> DataFrame:
    """Delivered rows of the deliveries routed to ``fmt``, with their ``mask``.

    Rows that already carry their routing (``mask`` and ``format``, as a run
    prepares them once for all feeds) are only filtered.
    """
    if "format" in rows.columns and "mask" in rows.columns:
        return rows.where(F.col("format") == fmt).drop("format")
    return rows.join(routed.where(F.col("format") == fmt).drop("format"), ["path", "modified"], "inner")


def split_outcome(parsed: DataFrame, reason: Column, row: str = "row") -> tuple[DataFrame, DataFrame]:
    """Split parsed rows into accepted rows and rejects with the address in ``sheet_idx`` (if any) and ``row``."""
    tagged = parsed.withColumn("_reason", reason)
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    return good, rejects(tagged.where(F.col("_reason").isNotNull()), F.col("_reason"), row)


def rejects(rows: DataFrame, reason: Column, row: str | None = "row") -> DataFrame:
    """Every row's address with ``reason``; without ``row``, that of its whole sheet."""
    sheet = F.col("sheet_idx") if "sheet_idx" in rows.columns else F.lit(None)
    return rows.select(
        *tenant_keys(rows), "path", "modified", sheet.cast("int").alias("sheet_idx"),
        (F.col(row) if row else F.lit(None)).cast("int").alias("row"), reason.alias("reason"))


def staged(df: DataFrame) -> DataFrame:
    """Conform a feed's rows to the staged-offer columns, keeping the delivery's
    ``modified`` time and tenant for per-delivery accounting."""
    return conform_offers(df, keep=("modified", "tenant"))


def cell(i: int | Column) -> Column:
    """Cell ``i`` (0-based) of the current spreadsheet row, null past the row's end."""
    idx = (i + 1) if isinstance(i, Column) else F.lit(i + 1)
    return F.try_element_at(F.col("cells"), idx)


def cell_text(i: int) -> Column:
    return cell(i).getField("text")


def cell_kind(i: int) -> Column:
    return cell(i).getField("kind")


def cell_price(i: int) -> Column:
    """A number cell's value, or a text cell holding a plain decimal number; else null."""
    from pricelens.functions.cleaning import parse_number

    c = cell(i)
    return (
        F.when(c.getField("kind") == "number", c.getField("num"))
        .when(c.getField("kind") == "text", parse_number(c.getField("text")))
    )
