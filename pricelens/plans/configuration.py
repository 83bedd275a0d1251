"""Checks of the source configuration, to run before any price list is read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.cleaning import source_key
from pricelens.operators.sources import SOURCE_KEYS
from pricelens.plans.reports import COLUMN_RANGE_FIELDS


def configuration_faults(tables: list[DataFrame], links: DataFrame, known_formats: list[str]) -> DataFrame:
    """Faults that silently lose, double or misplace whole price lists: ``fault, mask, kodpost``.

    - ``unknown_format``: no feed reads the format.
    - ``two_formats``: the mask has several formats, so only one of them gets the files.
    - ``shared_source``: another source has the same mask and discriminators, so both get every price.
    - ``no_competitor``: the source belongs to no competitor.
    - ``bad_column``: a layout with configured price columns names none.
    - ``repeated_row``: a row occurs more than once in one of the tables.

    A source with several faults has several rows.
    """
    columns = ["mask", "format", "id1", "id2", "kodpost"]
    rows = reduce(DataFrame.unionByName, [t.select(*columns) for t in tables]).distinct()
    rows = rows.withColumns({"layout": F.lower("format"), **{f"_{c}": source_key(c) for c in SOURCE_KEYS}})

    def several(value: str, *by: str):
        over = Window.partitionBy(*by)  # configuration has a few dozen rows for each mask at most
        return F.min(value).over(over) != F.max(value).over(over)

    column = F.lit(None)
    for layout, field in COLUMN_RANGE_FIELDS.items():
        column = F.when(F.col("layout") == layout, F.coalesce(F.trim(field), F.lit(""))).otherwise(column)
    judged = rows.join(links.select("kodpost", F.lit(True).alias("_linked")).distinct(), "kodpost", "left").select(
        "mask", "kodpost", F.array_compact(F.array(
            F.when(~F.col("layout").isin(known_formats), "unknown_format"),
            F.when(several("layout", "mask"), "two_formats"),
            F.when(several("kodpost", *[f"_{c}" for c in SOURCE_KEYS]), "shared_source"),
            F.when(F.col("_linked").isNull(), "no_competitor"),
            F.when(~column.rlike("^0*[1-9][0-9]*$"), "bad_column"))).alias("faults"))
    repeated = [t.groupBy(*columns).count().where("count > 1").select(F.lit("repeated_row").alias("fault"), "mask", "kodpost") for t in tables]
    return reduce(DataFrame.unionByName, [judged.select(F.explode("faults").alias("fault"), "mask", "kodpost"), *repeated]).distinct()
