"""Table names, schemas and catalogue constants.

Tables are read by name from a folder of Parquet files (``<folder>/<name>.parquet``);
any other store works as long as it yields the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Catalogue row kinds: goods have class = type = GOODS; barcodes have
# class BARCODE_CLASS and type BARCODE_TYPE and point to their goods by pid.
GOODS = 14745601
BARCODE_CLASS = 14745603
BARCODE_TYPE = 14745604

# Columns of a staged offer, in order, with their types.
OFFER_COLUMNS = [
    ("code", "string"),
    ("price", "decimal(18,2)"),
    ("id1", "string"),
    ("id2", "string"),
    ("mask", "string"),
    ("extcode", "string"),
    ("dateprice", "date"),
    ("lvl", "int"),
    ("product_id", "string"),
    ("producer_id", "string"),
    ("qnt", "int"),
    ("path", "string"),
]
OFFER_NAMES = [name for name, _ in OFFER_COLUMNS]
PRICE_KEY = ["dateprice", "kodpost", "product_id"]
STOCK_KEY = ["date", "idrival", "idrivalfilial", "af_prodid", "af_mfid"]


def tenant_keys(df: DataFrame) -> list[str]:
    """``["tenant"]`` for rows that belong to tenants, else nothing. It is part of every key
    of such rows, so that tenants never see each other's rows or tables."""
    return ["tenant"] if "tenant" in df.columns else []


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the store."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def conform_offers(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project any feed output onto the staged-offer shape; absent columns are
    null. Columns named in ``keep`` that exist are carried along at the end."""
    cols, given = [], set(df.columns)
    for name, dtype in OFFER_COLUMNS:
        if name in given:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    cols += [F.col(k) for k in keep if k in given]
    return df.select(*cols)
