"""Prepare a corpus for training: filter, deduplicate, mix, and encode.

Each stage is a function of ``(spark, docs, folder)`` that returns a DataFrame; its result is written
as Parquet and read again as the next stage's ``docs``. All but the last return the
columns of the ``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricelens.llm import exact, mixture, pieces, quality, simhash
from pricelens.plans.store import materialize
from pricelens.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.select_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.select_rows(docs, exact.mark_copies(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by close fingerprints."""
    return exact.select_rows(docs, simhash.near_copies(docs, shingle=4, max_distance=4).where("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every source its share of the words, in an even order.

    A row is a piece of a document: what one slot of the mix takes from it.
    """
    _, planned = mixture.mix(docs)
    return mixture.cut_texts(docs, planned)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of every document, ready for training."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode(docs, model).select("doc.doc_id", "doc.source", "doc.lang", "ids")


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
