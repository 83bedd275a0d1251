"""Ready-to-run corpus jobs: ``job(spark, folder) -> DataFrame`` over the ``documents`` table of a folder.

Each job applies one operator to every document and returns a compact digest of
the result, one row per document.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import context_mixing, exact, language, mixture, periods, pieces, quality, repeats, search, shards, simhash, urls, warc
from pricelens.session import checkpoint_dir
from pricelens.tables import read_table


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the quality rules keep it."""
    return quality.judge(read_table(spark, folder, "documents")).select(
        "doc.doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines",
        "measures.n_repeat_words", "base_failed", "kept")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, with sources weighted 1, 2, 3 in turn."""
    documents, _ = mixture.mix(read_table(spark, folder, "documents"))
    return documents.select("doc_id", "size", "source_size", "target", "taken")


def mark_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, the document that stays, and the text's digest."""
    return exact.mark_copies(read_table(spark, folder, "documents"), digest_all=True).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def shuffle_into_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to 40 shards of equal row counts in random order; every document's shard, slot and digest as read back.

    The shards are in a new folder under the checkpoint folder.
    """
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 16
    shuffled = shards.shuffle_records(read_table(spark, folder, "documents").withColumn("size", size.cast("long")), 40, size="size")
    path = f"{checkpoint_dir(spark).rstrip('/')}/shards/{uuid.uuid4().hex}"
    shards.write_shards(shuffled, path)
    text = F.coalesce("record.text", F.lit(""))
    return spark.read.schema(shuffled.schema).parquet(path).select(
        "record.doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def link_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest id it is connected with through close fingerprints."""
    found = simhash.near_copies(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def encode_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to.

    The model is ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``, unless a path is given.
    """
    model = pieces.read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = pieces.encode(read_table(spark, folder, "documents").select("doc_id", "text"), model)
    return pieces.decode(encoded.select("doc.doc_id", "ids"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of the ids is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    return language.identify(docs, ~F.col("held_out")).select("doc.doc_id", "doc.held_out", "lang_pred", "score")


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a model of four fifths of them, beside a unigram baseline."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return context_mixing.score_texts(read_table(spark, folder, "documents"), held_out)


def cut_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of 200 bytes, and a digest of what is left."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.octet_length("kept")
    return found.select("doc.doc_id", "n_bytes", (F.col("n_bytes") - removed).alias("n_removed"), F.size("starts").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def derive_records(spark: SparkSession, folder: str) -> DataFrame:
    """A metadata and a plain-text record for every page, linked to the response they come from."""
    return warc.derive(read_table(spark, folder, "pages"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


# Sites and languages to allow or block.
URL_RULES = [
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
]


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and the rule that says so."""
    return urls.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).select(
        "page.page_id", "host", "path", "rule", "verdict")


def summarize_runs(docs: DataFrame) -> DataFrame:
    """For each row of ``doc_id`` and ``text``: the number of periodic runs, the longest one, and digests of all runs and of the text without them."""
    found = periods.periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].cast("long").alias("length"), (-r["start"]).cast("long").alias("before"), (-r["period"]).cast("long").alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc.doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("most"), lines.alias("lines"), "collapsed").select(
        "doc_id", "n_runs", (-F.col("most.before")).alias("start"), "most.length", (-F.col("most.shorter")).alias("period"),
        F.expr("1000 * most.length div -most.shorter").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
