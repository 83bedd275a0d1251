"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of about ``block_words`` words. The van der Corput
point of a slot, mapped through the cumulative target shares, names its source, so
any stretch of the mix holds every source close to its share. Each source's
documents are put in a seeded random order and cut into equal blocks of words; the
k-th slot of a source takes its k-th block, starting over when the source is used
up. Blocks are sized so that a source's slots together take exactly its target.

Only ids and word counts are shuffled. Positions and ranks are running sums in two
levels (small groups, then their totals), so no task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.text import WHITESPACE, WORD, word_count
from pricelens.operators.dims import bounded_broadcast
from pricelens.plans.store import materialize

POINT_BITS = 48  # slots up to 2**48 get distinct points
CELLS = 4096  # the unit interval is joined by cells of this many parts
GROUP_ROWS = 20_000


def van_der_corput(i: Column) -> Column:
    """The base-2 radical inverse of ``i``: its binary digits mirrored behind the point."""
    mirrored = F.reverse(F.lpad(F.bin(i), POINT_BITS, "0"))
    return F.conv(mirrored, 2, 10).cast("double") / F.lit(float(2**POINT_BITS))


def source_targets(sources: DataFrame, weights: Sequence[float], max_passes: int) -> DataFrame:
    """Share all words among sources by weight, none above ``max_passes`` times its size.

    ``sources`` has one row per source: ``source`` and ``words``. Weights repeat over the
    sources in order of their names, null last. What a full source can't take is
    shared out again by weight: with sources ordered by capacity per weight, that
    ends at the level where the first source isn't full.
    """
    by_name, by_room = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("room", "number")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    numbered = sources.withColumn("number", F.row_number().over(by_name))
    weighted = numbered.withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("number") - 1) % len(weights) + 1))
    level = (F.sum("words").over(everything) - F.coalesce(F.sum("capacity").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        weighted.withColumn("capacity", F.col("words") * max_passes)
        .withColumn("room", F.col("capacity") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("room") >= F.col("level"), F.struct("room", "number", "level"))).over(everything)["level"])
        .withColumn("target", F.least(F.col("capacity").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("capacity").cast("double"))))
        .select("source", "number", "words", "target")
    )


def _running(df: DataFrame, group: Sequence[str], part: str, amount: Column) -> DataFrame:
    """For each ``part`` of a ``group``, the ``amount`` summed over the parts before it, as ``offset``."""
    w = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return df.groupBy(*group, part).agg(amount.alias("amount")).select(
        *group, part, F.coalesce(F.sum("amount").over(w), F.lit(0)).alias("offset"))


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """Give each of ``slots`` slots a source and rank the slots of each source.

    ``sources`` has ``number``, ``quota`` (words to take) and ``low`` and ``high``, its part of the
    unit interval. Returns ``slot``, ``number``, ``turn`` (from 0) and the words ``[first, last)``
    that the turn takes from the source's endless stream. A source too small for
    a point of its own gets one slot at the end.
    """
    spark = sources.sparkSession
    cells = sources.where("quota > 0").select(
        "number", "low", "high", F.explode(F.sequence(
            F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))).alias("cell"))
    points = spark.range(slots).select(F.col("id").alias("slot"), van_der_corput(F.col("id")).alias("point")).withColumn(
        "cell", F.floor(F.col("point") * CELLS))
    given = points.join(cells, "cell").where("point >= low and point < high").select(
        "number", "slot", F.floor(F.col("slot") / GROUP_ROWS).alias("stretch"))
    rank = F.row_number().over(Window.partitionBy("number", "stretch").orderBy("slot")) - 1
    ranked = given.withColumn("turn", rank).join(_running(given, ["number"], "stretch", F.count("*")), ["number", "stretch"]).select(
        "number", "slot", (F.col("turn") + F.col("offset")).alias("turn"))
    turns = ranked.groupBy("number").agg(F.count("*").alias("turns"))
    quotas = sources.where("quota > 0").select("number", "quota").join(turns, "number", "left")
    unseen = quotas.where("turns is null").select("number", F.lit(slots).cast("long").alias("slot"), F.lit(0).cast("long").alias("turn"))
    width = F.col("quota") / F.coalesce("turns", F.lit(1))
    edge = lambda turn: F.when(turn >= F.coalesce("turns", F.lit(1)), F.col("quota")).otherwise(F.floor(turn * width))
    return ranked.unionByName(unseen).join(bounded_broadcast(quotas), "number").select(
        "number", "slot", "turn", edge(F.col("turn")).alias("first"), edge(F.col("turn") + 1).alias("last"))


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_passes: int = 3,
    block_words: int = 1024,
    seed: int = 42,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
) -> tuple[DataFrame, DataFrame]:
    """Plan the mix. Returns ``(documents, pieces)``.

    ``documents`` has one row per input row: ``row``, ``doc_id``, ``text_hash``, ``source``, ``size`` (words),
    ``source_size``, ``target`` and ``taken`` (words that the mix takes from it, repeats
    counted). ``pieces`` is the mix itself: ``slot``, ``row``, ``doc_id``, ``text_hash``, ``origin`` (the source),
    ``first_word`` and ``n_words``, to be read in order of ``slot``. Null texts have size 0; documents without words are
    never taken. A null source is a source of its own. Repeated rows are separate
    documents. An empty table gives empty results.
    """
    spark = docs.sparkSession
    # Written once: row numbers stay the same however often the rows are read.
    sizes = materialize(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), F.xxhash64(text).alias("text_hash"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "text_hash")))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("words"))
    targets = source_targets(totals, weights, max_passes)
    upto = F.sum("target").over(Window.orderBy("number"))
    everything = F.sum("target").over(Window.partitionBy())
    sources = materialize(targets.select(
        "*", F.round("target").cast("long").alias("quota"),
        F.coalesce(F.try_divide(upto - F.col("target"), everything), F.lit(0.0)).alias("low"),
        F.coalesce(F.try_divide(upto, everything), F.lit(0.0)).alias("high")))
    total, n_rows = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    slots = materialize(schedule(sources, -(-total // block_words)))

    groups = max(1, n_rows // GROUP_ROWS)
    known = bounded_broadcast(sources.select(F.col("source").alias("name"), "number", "words", "target", "quota"))
    placed = sizes.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("part", F.pmod("order", F.lit(groups)))
    in_part = Window.partitionBy("number", "part").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("start", F.coalesce(F.sum("size").over(in_part), F.lit(0))).join(
        _running(placed, ["number"], "part", F.sum("size")), ["number", "part"]).withColumn("start", F.col("start") + F.col("offset"))

    turns = bounded_broadcast(slots.groupBy("number").agg(F.count("*").alias("turns")))
    width = F.col("quota") / F.col("turns")
    last_turn = F.col("turns") - 1
    passes = placed.where("size > 0").join(turns, "number").select(
        "number", "row", "doc_id", "text_hash", F.col("source").alias("origin"), "size", "quota", "turns",
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), lambda k: F.col("start") + k * F.col("words"))).alias("begin"),
    ).where("begin < quota")
    # One turn more on either side covers rounding; the overlap decides.
    visits = passes.withColumn("turn", F.explode(F.sequence(
        F.greatest(F.floor(F.col("begin") / width) - 1, F.lit(0)),
        F.least(F.floor((F.col("begin") + F.col("size")) / width) + 1, last_turn))))
    start, end = F.greatest("begin", "first"), F.least(F.col("begin") + F.col("size"), F.col("last"))
    pieces = visits.join(slots, ["number", "turn"]).where(end > start).select(
        "slot", "row", "doc_id", "text_hash", "origin", (start - F.col("begin")).alias("first_word"), (end - start).alias("n_words"))
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    documents = placed.join(taken, "row", "left").select(
        "row", "doc_id", "text_hash", "source", "size", F.col("words").alias("source_size"), "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    return documents, pieces


def cut_texts(docs: DataFrame, pieces: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", length: str = "n_chars") -> DataFrame:
    """The mix as rows of ``docs``, in order of ``slot``: one for each piece, with the piece as its text.

    A piece keeps the whitespace after its words. ``length`` names the column with the number of characters, if there is one.
    """
    # Repeated rows share a key, so one of them stands for all and gets the pieces of all.
    plans = pieces.groupBy("doc_id", "text_hash", "origin").agg(F.collect_list(F.struct("slot", "first_word", "n_words")).alias("plan"))
    packed = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"), F.col(source).alias("from"))
    same = (packed["hash"] == plans["text_hash"]) & packed["id"].eqNullSafe(plans["doc_id"]) & packed["from"].eqNullSafe(plans["origin"])
    found = packed.join(plans, same).dropDuplicates(["hash", "id", "from"])
    parts = F.split(F.regexp_replace(F.col("doc")[text], f"^{WHITESPACE}+", ""), f"(?<={WHITESPACE})(?={WORD})")
    # As a variable of the outer function, the split text is computed once for all pieces.
    cut = F.transform(F.array(parts), lambda words: F.transform("plan", lambda p: F.struct(
        p["slot"].alias("slot"), p["first_word"].alias("first_word"),
        F.array_join(F.slice(words, (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")), "").alias("text"))))[0]
    rows = found.select("doc", F.explode(cut).alias("piece")).select(
        F.col("piece.slot").alias("slot"), F.col("piece.first_word").alias("first_word"), F.struct(*(
            F.col("piece.text").alias(c) if c == text else F.length("piece.text").cast(kind).alias(c) if c == length else F.col("doc")[c].alias(c)
            for c, kind in docs.dtypes)).alias("doc"))
    return rows.orderBy("slot", "first_word").select("doc.*")
