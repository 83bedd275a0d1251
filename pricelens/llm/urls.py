"""Allow or block web pages by their urls: given rules first, mined ones for the rest.

Given rules name a host with all its subdomains and the start of a path. The urls they decide are
labels: frequent combinations of url tokens that nearly always go with one verdict are mined from them, and
these decide the urls that no given rule fits. Each mined rule is indexed under its rarest token, so a
url meets only the rules that one of its own tokens leads to.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.dims import bounded_broadcast
from pricelens.plans.store import materialize

ALLOW, BLOCK = "allow", "block"
# Labelled urls that a mined combination must occur in, as a share, and how many of those must have its verdict.
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.9
# The most tokens that a combination has, which bounds the number of combinations in long urls. They may stand anywhere in the url.
RULE_TOKENS = 4

_VERDICT = "verdict="


class Rule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty when it is null or has no ``://``."""
    start = r"(?s)^.*?://"
    host = F.regexp_extract(url, start + "([^/?#]*)", 1)
    path = F.regexp_extract(url, start + "[^/?#]*([^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return tuple(F.coalesce(c, F.lit("")) for c in (F.translate(host, capitals, capitals.lower()), path))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path) and ``verdict``; null if none does.

    Of equally long rules the one that comes first counts."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _tokens(host: Column, path: Column) -> Column:
    """Labels of the host and words of the path, marked with where they stand."""
    def marked(kind: str, items: Column) -> Column:
        return F.transform(F.array_remove(items, ""), lambda t: F.concat(F.lit(kind), t))

    return F.array_distinct(F.concat(
        marked("host=", F.split(host, r"\.")), marked("path=", F.split(path, r"[/._\-~%+=,;:]+"))))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Combinations of tokens that imply a verdict, from rows of ``host``, ``path`` and ``verdict``.

    Returns ``tokens``, ``verdict``, ``confidence``, ``support`` and ``key``, the combination's rarest token. There are
    no rules without labelled rows.
    """
    items = F.array_append(F.array_sort(_tokens(F.col("host"), F.col("path"))), F.concat(F.lit(_VERDICT), "verdict"))
    rows = materialize(labelled.select(F.transform(items, lambda t: F.array(t)).alias("items")))
    total = rows.count()
    if not total:
        return labelled.sparkSession.createDataFrame([], "tokens array<string>, verdict string, confidence double, support double, key string")
    # Items are in one order and each comes once, so frequent sequences of them are frequent sets; the verdict is last.
    mined = PrefixSpan(minSupport=min_support, maxPatternLength=RULE_TOKENS + 1, sequenceCol="items").findFrequentSequentialPatterns(rows)
    often = materialize(mined.select(F.flatten("sequence").alias("tokens"), "freq"))
    last = F.element_at("tokens", -1)
    sets = often.where(~last.startswith(_VERDICT))
    rules = often.where(last.startswith(_VERDICT) & (F.size("tokens") > 1)).select(
        F.slice("tokens", 1, F.size("tokens") - 1).alias("tokens"), F.substring(last, len(_VERDICT) + 1, 100).alias("verdict"), F.col("freq").alias("both"))
    rules = rules.join(sets, "tokens").where(F.col("both") >= min_confidence * F.col("freq")).select(
        "tokens", "verdict", (F.col("both") / F.col("freq")).alias("confidence"), (F.col("both") / total).alias("support"))
    single = sets.where(F.size("tokens") == 1).select(F.col("tokens")[0].alias("token"), "freq")
    keys = rules.select("tokens", F.explode("tokens").alias("token")).join(single, "token").groupBy("tokens").agg(
        F.min(F.struct("freq", "token"))["token"].alias("key"))
    return materialize(rules.join(keys, "tokens"))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = ALLOW) -> DataFrame:
    """A verdict for every page: that of the longest fitting rule, else that of the best mined one, else ``default``.

    The best mined rule has the highest confidence, then the highest support; at a tie pages are allowed. Returns
    ``page`` (a struct of all input columns), ``host``, ``path``, ``rule`` (null where no given rule fits) and ``verdict``.
    One row comes back for each input row, repeated rows included. Null urls and those without ``://`` have
    no tokens and get ``default``; urls of any length are read whole.
    """
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    # Written once: row numbers stay the same however often the rows are read.
    rows = materialize(parts.select(
        "*", fitting_rule(F.col("host"), F.col("path"), rules).alias("given"), F.monotonically_increasing_id().alias("row")))
    mined = bounded_broadcast(mine_rules(rows.where("given is not null").select("host", "path", "given.verdict")).withColumnRenamed("tokens", "needed"))
    open_urls = rows.where("given is null").select("row", _tokens(F.col("host"), F.col("path")).alias("tokens"))
    met = open_urls.select("row", "tokens", F.explode("tokens").alias("key")).join(mined, "key")
    best = met.where(F.size(F.array_except("needed", "tokens")) == 0).groupBy("row").agg(
        F.max(F.struct("confidence", "support", (F.col("verdict") == ALLOW).alias("allowed"), "verdict"))["verdict"].alias("mined"))
    return rows.join(best, "row", "left").select(
        "page", "host", "path", "given.rule", F.coalesce("given.verdict", "mined", F.lit(default)).alias("verdict"))
