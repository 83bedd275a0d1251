"""WARC derivatives: metadata and plain-text conversion records made from responses.

Each response gives one record of either kind. Both name the response they were
made from and keep its source headers and the digest of its payload.
"""

from __future__ import annotations

from html import unescape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def record_id(*parts: Column) -> Column:
    """A ``urn:uuid`` that is always the same for the same parts."""
    h = F.sha2(F.to_json(F.array(*(F.coalesce(p.cast("string"), F.lit("")) for p in parts))), 256)
    cuts = [F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def _decode(text: str | None) -> str | None:
    """``text`` with all named and numeric character references decoded; no-break spaces become blanks."""
    return text and unescape(text).replace("\xa0", " ")


def plain_text(html: Column) -> Column:
    """The text of a page without comments, scripts, styles and tags; blocks end lines."""
    text = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", " ")
    text = F.regexp_replace(text, r"(?i)</?(p|div|br|li|tr|h[1-6]|title)\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    text = F.udf(_decode, StringType(), useArrow=True)(text)
    return F.trim(F.regexp_replace(F.regexp_replace(text, r"[ \t\r]+", " "), r"\s*\n\s*", "\n"))


def derive(
    responses: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
    response_id: str | None = None, response_headers: str | None = None, payload_digest: str | None = None,
) -> DataFrame:
    """Two records for each response: ``key``, ``record_type``, ``record_id``, ``headers`` and ``content``.

    ``headers`` holds ``WARC-Refers-To`` (the response), ``WARC-Target-URI``, ``WARC-Block-Digest``, ``Content-Type``, ``Content-Length``
    and the response's own payload digest. ``response_id``, ``response_headers`` (a map of strings) and ``payload_digest`` name columns
    with what the response came with. Its headers are carried over, except where a record has one of its own by
    that name; the metadata record's content lists them all. An id or digest that isn't given is made from the page. Null pages count as empty, a null address as
    an empty one; repeated rows give repeated records.
    """
    page, address = F.coalesce(F.col(html), F.lit("")), F.coalesce(F.col(url), F.lit(""))
    given = lambda name, kind="string": F.col(name) if name else F.lit(None).cast(kind)
    source = responses.select(
        F.col(key).alias("key"), address.alias("url"), page.alias("html"),
        F.coalesce(given(response_id), record_id(F.col(key), address, page)).alias("source"),
        F.coalesce(given(payload_digest), F.concat(F.lit("sha256:"), F.sha2(page, 256))).alias("digest"),
        F.coalesce(given(response_headers, "map<string,string>"), F.create_map().cast("map<string,string>")).alias("came_with"))
    listed = [F.col("came_with").alias("response_headers")] if response_headers else []
    facts = F.to_json(F.struct(F.col("url"), F.octet_length("html").alias("payload_length"), F.col("digest").alias("payload_digest"), *listed))
    kinds = F.array(
        F.struct(F.lit("metadata").alias("kind"), F.lit("application/json").alias("type"), facts.alias("content")),
        F.struct(F.lit("conversion").alias("kind"), F.lit("text/plain").alias("type"), plain_text(F.col("html")).alias("content")))
    made = source.select("key", "url", "source", "digest", "came_with", F.explode(kinds).alias("made")).select(
        "key", "url", "source", "digest", "came_with", "made.*")
    headers = {
        "WARC-Refers-To": F.col("source"), "WARC-Target-URI": F.col("url"), "WARC-Source-Payload-Digest": F.col("digest"),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2("content", 256)), "Content-Type": F.col("type"),
        "Content-Length": F.octet_length("content").cast("string")}
    own = [k.lower() for k in headers] + ["warc-type", "warc-record-id"]
    carried = F.map_filter("came_with", lambda k, _: ~F.lower(k).isin(own))
    return made.select(
        F.col("key").alias(key), F.col("kind").alias("record_type"), record_id(F.col("source"), F.col("kind")).alias("record_id"),
        F.map_concat(F.create_map(*(x for k, v in headers.items() for x in (F.lit(k), v))), carried).alias("headers"), "content")
