"""One full run over delivered price lists: routing, mapping workbooks, every price
feed, then code learning, price publishing, optional stocks and freshness.

Feeds are registered by format name; each is one lazy plan over all files of
its format, and their outputs are appended into one staged offers set. Runs for several
tenants are one run whose rows carry their ``tenant``: it is part of every key, so one pass over the
deliveries serves all tenants, and none sees another's rows or tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.merge import weigh_learned
from pricelens.plans import publish, reports
from pricelens.plans.store import apply_stock_batch, materialize, overwrite_partitions, record_consumed
from pricelens.plans.tenants import assign_tenants
from pricelens.sources import dbf_feeds, sheet_feeds, text_feeds
from pricelens.sources.feed import REJECT_COLUMNS, FeedOutput
from pricelens.sources.routing import deliveries, delivery_date, route_files, route_mapping_files, unrouted
from pricelens.streaming.prices import fold_minima
from pricelens.tables import OFFER_COLUMNS, tenant_keys


@dataclass
class Store:
    """The tables a run reads: catalogue, configuration, crosswalks and history. With tenants, the
    crosswalks and ``freshness`` (the source connections with each tenant's own dates) carry their ``tenant``."""

    products: DataFrame
    costs: DataFrame
    formats: DataFrame
    links: DataFrame
    rivals: DataFrame
    platforms: DataFrame
    rivalcodes: DataFrame
    platformcodes: DataFrame
    prices: DataFrame | None = None
    freshness: DataFrame | None = None


OWN_DEALER = "spark.pricelens.ownDealer"  # the session setting that jobs take ``own_dealer`` from


@dataclass
class Settings:
    """Settings of a run. Tenants have their own ``threshold``, ``own_supplier`` and ``collect_stocks``.

    ``run_date`` is the date of prices that carry none; without it, the day of their delivery is."""

    run_date: dt.date | None
    now: dt.datetime
    threshold: float = text_feeds.STOCK_VALUE_THRESHOLD
    own_supplier: int | None = None
    own_dealer: str | None = None  # the owner's name in workbooks that list every dealer
    collect_stocks: bool = False


@dataclass
class Deliveries:
    """Delivered rows by kind: lines of text files, rows of workbooks, and records of DBF files,
    the latter by format, since each has fields of its own."""

    lines: DataFrame | None = None
    sheets: DataFrame | None = None
    records: dict[str, DataFrame] = field(default_factory=dict)


@dataclass
class Batch:
    """Delivered rows of one run, routed: ``lines``, ``sheets`` and ``records`` hold the
    rows of routed deliveries with their ``mask`` and ``format`` (and tenant);
    ``mapping_sheets`` the rows of code-mapping workbooks."""

    lines: DataFrame | None
    sheets: DataFrame | None
    records: dict[str, DataFrame]
    routed: DataFrame
    mapping: DataFrame
    unrouted: DataFrame
    mapping_sheets: DataFrame | None


FeedFn = Callable[[Batch, Store, Settings], FeedOutput]


def _iacsv(b: Batch, s: Store, c: Settings) -> FeedOutput:
    out = text_feeds.feed_iacsv(b.lines, b.routed, c.run_date, c.threshold)
    keys = publish.learned_platform_keys(out.offers, s.products, s.platforms)
    return replace(out, platform_keys=keys.withColumn("touch", F.lit(True)))


# Feed transforms by format.
FEEDS: dict[str, FeedFn] = {
    "iacsv": _iacsv,
    "eprica": lambda b, s, c: text_feeds.feed_eprica(b.lines, b.routed, s.formats, s.links, s.rivalcodes, s.products, c.run_date),
    "mapteka": lambda b, s, c: text_feeds.feed_mapteka(b.lines, b.routed, s.formats, s.links, s.rivalcodes, s.products, c.run_date),
    "april_krdcsv": lambda b, s, c: text_feeds.feed_april_krdcsv(b.lines, b.routed),
    "iaprotek": lambda b, s, c: sheet_feeds.feed_iaprotek(b.sheets, b.routed, c.run_date),
    "iafivemin": lambda b, s, c: sheet_feeds.feed_iafivemin(b.sheets, b.routed, s.formats, c.run_date),
    "iametr": lambda b, s, c: sheet_feeds.feed_iametr(b.sheets, b.routed, c.run_date),
    "yugfarm": lambda b, s, c: sheet_feeds.feed_yugfarm(b.sheets, b.routed, s.formats, s.links, s.rivalcodes, s.products, c.run_date),
    "april": lambda b, s, c: sheet_feeds.feed_april(b.sheets, b.routed, s.products, c.run_date),
    "farmnet": lambda b, s, c: sheet_feeds.feed_farmnet(b.sheets, b.routed, s.platforms, s.platformcodes, s.products, c.run_date),
    "pharmmarket": lambda b, s, c: sheet_feeds.feed_pharmmarket(b.sheets, b.routed, c.run_date),
    "top1000": lambda b, s, c: sheet_feeds.feed_top1000(b.sheets, b.routed, s.formats, c.run_date),
    "manuscript": lambda b, s, c: sheet_feeds.feed_manuscript(b.sheets, b.routed, s.formats, s.links, s.rivalcodes, s.products, c.run_date),
    "katrenvrn": lambda b, s, c: sheet_feeds.feed_katrenvrn(b.sheets, b.routed, c.run_date),
    "april_krd": lambda b, s, c: sheet_feeds.feed_april_krd(b.sheets, b.routed, c.run_date),
    "fefivemin": lambda b, s, c: sheet_feeds.feed_fefivemin(b.sheets, b.routed, s.platformcodes, s.products),
    "medlineklg": lambda b, s, c: sheet_feeds.feed_medlineklg(
        b.sheets, b.routed, s.formats, s.links, s.rivalcodes, s.platforms, s.platformcodes, s.products, c.run_date, c.now, c.own_dealer),
    "unico": lambda b, s, c: dbf_feeds.feed_unico(b.records["unico"], b.routed, s.formats, s.links, s.rivalcodes, s.products),
    "sklit_client": lambda b, s, c: dbf_feeds.feed_sklit_client(
        b.records["sklit_client"], b.routed, s.formats, s.links, s.rivalcodes, s.platforms, s.platformcodes, s.products, c.own_supplier, c.run_date),
}


def route_batch(delivered: Deliveries, store: Store, keep: bool = False, tenants: DataFrame | None = None,
                ledger: DataFrame | None = None) -> Batch:
    """Route every delivery of the batch; mapping workbooks first.

    With ``keep`` (a run that applies every feed) the routing and the routed
    rows are written once to the shared checkpoint folder, so the inputs are
    scanned once per run instead of once per feed and nothing stays in
    executor memory; otherwise they stay lazy for a single feed. ``tenants`` gives
    each delivery to the tenants of its folder. Deliveries in ``ledger`` were consumed before and are left out.
    """
    dels = deliveries(*[d for d in (delivered.lines, delivered.sheets, *delivered.records.values()) if d is not None])
    hold = materialize if keep else (lambda df: df)

    def pending(found: DataFrame) -> DataFrame:
        found = found if tenants is None else assign_tenants(found, tenants)
        return found if ledger is None else found.join(ledger, [*tenant_keys(found), "path", "modified"], "left_anti")

    named = hold(route_mapping_files(dels, store.rivals))
    matched = hold(route_files(dels, store.formats, named))
    left = unrouted(dels, matched, named)
    mapping, routed = (named, matched) if tenants is None and ledger is None else (hold(pending(named)), hold(pending(matched)))

    def rows(df: DataFrame | None) -> DataFrame | None:
        return None if df is None else hold(df.join(routed, ["path", "modified"], "inner"))

    mapping_sheets = delivered.sheets and delivered.sheets.join(mapping.select("path", "modified"), ["path", "modified"], "left_semi")
    return Batch(rows(delivered.lines), rows(delivered.sheets), {f: rows(r) for f, r in delivered.records.items()},
                 routed, mapping, left, mapping_sheets)


def apply_mapping_files(batch: Batch, store: Store, settings: Settings) -> tuple[Store, FeedOutput]:
    """Upsert this run's code-mapping workbooks into the competitor crosswalk
    before any price feed; returns the updated store and what the workbooks gave."""
    out = sheet_feeds.feed_tsk(batch.mapping_sheets, batch.mapping, store.products, store.rivalcodes, settings.now)
    return replace(store, rivalcodes=out.offers), out


@dataclass
class Staged:
    """Result of running the feeds: offers (with ``modified`` and ``format``), rejects, notes
    and deliveries whose format has no registered transform."""

    offers: DataFrame
    rejects: DataFrame
    notes: DataFrame
    unknown_format: DataFrame
    per_format: dict[str, FeedOutput] = field(default_factory=dict)


def _append(spark: SparkSession, frames: list[DataFrame], schema: str) -> DataFrame:
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], schema)


def apply_feeds(batch: Batch, store: Store, settings: Settings, registry: dict[str, FeedFn] | None = None) -> Staged:
    """Send every routed delivery to the transform registered for its format
    and append all results (duplicates kept) into one staged set. Only formats that were delivered are planned."""
    registry = FEEDS if registry is None else registry
    spark = batch.routed.sparkSession
    delivered = {r["format"] for r in batch.routed.select("format").distinct().collect()}  # configured formats at most
    outputs = {f: feed(batch, store, settings) for f, feed in registry.items() if f in delivered}
    by = "".join(f", {k} string" for k in tenant_keys(batch.routed))
    offers = _append(spark, [o.offers.withColumn("format", F.lit(f)) for f, o in outputs.items()],
                     ", ".join(f"{n} {t}" for n, t in OFFER_COLUMNS) + ", modified timestamp" + by + ", format string")
    if settings.run_date is None:
        offers = offers.withColumn("dateprice", F.coalesce("dateprice", delivery_date(F.col("path"))))
    rejected = _append(spark, [o.rejects.withColumn("format", F.lit(f)) for f, o in outputs.items() if o.rejects is not None],
                       "path string, modified timestamp, sheet_idx int, row int, reason string, format string" + by)
    # Several bad cells of a row are one reject.
    where = [*tenant_keys(rejected), "format", *REJECT_COLUMNS[:-1]]
    rejected = rejected.groupBy(*where).agg(F.min("reason").alias("reason"))
    notes = _append(spark, [o.notes for o in outputs.values() if o.notes is not None], "path string, modified timestamp, note string" + by)
    unknown = batch.routed.where(~F.col("format").isin(list(registry)))
    return Staged(offers, rejected, notes, unknown, outputs)


def ingest_report(batch: Batch, staged: Staged) -> DataFrame:
    """Rows staged per routed delivery, zero for deliveries that staged nothing."""
    key = [*tenant_keys(batch.routed), "path", "modified"]
    counts = staged.offers.groupBy(*key).agg(F.count(F.lit(1)).alias("staged"))
    return batch.routed.join(counts, key, "left").select(
        *key, "format", F.coalesce("staged", F.lit(0)).cast("bigint").alias("staged")
    )


def learned_keys(outputs: list[FeedOutput], which: str) -> DataFrame | None:
    """All keys that feeds learned for one crosswalk (``rival_keys`` or ``platform_keys``), each with its policy ``touch``."""
    found = [getattr(o, which) for o in outputs if getattr(o, which) is not None]
    found = [k if "touch" in k.columns else k.withColumn("touch", F.lit(False)) for k in found]
    return reduce(DataFrame.unionByName, found) if found else None


@dataclass
class RunResult:
    """Everything one run produces; nothing is written here but intermediate results.

    ``rivalcodes``, ``platformcodes`` and ``links`` hold only rows that are new or changed; ``minima``
    the lowest accepted price per source, product and day; ``taught`` the competitor codes that the offers confirm."""

    offers: DataFrame
    report: DataFrame
    rejects: DataFrame
    quarantined: DataFrame
    notes: DataFrame
    minima: DataFrame
    taught: DataFrame
    rivalcodes: DataFrame
    platformcodes: DataFrame
    stocks: DataFrame | None
    links: DataFrame
    store: Store
    consumed: DataFrame
    unmatched: DataFrame


def run_batch(delivered: Deliveries, store: Store, settings: Settings, tenants: DataFrame | None = None,
              ledger: DataFrame | None = None) -> RunResult:
    """Mapping files, all price feeds, then code learning, price publishing,
    optional stocks and source freshness, over one staged batch.

    What several steps read (offers, minima, learned keys) is written once.
    """
    batch = route_batch(delivered, store, True, tenants, ledger)
    known_codes = store.rivalcodes
    store, mapped = apply_mapping_files(batch, store, settings)
    store = replace(store, rivalcodes=materialize(store.rivalcodes))  # seven feeds look codes up in it
    staged = apply_feeds(batch, store, settings)
    staged.offers = materialize(staged.offers)
    offers = staged.offers.drop("modified", "format")
    by = tenant_keys(offers)
    taught = materialize(publish.learned_rival_keys(offers, store.products, store.formats, store.links))
    now = F.lit(settings.now)

    def changes(old: DataFrame, learned: DataFrame, keys: list[str]) -> DataFrame:
        return weigh_learned(old, learned, [*by, *keys], now).where("changed").drop("changed")

    outputs = list(staged.per_format.values())
    confirmed = taught.unionByName(mapped.rival_keys).withColumn("touch", F.lit(True))
    from_feeds = learned_keys(outputs, "rival_keys")
    # The platform price lists' keys come from their staged rows, so that their lines are parsed once.
    listed = publish.learned_platform_keys(staged.offers.where("format = 'iacsv'"), store.products, store.platforms).withColumn("touch", F.lit(True))
    from_others = learned_keys([o for f, o in staged.per_format.items() if f != "iacsv"], "platform_keys")
    if tenants is None:
        collecting = offers if settings.collect_stocks else None
    else:
        on = batch.routed.where("collect_stocks").select("tenant").distinct()
        collecting = offers.join(F.broadcast(on), "tenant", "left_semi")
    return RunResult(
        offers=offers,
        report=ingest_report(batch, staged),
        rejects=staged.rejects,
        quarantined=reports.quarantine_offers(offers, store.formats, store.products, store.costs),
        notes=staged.notes.unionByName(mapped.notes),
        minima=materialize(publish.daily_min_prices(offers, store.products, store.costs, store.formats)),
        taught=taught,
        rivalcodes=changes(known_codes, confirmed if from_feeds is None else confirmed.unionByName(from_feeds), publish.RIVAL_KEY),
        platformcodes=changes(store.platformcodes, listed if from_others is None else listed.unionByName(from_others), publish.PLATFORM_KEY),
        stocks=None if collecting is None else publish.publish_stocks(collecting, store.formats, store.links),
        links=publish.advanced_sources(offers, store.formats, store.links if store.freshness is None else store.freshness),
        store=store,
        # Mapping workbooks and deliveries of a registered format are
        # consumed; unmatched ones and unknown formats stay for the next run.
        consumed=batch.routed.where(F.col("format").isin(list(FEEDS))).select(*by, "path", "modified").unionByName(
            batch.mapping.select(*by, "path", "modified")),
        unmatched=batch.unrouted.select("path", "modified", F.lit("no matching mask").alias("reason")).unionByName(
            staged.unknown_format.select("path", "modified", F.lit("unknown format").alias("reason")).distinct()),
    )


def commit_run(result: RunResult, path: str, batch_id: str, when: dt.datetime) -> None:
    """Write one run's results under ``path``, data first and ledgers last.

    - ``prices_storage``: the batch's minima folded into the touched days.
    - ``rivalcodes``, ``platformcodes``, ``rivalconnections``: the rows the batch added or changed,
      under ``<table>/batch=<id>`` (see :func:`pricelens.plans.store.read_state`).
    - ``stocks_storage``: blended once per batch id (when stocks were collected).
    - ``offers_rejected``, ``offers_quarantined``, ``delivery_notes``, ``deliveries_unmatched`` and
      ``ingest_report``: what the batch set aside and staged, for inspection.
    - ``ledger``: the consumed deliveries, written only after all of the above.

    Nothing is published (prices, connections, stocks) unless the batch staged offers; keys from mapping workbooks
    are kept in any case. Committing a batch again replaces its own rows and leaves all others.
    """
    per_batch = {
        "rivalcodes": result.rivalcodes, "platformcodes": result.platformcodes, "offers_rejected": result.rejects,
        "delivery_notes": result.notes, "deliveries_unmatched": result.unmatched, "ingest_report": result.report,
    }
    staged = not result.offers.isEmpty()
    if staged:
        fold_minima(result.minima, f"{path}/prices_storage")
        per_batch |= {"rivalconnections": result.links, "offers_quarantined": result.quarantined}
    for table, df in per_batch.items():
        overwrite_partitions(materialize(df.withColumn("batch", F.lit(batch_id))), f"{path}/{table}", "batch")
    if staged and result.stocks is not None:
        apply_stock_batch(result.stocks, f"{path}/stocks_storage", f"{path}/batches", batch_id)
    record_consumed(result.consumed, f"{path}/ledger", when, batch_id)


def step_report(result: RunResult, tenants: DataFrame) -> DataFrame:
    """Rows that each step of a run gave every tenant: ``tenant, step, rows``.

    ``staged`` counts offers, ``rival_codes`` competitor codes that they confirm, ``prices`` accepted keys of the price history, ``stocks`` rows
    of stock and ``freshness`` sources moved forward. A step that is off has no row; a tenant without offers has
    ``staged`` only, with 0.
    """
    steps = {"staged": result.offers, "rival_codes": result.taught, "prices": result.minima, "stocks": result.stocks, "freshness": result.links}
    counts = reduce(DataFrame.unionByName, [
        df.groupBy("tenant").agg(F.count(F.lit(1)).alias("rows")).withColumn("step", F.lit(step)) for step, df in steps.items() if df is not None])
    on = tenants.select("tenant", "collect_stocks", F.explode(F.array(*map(F.lit, steps))).alias("step")).where("collect_stocks or step != 'stocks'")
    busy = result.offers.select("tenant").distinct().withColumn("busy", F.lit(True))
    return on.join(counts, ["tenant", "step"], "left").join(busy, "tenant", "left").where("busy or step = 'staged'").select(
        "tenant", "step", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
