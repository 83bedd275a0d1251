"""Ready-to-run jobs: each takes a session and the folder holding the tables
and returns the job's result as a DataFrame (nothing is collected).

The run is pinned to ``RUN_DATE`` / ``NOW`` so results are reproducible; pass
other values to the library functions for a live run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import tables
from pricelens.operators import crosswalk, dims
from pricelens.operators.corridor import corridor_verdicts as _corridor_verdicts
from pricelens.operators.levels import prefer_level_one
from pricelens.plans import configuration, publish, recovery, reports, run, stored_runs, tenants
from pricelens.plans.store import materialize
from pricelens.session import checkpoint_dir
from pricelens.streaming import prices as stream

# The day the batch is processed, and the moment learned mappings are stamped.
RUN_DATE = dt.date(2027, 1, 1)
NOW = dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.read_table(spark, folder, name)


# ------------------------------------------------------------ publishing

def publish_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price history after merging the staged batch (flagship)."""
    return publish.publish_prices(
        _t(spark, folder, "offers"), _t(spark, folder, "db1_product"), _t(spark, folder, "svss"),
        _t(spark, folder, "rivalformats"), _t(spark, folder, "prices_storage"),
    )


def publish_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Stock history of one batch into an empty history."""
    return publish.publish_stocks(
        _t(spark, folder, "offers"), _t(spark, folder, "rivalformats"), _t(spark, folder, "rivalconnections")
    )


def blend_stock_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Stock history after two successive batches split by quantity parity."""
    offers = _t(spark, folder, "offers")
    formats, links = _t(spark, folder, "rivalformats"), _t(spark, folder, "rivalconnections")
    batch_a = offers.where(F.col("qnt").isNull() | (F.col("qnt") % 2 == 0))
    batch_b = offers.where(F.col("qnt") % 2 != 0)
    first = publish.publish_stocks(batch_a, formats, links)
    return publish.publish_stocks(batch_b, formats, links, history=first)


def learn_rival_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Competitor code crosswalk after learning from the staged batch."""
    return publish.learn_rival_codes(
        _t(spark, folder, "offers"), _t(spark, folder, "db1_product"), _t(spark, folder, "rivalformats"),
        _t(spark, folder, "rivalconnections"), _t(spark, folder, "rivalcodes"), NOW,
    )


def learn_platform_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Main-platform crosswalk after learning from the staged batch."""
    return publish.learn_platform_codes(
        _t(spark, folder, "offers"), _t(spark, folder, "db1_product"), _t(spark, folder, "platforms"),
        _t(spark, folder, "platformcodes"), NOW,
    )


def publish_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Source connections after advancing sources with substantial lists."""
    return publish.publish_freshness(
        _t(spark, folder, "offers"), _t(spark, folder, "rivalformats"), _t(spark, folder, "rivalconnections")
    )


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct codes and latest date per configured source of the batch."""
    return publish.source_coverage(_t(spark, folder, "offers"), _t(spark, folder, "rivalformats"))


def approx_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct codes per configured source of the batch."""
    return publish.approx_source_coverage(_t(spark, folder, "offers"), _t(spark, folder, "rivalformats"))


# ------------------------------------------------------------ price-path operators

def level_fallback_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Offers that count for publishing after level preference."""
    return prefer_level_one(_t(spark, folder, "offers"))


def corridor_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Plausibility of each distinct staged price for each product it names."""
    return _corridor_verdicts(_t(spark, folder, "offers"), _t(spark, folder, "db1_product"), _t(spark, folder, "svss"))


def goods_with_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue goods with their optional cost."""
    return dims.goods_with_cost(_t(spark, folder, "db1_product"), _t(spark, folder, "svss"))


def barcode_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogued barcodes with their parent products."""
    return dims.barcode_parents(_t(spark, folder, "db1_product"))


def normalize_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct staged own codes in catalogue form."""
    return reports.normalize_codes(_t(spark, folder, "offers"))


def resolve_offer_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of staged source discriminators against configuration."""
    return reports.resolve_offer_sources(_t(spark, folder, "offers"), _t(spark, folder, "rivalformats"))


def resolve_extcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Translations of staged competitor codes to catalogue products."""
    return crosswalk.resolve_extcodes(
        _t(spark, folder, "offers"), _t(spark, folder, "rivalformats"), _t(spark, folder, "rivalconnections"),
        _t(spark, folder, "rivalcodes"), _t(spark, folder, "db1_product"),
    )


def resolve_platform_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Translations of staged platform ids to catalogue products."""
    return crosswalk.resolve_platform_keys(
        _t(spark, folder, "offers"), _t(spark, folder, "platforms"), _t(spark, folder, "platformcodes"),
        _t(spark, folder, "db1_product"), publish.MAIN_PLATFORM,
    )


def configured_column_range(spark: SparkSession, folder: str) -> DataFrame:
    """Configured price-column range per matrix layout mask."""
    return reports.configured_column_range(_t(spark, folder, "rivalformats"))


def quarantine_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows that cannot yield a published price, with a reason."""
    return reports.quarantine_offers(
        _t(spark, folder, "offers"), _t(spark, folder, "rivalformats"), _t(spark, folder, "db1_product"),
        _t(spark, folder, "svss"),
    )


# ------------------------------------------------------------ reports

def market_min_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest price per product and day across sources."""
    return reports.market_min_by_day(_t(spark, folder, "prices_storage"))


def cheapest_source_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest source of each product on its latest priced day."""
    return reports.cheapest_source_latest(_t(spark, folder, "prices_storage"))


def markup_vs_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Daily market minimum against the owner's cost."""
    return reports.markup_vs_cost(_t(spark, folder, "prices_storage"), _t(spark, folder, "svss"))


def price_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of each source's daily minimum price."""
    return reports.price_change_log(_t(spark, folder, "prices_storage"))


def offer_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows delivered more than once."""
    return reports.offer_duplicates(_t(spark, folder, "offers"))


def unmatched_codes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Staged own codes naming no catalogue goods."""
    return reports.unmatched_codes_report(_t(spark, folder, "offers"), _t(spark, folder, "db1_product"))


def unresolved_extcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Staged competitor codes the crosswalk cannot translate."""
    return reports.unresolved_extcodes(
        _t(spark, folder, "offers"), _t(spark, folder, "rivalformats"), _t(spark, folder, "rivalconnections"),
        _t(spark, folder, "rivalcodes"),
    )


def source_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded last delivery against newest staged date per source."""
    return reports.source_staleness(
        _t(spark, folder, "rivalconnections"), _t(spark, folder, "rivalformats"), _t(spark, folder, "offers"), RUN_DATE
    )


def crosswalk_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Competitor codes mapped to several products."""
    return crosswalk.crosswalk_fanout(_t(spark, folder, "rivalcodes"))


def stale_rival_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Competitor code mappings not confirmed for a year."""
    return crosswalk.stale_rival_codes(_t(spark, folder, "rivalcodes"), _t(spark, folder, "rivalnames"), NOW)


def crosswalk_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Products tied together by shared foreign keys."""
    return crosswalk.crosswalk_clusters(_t(spark, folder, "rivalcodes"), _t(spark, folder, "platformcodes"))


# ------------------------------------------------------------ deliveries and feeds

# The owner's name and supplier id in deliveries that list the owner among others.
OWN_DEALER = "Ольховый Склад"
OWN_SUPPLIER = 900
# Formats by the table that holds their deliveries; the others are workbooks in ``sheet_rows``.
LINE_FORMATS = ["iacsv", "eprica", "mapteka", "april_krdcsv"]
DEALER_FORMATS = ["fefivemin", "pharmmarket", "medlineklg"]
RECORD_TABLES = {"sklit_client": "platform_records", "unico": "supplier_records"}


def _store(spark: SparkSession, folder: str, dealers: bool = False) -> run.Store:
    """The tables that runs read; with ``dealers``, their sources are configured too."""
    formats = _t(spark, folder, "rivalformats")
    return run.Store(
        products=_t(spark, folder, "db1_product"), costs=_t(spark, folder, "svss"),
        formats=formats.unionByName(_t(spark, folder, "dealer_formats")) if dealers else formats, links=_t(spark, folder, "rivalconnections"),
        rivals=_t(spark, folder, "rivalnames"), platforms=_t(spark, folder, "platforms"),
        rivalcodes=_t(spark, folder, "rivalcodes"), platformcodes=_t(spark, folder, "platformcodes"),
        prices=_t(spark, folder, "prices_storage"),
    )


def _settings(spark: SparkSession) -> run.Settings:
    return run.Settings(run_date=RUN_DATE, now=NOW, own_dealer=spark.conf.get(run.OWN_DEALER, OWN_DEALER), own_supplier=OWN_SUPPLIER)


def _all_deliveries(spark: SparkSession, folder: str) -> run.Deliveries:
    """Price lists of competitors, dealers and platforms together."""
    return run.Deliveries(
        _t(spark, folder, "feed_lines"), _t(spark, folder, "sheet_rows").unionByName(_t(spark, folder, "dealer_sheets")),
        {fmt: _t(spark, folder, table) for fmt, table in RECORD_TABLES.items()})


def _batch(spark: SparkSession, folder: str, keep: bool = False) -> tuple[run.Batch, run.Store]:
    """Lines and workbooks of competitors, routed."""
    store = _store(spark, folder)
    return run.route_batch(run.Deliveries(_t(spark, folder, "feed_lines"), _t(spark, folder, "sheet_rows")), store, keep), store


def _full_batch(spark: SparkSession, folder: str) -> tuple[run.Batch, run.Store]:
    store = _store(spark, folder, dealers=True)
    return run.route_batch(_all_deliveries(spark, folder), store, keep=True), store


def route_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files and directories assigned to one configured layout."""
    batch, _ = _batch(spark, folder)
    return batch.routed


def route_mapping_files(spark: SparkSession, folder: str) -> DataFrame:
    """Code-mapping workbooks assigned to their competitor."""
    batch, _ = _batch(spark, folder)
    return batch.mapping


def pending_deliveries(spark: SparkSession, folder: str, consumed_before: dt.datetime = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Deliveries not yet consumed, given a ledger of everything delivered
    before ``consumed_before`` (built here from the deliveries themselves)."""
    from pricelens.sources.routing import delivery_sizes, pending_deliveries as pending

    sizes = delivery_sizes(_t(spark, folder, "feed_lines"), _t(spark, folder, "sheet_rows"))
    ledger = sizes.where(F.col("modified") < F.lit(consumed_before)).select("path", "modified")
    return pending(sizes, ledger)


def numeric_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every number cell of every delivered sheet, with its column header."""
    from pricelens.sources.sheet_feeds import numeric_cells as cells

    return cells(_t(spark, folder, "sheet_rows"))


def _feed(spark: SparkSession, folder: str, fmt: str) -> DataFrame:
    """One feed over its routed deliveries, with the crosswalks as given; only the table that holds them is read."""
    if fmt in LINE_FORMATS:
        delivered = run.Deliveries(lines=_t(spark, folder, "feed_lines"))
    elif fmt in RECORD_TABLES:
        delivered = run.Deliveries(records={fmt: _t(spark, folder, RECORD_TABLES[fmt])})
    else:
        delivered = run.Deliveries(sheets=_t(spark, folder, "dealer_sheets" if fmt in DEALER_FORMATS else "sheet_rows"))
    store = _store(spark, folder, dealers=fmt in DEALER_FORMATS or fmt in RECORD_TABLES)
    return run.FEEDS[fmt](run.route_batch(delivered, store), store, _settings(spark)).offers.select(*tables.OFFER_NAMES)


def feed_iacsv(spark: SparkSession, folder: str) -> DataFrame:
    """Platform price-list CSV files with a varying header."""
    return _feed(spark, folder, "iacsv")


def feed_eprica(spark: SparkSession, folder: str) -> DataFrame:
    """Two-column competitor CSV files."""
    return _feed(spark, folder, "eprica")


def feed_mapteka(spark: SparkSession, folder: str) -> DataFrame:
    """Directories of branch CSV files."""
    return _feed(spark, folder, "mapteka")


def feed_april_krdcsv(spark: SparkSession, folder: str) -> DataFrame:
    """Regional CSV price lists with banner lines."""
    return _feed(spark, folder, "april_krdcsv")


def feed_iaprotek(spark: SparkSession, folder: str) -> DataFrame:
    """Wholesaler workbooks, one source per sheet."""
    return _feed(spark, folder, "iaprotek")


def feed_katrenvrn(spark: SparkSession, folder: str) -> DataFrame:
    """Single-table workbooks with a warehouse column."""
    return _feed(spark, folder, "katrenvrn")


def feed_april(spark: SparkSession, folder: str) -> DataFrame:
    """Barcode-keyed pharmacy workbooks."""
    return _feed(spark, folder, "april")


def feed_april_krd(spark: SparkSession, folder: str) -> DataFrame:
    """Regional workbooks with date serials."""
    return _feed(spark, folder, "april_krd")


def feed_top1000(spark: SparkSession, folder: str) -> DataFrame:
    """Top-seller matrices with configured price columns."""
    return _feed(spark, folder, "top1000")


def feed_iafivemin(spark: SparkSession, folder: str) -> DataFrame:
    """Report matrices with configured price columns and a banner date."""
    return _feed(spark, folder, "iafivemin")


def feed_iametr(spark: SparkSession, folder: str) -> DataFrame:
    """Matrices with a source and timestamp per price column."""
    return _feed(spark, folder, "iametr")


def feed_yugfarm(spark: SparkSession, folder: str) -> DataFrame:
    """Competitor workbooks keyed by competitor codes."""
    return _feed(spark, folder, "yugfarm")


def feed_manuscript(spark: SparkSession, folder: str) -> DataFrame:
    """Competitor code workbooks paired with every configured source."""
    return _feed(spark, folder, "manuscript")


def feed_pharmmarket(spark: SparkSession, folder: str) -> DataFrame:
    """Pharmacy-chain matrices with two header rows."""
    return _feed(spark, folder, "pharmmarket")


def feed_farmnet(spark: SparkSession, folder: str) -> DataFrame:
    """Platform matrices resolved by platform code."""
    return _feed(spark, folder, "farmnet")


def feed_fefivemin(spark: SparkSession, folder: str) -> DataFrame:
    """Regional report matrices captioned by a minimum-price heading."""
    return _feed(spark, folder, "fefivemin")


def feed_medlineklg(spark: SparkSession, folder: str) -> DataFrame:
    """Dealer offers from platform workbooks, after learning both crosswalks."""
    return _feed(spark, folder, "medlineklg")


def feed_unico(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier records, with blank own codes looked up by supplier code."""
    return _feed(spark, folder, "unico")


def feed_sklit_client(spark: SparkSession, folder: str) -> DataFrame:
    """The best offer per product and supplier from platform exports."""
    return _feed(spark, folder, "sklit_client")


def feed_tsk(spark: SparkSession, folder: str) -> DataFrame:
    """Competitor crosswalk after this run's code-mapping workbooks."""
    batch, store = _batch(spark, folder)
    return run.apply_mapping_files(batch, store, _settings(spark))[0].rivalcodes


def apply_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """All routed deliveries through their feeds, appended into one staged set."""
    batch, store = _batch(spark, folder, keep=True)
    store, _ = run.apply_mapping_files(batch, store, _settings(spark))
    store = replace(store, rivalcodes=materialize(store.rivalcodes))
    return run.apply_feeds(batch, store, _settings(spark)).offers.select(*tables.OFFER_NAMES)


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows staged per routed delivery, zero included, with the crosswalks as they are."""
    batch, store = _batch(spark, folder, keep=True)
    return run.ingest_report(batch, run.apply_feeds(batch, store, _settings(spark)))


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every line, record, sheet row or whole sheet that a feed could not read, with the reason."""
    batch, store = _full_batch(spark, folder)
    return run.apply_feeds(batch, store, _settings(spark)).rejects.select("path", "modified", "format", "sheet_idx", "row", "reason")


def keep_learned_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The platform crosswalk with every key that feeds learn from all deliveries."""
    batch, store = _full_batch(spark, folder)
    return recovery.keep_learned_keys(batch, store, _settings(spark))


def recover_missed_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Offers dropped for an unknown platform key that keys of the same run resolve."""
    batch, store = _full_batch(spark, folder)
    return recovery.recover_missed_offers(batch, store, _settings(spark))


def configuration_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Faults of the source configuration that lose, double or misplace price lists."""
    return configuration.configuration_faults(
        [_t(spark, folder, "rivalformats"), _t(spark, folder, "dealer_formats")], _t(spark, folder, "rivalconnections"), list(run.FEEDS))


def _fresh_folder(spark: SparkSession, kind: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def run_batch(spark: SparkSession, folder: str) -> DataFrame:
    """A full run over the delivered rows; returns the merged price history.

    All tables of the run (crosswalks, freshness, rejects, reports, ledger) are
    written into a fresh folder under the shared ``spark.checkpoint.dir``.
    """
    root = _fresh_folder(spark, "run")
    store = _store(spark, folder)
    stream.seed_history(store.prices, f"{root}/prices_storage")
    delivered = run.Deliveries(_t(spark, folder, "feed_lines"), _t(spark, folder, "sheet_rows"))
    run.commit_run(run.run_batch(delivered, store, _settings(spark)), root, "1", NOW)
    return stream.read_history(spark, f"{root}/prices_storage")


# Tenants that share the drop folder: stock-value threshold, own supplier and stock switch.
RUN_TENANTS = [("north", "drop/", OWN_SUPPLIER, 200.0, True), ("south", "drop/", None, 2000.0, False)]


def run_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """A full run over all deliveries for every tenant; returns what each step wrote.

    Each tenant starts from the given tables. The tables it writes (prices, stocks, crosswalks, connections, rejects,
    quarantined offers, ledger) are in a fresh folder under the shared ``spark.checkpoint.dir``.
    """
    settings = spark.createDataFrame(RUN_TENANTS, tenants.TENANT_SCHEMA)
    return stored_runs.run_tenants(_all_deliveries(spark, folder), _store(spark, folder, dealers=True), _settings(spark), settings, _fresh_folder(spark, "tenants"), "1")


def backfill_history(spark: SparkSession, folder: str) -> DataFrame:
    """The price history rebuilt from all deliveries, month by month, in a fresh folder."""
    return stored_runs.backfill_history(
        _all_deliveries(spark, folder), _store(spark, folder, dealers=True), _settings(spark), _fresh_folder(spark, "backfill"))


def stream_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Staged offers folded into the price history as a stream, every
    delivered file its own batch; returns the final history.

    The store and the stream's progress live in a fresh folder under the
    shared ``spark.checkpoint.dir``.
    """
    root = _fresh_folder(spark, "price-stream")
    store_path, progress = f"{root}/prices_storage", f"{root}/progress"
    stream.seed_history(_t(spark, folder, "prices_storage"), store_path)
    query = stream.start_price_stream(
        spark, f"{folder.rstrip('/')}/offers*.parquet", store_path, progress,
        _t(spark, folder, "db1_product"), _t(spark, folder, "svss"), _t(spark, folder, "rivalformats"),
    )
    query.awaitTermination()
    return stream.read_history(spark, store_path)


# Tenants of the pinned run: every delivery under ``drop/`` belongs to the main
# tenant, except October deliveries, which a second tenant with a stricter
# stock-value threshold and no stock collection owns.
TENANTS = [
    ("main", "drop/", None, 200.0, True),
    ("autumn", "drop/2026-10", None, 500.0, False),
]


def attach_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """Daily minimum prices computed in isolation per tenant."""
    settings = spark.createDataFrame(TENANTS, tenants.TENANT_SCHEMA)
    return tenants.tenant_daily_prices(
        _t(spark, folder, "offers"), settings, _t(spark, folder, "db1_product"), _t(spark, folder, "svss"),
        _t(spark, folder, "rivalformats"),
    )


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Set-aside staged rows per mask and reason."""
    return reports.quarantine_summary(quarantine_offers(spark, folder))


def price_spread_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Dispersion of competitor prices per product and day."""
    return reports.price_spread_by_day(_t(spark, folder, "prices_storage"))


def trace_published_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered files behind every published price."""
    return reports.trace_published_prices(
        _t(spark, folder, "offers"), _t(spark, folder, "rivalformats"), _t(spark, folder, "db1_product"), _t(spark, folder, "svss"))


def disputed_rival_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Competitor codes for which offers and crosswalk name different products."""
    return reports.disputed_rival_codes(
        _t(spark, folder, "offers"), _t(spark, folder, "db1_product"), _t(spark, folder, "rivalformats"), _t(spark, folder, "rivalconnections"),
        _t(spark, folder, "rivalcodes"))


def rival_price_level(spark: SparkSession, folder: str) -> DataFrame:
    """Each competitor's monthly price level against the cheapest other one."""
    return reports.rival_price_level(_t(spark, folder, "prices_storage"), _t(spark, folder, "rivalconnections"))
