"""Tenants: isolated runs over their own drop folders, each with its own
stock-value threshold, own supplier id and stock switch.

Tenant settings are a small configuration frame
``tenant, workdir, gc_sklitcode, row_sum_threshold, collect_stocks``. Every
delivered path belongs to the tenant whose ``workdir`` prefixes it (the
longest prefix wins); the tenant then travels in every key, so tenants never
see each other's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.dims import bounded_broadcast
from pricelens.operators.sources import join_source_exact
from pricelens.plans.publish import daily_min_prices

TENANT_SCHEMA = "tenant string, workdir string, gc_sklitcode int, row_sum_threshold double, collect_stocks boolean"


def assign_tenants(routed: DataFrame, settings: DataFrame) -> DataFrame:
    """Give routed deliveries their tenants: all those with the longest folder that holds the delivery.

    A folder that several tenants share belongs to each of them. Adds ``tenant`` and its settings ``threshold``,
    ``own_supplier`` and ``collect_stocks``; deliveries in no tenant's folder are absent.
    """
    s = bounded_broadcast(settings.select(
        "tenant", F.col("workdir").alias("_folder"), F.col("row_sum_threshold").alias("threshold"),
        F.col("gc_sklitcode").alias("own_supplier"), "collect_stocks"))
    hits = routed.select("path").distinct().join(s, F.col("path").startswith(F.col("_folder")), "inner")
    longest = Window.partitionBy("path").orderBy(F.desc(F.length("_folder")))
    own = hits.withColumn("_rank", F.rank().over(longest)).where("_rank = 1").drop("_rank", "_folder")
    return routed.join(own, "path", "inner")


def for_each_tenant(table: DataFrame, settings: DataFrame) -> DataFrame:
    """A table that all tenants start from, once for each, with ``tenant`` in front."""
    names = [r["tenant"] for r in settings.select("tenant").distinct().collect()]  # configuration
    return table.select(F.explode(F.array(*map(F.lit, sorted(names)))).alias("tenant"), "*")


def attach_tenants(df: DataFrame, settings: DataFrame, path: str = "path") -> DataFrame:
    """Tag rows with their tenant and its settings.

    The prefix match runs once per distinct path against the bounded settings
    frame; rows then get their tenant by an equi-join on the path. Rows under
    no tenant's folder are dropped.
    """
    s = bounded_broadcast(settings)
    paths = df.select(F.col(path).alias("_path")).distinct()
    hits = paths.join(s, F.col("_path").startswith(F.col("workdir")), "inner")
    best = hits.groupBy("_path").agg(
        F.max_by(F.struct(*[F.col(c) for c in settings.columns]), F.char_length("workdir")).alias("t")
    ).select("_path", "t.*")
    return df.join(best, df[path] == best["_path"], "inner").drop("_path")


def keep_stock_value(offers: DataFrame) -> DataFrame:
    """Apply each tenant's stock-value threshold to platform price-list rows
    (those carrying a platform product id); other rows pass."""
    platform_row = F.col("product_id").isNotNull()
    value = F.coalesce(F.col("qnt"), F.lit(0)) * F.coalesce(F.col("price"), F.lit(0))
    return offers.where(~platform_row | (value > F.col("row_sum_threshold")))


def tenant_daily_prices(offers: DataFrame, settings: DataFrame, products: DataFrame, costs: DataFrame,
                        formats: DataFrame) -> DataFrame:
    """Lowest plausible price per tenant, day, source and product; levels are
    compared only within a tenant."""
    tagged = keep_stock_value(attach_tenants(offers, settings))
    return daily_min_prices(tagged, products, costs, formats, within=("tenant",), by=("tenant",))


def tenant_stocks(offers: DataFrame, settings: DataFrame, formats: DataFrame, links: DataFrame) -> DataFrame:
    """Daily stock per tenant, only for tenants whose stock switch is on."""
    tagged = attach_tenants(offers, settings).where(F.col("collect_stocks"))
    rows = join_source_exact(tagged.select("tenant", *offers.columns), formats, links).where(
        F.col("product_id").isNotNull() & F.col("producer_id").isNotNull())
    return rows.groupBy(
        "tenant", F.col("dateprice").alias("date"), "idrival", "idrivalfilial",
        F.col("product_id").alias("af_prodid"), F.col("producer_id").alias("af_mfid"),
    ).agg(F.round(F.avg("qnt"), 0).cast("int").alias("stock"))
