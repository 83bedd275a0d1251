"""Keys that a run learns from its deliveries, and the offers that those keys would have resolved."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.dims import keys_of_platform
from pricelens.operators.merge import weigh_learned
from pricelens.plans.publish import PLATFORM_KEY
from pricelens.plans.run import FEEDS, Batch, Settings, Store, learned_keys
from pricelens.plans.store import materialize
from pricelens.sources.dbf_feeds import SKLIT_PLATFORM
from pricelens.tables import OFFER_NAMES

# Feeds that learn platform keys from rows with an own code.
TEACHERS = ["iacsv", "farmnet", "fefivemin", "medlineklg", "sklit_client"]


def keep_learned_keys(batch: Batch, store: Store, settings: Settings) -> DataFrame:
    """The platform crosswalk with every key that the feeds learn from the batch.

    Keys from price lists and platform exports confirm known ones (``lastupd`` becomes now); those from
    matrices and dealer workbooks only add unseen ones.
    """
    learned = learned_keys([FEEDS[f](batch, store, settings) for f in TEACHERS], "platform_keys")
    return weigh_learned(store.platformcodes, learned, PLATFORM_KEY, F.lit(settings.now)).drop("changed")


def recover_missed_offers(batch: Batch, store: Store, settings: Settings) -> DataFrame:
    """Offers that the batch dropped because their platform key was unknown, and that its own learned keys resolve.

    The result equals running the feeds again with the learned keys and taking away the first run's offers, one by
    one where they repeat. Only what new keys can change is resolved: a matrix offer has one staged row for
    each key, so new keys alone give the new rows. A platform export stages the best of several offers, so
    there the groups that a new key reaches are resolved with and without the new keys and compared.
    """
    crosswalk = materialize(keep_learned_keys(batch, store, settings))
    new = materialize(crosswalk.join(store.platformcodes, PLATFORM_KEY, "left_anti"))
    with_new = replace(store, platformcodes=new)
    found = [FEEDS[f](batch, with_new, settings).offers.select(*OFFER_NAMES) for f in ("farmnet", "fefivemin")]

    exports = batch.records["sklit_client"]
    keys = keys_of_platform(new, store.platforms, SKLIT_PLATFORM).select(
        F.col("ext_prodid").alias("_product"), F.col("ext_mfid").alias("_maker")).distinct()
    group = ["path", "modified", "id_p", "kod"]
    reached = exports.join(
        keys, (F.col("id_name").cast("string") == F.col("_product")) & (F.col("id_mak").cast("string") == F.col("_maker")), "left_semi"
    ).select(*[F.col(c).alias(f"_{c}") for c in group]).distinct()
    same = [F.col(c) == F.col(f"_{c}") for c in group[:-1]] + [F.col("kod").eqNullSafe(F.col("_kod"))]
    part = replace(batch, records={**batch.records, "sklit_client": materialize(exports.join(reached, same, "left_semi"))})
    before, after = (FEEDS["sklit_client"](part, replace(store, platformcodes=c), settings).offers.select(*OFFER_NAMES)
                     for c in (store.platformcodes, crosswalk))
    return found[0].unionByName(found[1]).unionByName(after.exceptAll(before))
