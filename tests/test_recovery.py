"""Offers recovered by newly learned keys equal the difference of two whole passes."""

from collections import Counter
from dataclasses import replace

from pricelens import jobs
from pricelens.plans.recovery import keep_learned_keys, recover_missed_offers
from pricelens.plans.run import FEEDS
from pricelens.plans.store import materialize
from pricelens.tables import OFFER_NAMES

from tests.support import data_dir


def test_recovered_offers_equal_a_second_pass(spark):
    batch, store = jobs._full_batch(spark, data_dir("sf0.001"))
    settings = jobs._settings(spark)
    learned = replace(store, platformcodes=materialize(keep_learned_keys(batch, store, settings)))

    def offers(tables):
        return Counter(tuple(r) for f in ("farmnet", "fefivemin", "sklit_client")
                       for r in FEEDS[f](batch, tables, settings).offers.select(*OFFER_NAMES).collect())

    found = Counter(map(tuple, recover_missed_offers(batch, store, settings).collect()))
    assert found == offers(learned) - offers(store)
    assert {r[4] for r in found} >= {"farmnet", "region_min"}
    # With the learned keys in place nothing more is found.
    assert recover_missed_offers(batch, learned, settings).isEmpty()
