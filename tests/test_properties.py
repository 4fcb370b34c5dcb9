"""Properties that hold for any input: results do not depend on how the
input is partitioned, and every subset of a frequent set is frequent."""

from __future__ import annotations

import itertools
import os

import pytest
from pyspark.sql import functions as F

from citypulse.operators import heatmap as hm
from citypulse.operators import mining as mn
from citypulse.operators.trajectory import baskets
from citypulse.sources.tables import read_table


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("parts", [1, 5, 23])
def test_heatmap_does_not_depend_on_partitioning(spark, data_root, parts):
    pings = read_table(spark, os.path.join(data_root, "sf0.01"), "pings")
    base = hm.heatmap(pings, by_hour=True)
    shuffled = pings.repartition(parts, F.rand(seed=parts))
    _same(hm.heatmap(shuffled, by_hour=True), base)


def test_itemsets_do_not_depend_on_partitioning_and_subsets_are_frequent(spark, data_root):
    pings = read_table(spark, os.path.join(data_root, "sf0.01"), "pings")
    found = mn.frequent_itemsets(baskets(pings).select("items"), 0.05)
    again = mn.frequent_itemsets(baskets(pings.repartition(7, F.rand(seed=3))).select("items"), 0.05)
    _same(found, again)
    freq = {tuple(r["items"]): r["freq"] for r in found.collect()}
    assert freq
    for items, f in freq.items():
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert freq[sub] >= f
