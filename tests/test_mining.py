"""Frequent itemsets, rules and sequences against brute-force counts."""

import itertools
import math
import random

from pyspark.sql import functions as F

from citypulse.functions.grid import pack_cell
from citypulse.operators import mining as mn

# Five baskets of (y, x) cells.
BASKETS = [
    [(1, 2), (2, 3), (2, 2), (3, 2)],
    [(4, 2), (5, 2), (3, 3), (4, 3)],
    [(2, 2), (3, 2), (4, 2), (5, 2)],
    [(2, 3), (2, 2), (1, 6), (3, 3)],
    [(2, 3), (2, 2), (4, 3), (5, 6)],
]


def brute_itemsets(baskets, support):
    need = math.ceil(support * len(baskets))
    counts = {}
    for b in baskets:
        items = sorted(set(b))
        for k in range(1, len(items) + 1):
            for sub in itertools.combinations(items, k):
                counts[sub] = counts.get(sub, 0) + 1
    return {s: c for s, c in counts.items() if c >= need}


def brute_rules(itemsets, confidence):
    out = {}
    for s, f in itemsets.items():
        if len(s) < 2:
            continue
        for c in s:
            ante = tuple(x for x in s if x != c)
            conf = f / itemsets[ante]
            if conf >= confidence:
                out[(ante, c)] = conf
    return out


def cell_baskets(spark, baskets, group=None):
    rows = [(i, g if group else 0, y, x) for i, (g, b) in enumerate((group[i] if group else 0, b) for i, b in enumerate(baskets)) for (y, x) in b]
    df = spark.createDataFrame(rows, "bid long, g long, y long, x long").withColumn("cell", pack_cell("y", "x"))
    return df.groupBy("g", "bid").agg(F.array_sort(F.collect_set("cell")).alias("items"))


def unpack(items):
    return tuple(((c >> 32), (c & 0xFFFFFFFF) - 2**31) for c in items)


def test_itemsets_and_rules_match_brute_force(spark):
    b = cell_baskets(spark, BASKETS)
    found = mn.frequent_itemsets(b.select("items"), 0.2)
    got = {unpack(r["items"]): r["freq"] for r in found.collect()}
    want = brute_itemsets(BASKETS, 0.2)
    assert got == want
    assert len(got) == 61
    assert max(got.items(), key=lambda kv: kv[1]) == (((2, 2),), 4)
    rules = mn.association_rules(found, 0.8).collect()
    got_rules = {(unpack(r["antecedent"]), unpack(r["consequent"])[0]): r["confidence"] for r in rules}
    want_rules = brute_rules(want, 0.8)
    assert got_rules.keys() == want_rules.keys()
    assert len(got_rules) == 79
    assert all(abs(got_rules[k] - want_rules[k]) < 1e-12 for k in want_rules)


def test_threshold_uses_double_ceiling(spark):
    # 0.07 * 100 is 7.000000000000001 in double arithmetic, so 8 baskets are needed.
    assert mn.min_count(0.07, 100) == 8
    assert mn.min_count(0.05, 140) == 7
    assert mn.min_count(0.2, 5) == 1


def test_grouped_mining_equals_separate_fits(spark):
    rng = random.Random(7)
    cells = [(y, x) for y in range(4) for x in range(3)]
    sizes = {1: 3, 2: 12, 3: 40}
    baskets, groups = [], []
    for g, n in sizes.items():
        for _ in range(n):
            baskets.append(rng.sample(cells, rng.randint(1, 4)))
            groups.append(g)
    b = cell_baskets(spark, baskets, groups)
    found = mn.grouped_frequent_itemsets(b, "g", 0.1).collect()
    got = {(r["g"], unpack(r["items"])): r["freq"] for r in found}
    want = {}
    for g in sizes:
        part = [bk for bk, gg in zip(baskets, groups) if gg == g]
        for s, c in brute_itemsets(part, 0.1).items():
            want[(g, s)] = c
    assert got == want


def test_grouped_rules_use_each_groups_confidence(spark):
    b = cell_baskets(spark, BASKETS + BASKETS, [1] * 5 + [2] * 5)
    sets = mn.grouped_frequent_itemsets(b, "g", 0.2)
    conf = spark.createDataFrame([(1, 0.8), (2, 1.0)], "g long, confidence double")
    rules = mn.association_rules(sets.join(conf, "g"), "confidence", group_col="g")
    per_group = {g: n for g, n in rules.groupBy("g").count().collect()}
    want = brute_rules(brute_itemsets(BASKETS, 0.2), 0.8)
    assert per_group[1] == len(want)
    assert per_group[2] == sum(1 for v in want.values() if v >= 1.0)


def test_long_itemsets_find_a_planted_set(spark):
    planted = [(0, i) for i in range(39)]
    baskets = [planted + [(1, u)] for u in range(3)] + [[(2, u)] for u in range(5)]
    b = cell_baskets(spark, baskets).withColumn("user_id", F.monotonically_increasing_id())
    found = mn.long_itemsets(b, 0.3, 38).collect()
    assert [(len(r["items"]), r["freq"]) for r in found] == [(39, 3)]


def test_long_itemsets_equal_the_long_ones_of_all(spark):
    b = cell_baskets(spark, BASKETS).withColumn("user_id", F.monotonically_increasing_id())
    got = {tuple(r["items"]): r["freq"] for r in mn.long_itemsets(b, 0.2, 1).collect()}
    every = mn.frequent_itemsets(b.select("items"), 0.2).where(F.size("items") > 1)
    want = {tuple(r["items"]): r["freq"] for r in every.collect()}
    assert got == want and want


def test_frequent_sequences(spark):
    rows = [(i, [int(y * 100 + x) for (y, x) in b]) for i, b in enumerate(BASKETS)]
    seqs = spark.createDataFrame(rows, "id long, cells array<long>")
    got = {tuple(r["sequence"]): r["freq"] for r in mn.frequent_sequences(seqs, 0.5, 5).collect()}
    assert got == {(202,): 4, (203,): 3, (203, 202): 3}


def test_string_items(spark):
    lines = spark.createDataFrame([(["a", "b"],), (["a"],), (["b", "c"],)], "items array<string>")
    got = {tuple(r["items"]): r["freq"] for r in mn.frequent_itemsets(lines, 0.5).collect()}
    assert got == {("a",): 2, ("b",): 2}


def brute_closed(baskets, support):
    frequent = brute_itemsets(baskets, support)
    return {
        s: f
        for s, f in frequent.items()
        if not any(len(t) > len(s) and set(s) <= set(t) and g == f for t, g in frequent.items())
    }


def _random_baskets(seed, n, width, size):
    rng = random.Random(seed)
    return [[(rng.randrange(width), rng.randrange(2)) for _ in range(rng.randrange(size + 1))] for _ in range(n)]


def test_closed_itemsets_match_brute_force(spark):
    cases = [(BASKETS, 0.2), (BASKETS, 0.6), (_random_baskets(3, 12, 6, 7), 0.25), (_random_baskets(5, 9, 4, 8), 0.1)]
    # A basket in every row and an empty basket, on purpose.
    cases.append(([[(9, 9), (1, 1)], [(9, 9)], [(9, 9), (1, 1), (2, 2)], []], 0.25))
    for baskets, support in cases:
        b = cell_baskets(spark, baskets).withColumnRenamed("bid", "user_id")
        got = {unpack(r["items"]): r["freq"] for r in mn.closed_itemsets(b, support).collect()}
        want = brute_closed([sorted(set(x)) for x in baskets], support)
        assert got == want


def test_closed_itemsets_give_every_frequent_set(spark):
    b = cell_baskets(spark, BASKETS).withColumnRenamed("bid", "user_id")
    closed = {unpack(r["items"]): r["freq"] for r in mn.closed_itemsets(b, 0.2).collect()}
    derived = {}
    for s, f in closed.items():
        for k in range(1, len(s) + 1):
            for sub in itertools.combinations(s, k):
                derived[sub] = max(derived.get(sub, 0), f)
    assert derived == brute_itemsets(BASKETS, 0.2)


def test_closed_sets_are_the_same_by_level_and_by_subtree(spark):
    """Sixteen long baskets with hundreds of closed sets, found by level, in tasks of their own, and by both."""
    rng = random.Random(11)
    baskets = [(str(i), [item for item in range(16) if rng.random() < 0.75]) for i in range(16)]
    rows = spark.createDataFrame(baskets, "user_id string, items array<long>")

    def found(most):
        sets = mn.closed_itemsets(rows, 0.2, confidence=0.7, subtree_baskets=most).collect()
        assert len({tuple(r["items"]) for r in sets}) == len(sets)
        return {(tuple(r["items"]), r["freq"], tuple(map(tuple, r["rules"]))) for r in sets}

    by_level = found(0)
    assert len(by_level) > 500
    assert found(11) == found(16) == by_level


def test_closed_sets_carry_their_rules(spark):
    baskets = [[1, 2, 3], [1, 2, 3, 4], [1, 2], [2, 3, 4], [1, 2, 3, 4], [5]]
    rows = spark.createDataFrame([(str(i), b) for i, b in enumerate(baskets)], "user_id string, items array<long>")
    found = mn.closed_itemsets(rows, 0.3, confidence=0.6).collect()
    assert len(found) > 3

    def held(items):
        return sum(set(items) <= set(b) for b in baskets)

    for r in found:
        others = {c: held([*r["items"], c]) for c in range(1, 6) if c not in r["items"]}
        want = [(c, n / held(r["items"])) for c, n in others.items() if n >= 2 and n / held(r["items"]) >= 0.6]
        assert [tuple(x) for x in r["rules"]] == want
