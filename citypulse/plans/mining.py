"""Co-visit mining jobs: frequent cell sets and rules over the whole table,
per clock hour and over time ranges, with their result documents; frequent
routes; tag-line patterns; and rule-based predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions.grid import DEFAULT_FACTOR, FINE_FACTOR, cell_coord, coords_of
from citypulse.functions.text import ntz_from_seconds, ntz_seconds, split_keep_leading, time_key
from citypulse.operators import mining as mn
from citypulse.operators.cleaning import filter_time, hour_of, usable_pings, with_cell
from citypulse.operators.heatmap import time_bounds
from citypulse.operators.trajectory import baskets, baskets_of, cell_points, cell_sequences
from citypulse.plans.heatmaps import RANGE_END, RANGE_START
from citypulse.session import reliable_checkpoint, scratch_folder, scratch_table
from citypulse.sources.documents import write_results
from citypulse.sources.tables import read_table, write_version

#: Support of the standalone whole-table job.
STANDALONE_SUPPORT = 0.01
#: Support and item limit of frequent routes.
ROUTE_SUPPORT = 0.5
ROUTE_MAX_LEN = 5
#: Support of tag-line patterns.
TAG_SUPPORT = 0.2
#: Default size floor of :func:`filter_long_itemsets`.
LONG_ITEMSET_SIZE = 38


def cell_itemsets(pings: DataFrame, support: float = mn.DEFAULT_SUPPORT, factor: int = DEFAULT_FACTOR) -> DataFrame:
    """Frequent sets of cells over one basket per user, as packed cells."""
    return mn.frequent_itemsets(baskets(pings, factor), support)


def _as_coords(df: DataFrame, factor: int, *cols: str) -> DataFrame:
    out = df
    for c in cols:
        out = out.withColumn(c, coords_of(c, factor))
    return out


def itemsets_table(itemsets: DataFrame, factor: int = DEFAULT_FACTOR, keys: tuple[str, ...] = ()) -> DataFrame:
    return _as_coords(itemsets, factor, "items").select(*keys, "items", F.col("freq").alias("frequency"))


def rules_table(rules: DataFrame, factor: int = DEFAULT_FACTOR, keys: tuple[str, ...] = ()) -> DataFrame:
    return _as_coords(rules, factor, "antecedent", "consequent").select(*keys, "antecedent", "consequent", "confidence")


def frequent_itemsets(spark: SparkSession, tables: str, support: float = mn.DEFAULT_SUPPORT) -> DataFrame:
    """All sets of grid cells found in at least ``ceil(support * users)``
    users' baskets over the whole table."""
    return itemsets_table(cell_itemsets(read_table(spark, tables, "pings"), support))


def association_rules(
    spark: SparkSession, tables: str, support: float = mn.DEFAULT_SUPPORT, confidence: float = mn.DEFAULT_CONFIDENCE
) -> DataFrame:
    """Rules between co-visited cells over the whole table."""
    itemsets = cell_itemsets(read_table(spark, tables, "pings"), support)
    return rules_table(mn.association_rules(itemsets, confidence))


def filter_long_itemsets(spark: SparkSession, tables: str, n: int = LONG_ITEMSET_SIZE) -> DataFrame:
    """Frequent cell sets with more than ``n`` cells."""
    visited = baskets(read_table(spark, tables, "pings"), DEFAULT_FACTOR)
    return itemsets_table(mn.long_itemsets(visited, mn.DEFAULT_SUPPORT, n))


# -- result documents ------------------------------------------------------

def _itemset_json(items: Column, freq: Column) -> Column:
    return F.struct(items.alias("items"), freq.alias("frequency"))


def _rule_json(ante: Column, cons: Column, conf: Column) -> Column:
    return F.struct(ante.alias("antecedent"), cons.alias("consequent"), conf.alias("confidence"))


def bounds_key(prefix: str, t0: Column, t1: Column) -> Column:
    """``<prefix><T0>e<T1>`` with both times in key format."""
    return F.concat(F.lit(prefix), time_key(t0), F.lit("e"), time_key(t1))


def pattern_documents(
    groups: DataFrame,
    itemsets: DataFrame,
    rules: DataFrame,
    factor: int = DEFAULT_FACTOR,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Two documents per group (``groups`` holds ``keys..., t0, t1``): the
    itemsets under ``s<T0>e<T1>`` and the rules under ``r<T0>e<T1>``, each a
    JSON array, ``[]`` when empty."""
    return itemset_docs(groups, itemsets, factor, keys).unionByName(rule_docs(groups, rules, factor, keys))


def itemset_docs(groups: DataFrame, itemsets: DataFrame, factor: int, keys: tuple[str, ...]) -> DataFrame:
    """The itemset documents of :func:`pattern_documents`."""
    return _docs(groups, itemsets, "s", _itemset_json(coords_of("items", factor), F.col("freq")), keys)


def rule_docs(groups: DataFrame, rules: DataFrame, factor: int, keys: tuple[str, ...]) -> DataFrame:
    """The rule documents of :func:`pattern_documents`."""
    entry = _rule_json(coords_of("antecedent", factor), coords_of("consequent", factor), F.col("confidence"))
    return _docs(groups, rules, "r", entry, keys)


def _docs(groups: DataFrame, found: DataFrame, prefix: str, entry: Column, keys: tuple[str, ...]) -> DataFrame:
    listed = found.groupBy(*keys).agg(F.collect_list(entry).alias("_docs"))
    return groups.join(listed, list(keys), "left").select(
        *keys,
        bounds_key(prefix, F.col("t0"), F.col("t1")).alias("id"),
        F.coalesce(F.to_json("_docs"), F.lit("[]")).alias("data"),
    )


def mine_patterns(
    spark: SparkSession,
    tables: str,
    support: float = mn.DEFAULT_SUPPORT,
    confidence: float = mn.DEFAULT_CONFIDENCE,
    factor: int = DEFAULT_FACTOR,
) -> DataFrame:
    """The whole table mined into two documents keyed by its observed time
    bounds: frequent cell sets (``s<T0>e<T1>``) and rules (``r<T0>e<T1>``)."""
    pings = read_table(spark, tables, "pings")
    itemsets = cell_itemsets(pings, support, factor)
    rules = mn.association_rules(itemsets, confidence)
    bounds = time_bounds(usable_pings(pings).select("ts")).select("t0", "t1").where(F.col("t0").isNotNull())
    # Each document body is one aggregate value, attached as a scalar subquery.
    sets = itemsets.agg(
        F.coalesce(F.to_json(F.collect_list(_itemset_json(coords_of("items", factor), F.col("freq")))), F.lit("[]"))
    ).scalar()
    rls = rules.agg(
        F.coalesce(
            F.to_json(
                F.collect_list(
                    _rule_json(coords_of("antecedent", factor), coords_of("consequent", factor), F.col("confidence"))
                )
            ),
            F.lit("[]"),
        )
    ).scalar()
    s_doc = bounds.select(bounds_key("s", F.col("t0"), F.col("t1")).alias("id"), sets.alias("data"))
    r_doc = bounds.select(bounds_key("r", F.col("t0"), F.col("t1")).alias("id"), rls.alias("data"))
    return s_doc.unionByName(r_doc)


def standalone_patterns(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The standalone job: co-visited cell sets over the whole table at the
    fine grid (factor 10000) and support 0.01, as the closed frequent sets
    with their frequencies and rules.

    At this grid and support a single user's basket holds over a hundred
    frequent cells, so the full list of frequent sets (every subset of every
    closed set) cannot be written out; the closed sets carry the same
    information exactly.  Each comes with its ``rules``: the further cells that at least 80% of its users
    visit too.  All are stored in ``out``, keyed by the first and last ping time; a rerun replaces them.
    """
    pings = read_table(spark, tables, "pings")
    found = mn.closed_itemsets(baskets(pings, FINE_FACTOR), STANDALONE_SUPPORT, confidence=mn.DEFAULT_CONFIDENCE)

    def rule(r: Column) -> Column:
        cell = cell_coord(r["item"], FINE_FACTOR)
        return F.struct(cell["latitude"].alias("latitude"), cell["longitude"].alias("longitude"), r["confidence"].alias("confidence"))

    sets = found.select(coords_of("items", FINE_FACTOR).alias("items"), F.col("freq").alias("frequency"), F.transform("rules", rule).alias("rules"))
    bounds = time_bounds(usable_pings(pings).select("ts")).select(bounds_key("s", F.col("t0"), F.col("t1")).alias("id"))
    keyed = sets.crossJoin(F.broadcast(bounds))
    return write_version(keyed, out or scratch_folder(spark, "standalone-patterns")).drop("id")


def hourly_baskets(pings: DataFrame, factor: int = DEFAULT_FACTOR, clean: bool = False) -> DataFrame:
    """One basket per (clock hour, user), the hour as whole seconds ``g``.  ``clean`` pings have no repeats."""
    pts = (with_cell if clean else cell_points)(pings, factor).withColumn("g", ntz_seconds(hour_of("ts")))
    return baskets_of(pts, ["g"])


def hourly_itemsets(
    pings: DataFrame, support: float = mn.DEFAULT_SUPPORT, factor: int = DEFAULT_FACTOR, clean: bool = False
) -> DataFrame:
    """``(g, items, freq)`` per clock hour, support relative to the hour's users."""
    return mn.grouped_frequent_itemsets(hourly_baskets(pings, factor, clean), "g", support)


def hourly_patterns(
    spark: SparkSession, tables: str, support: float = mn.DEFAULT_SUPPORT, out: str | None = None
) -> DataFrame:
    """Frequent co-visited cell sets of each clock hour.  The documents of their sets and rules are stored
    in ``out`` by hour; a rerun replaces the hours it has."""
    pings = read_table(spark, tables, "pings")
    itemsets = reliable_checkpoint(hourly_itemsets(pings, support))
    write_results(hourly_pattern_documents(pings, itemsets=itemsets), out or scratch_folder(spark, "hourly-patterns"), ["hour"])
    return itemsets_table(itemsets.withColumn("hour", ntz_from_seconds("g")), keys=("hour",))


def hour_bounds(pings: DataFrame) -> DataFrame:
    """``(g, t0, t1)`` of every clock hour with pings, the hour as whole seconds ``g``."""
    return time_bounds(usable_pings(pings).select(ntz_seconds(hour_of("ts")).alias("g"), "ts"), ["g"]).select("g", "t0", "t1")


def hourly_pattern_documents(
    pings: DataFrame,
    support: float = mn.DEFAULT_SUPPORT,
    confidence: float = mn.DEFAULT_CONFIDENCE,
    itemsets: DataFrame | None = None,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Per clock hour with pings, its itemset and rule documents:
    ``(hour, id, data)``.  ``itemsets`` and ``rules`` may hold what has already been found."""
    if itemsets is None:
        itemsets = reliable_checkpoint(hourly_itemsets(pings, support))
    if rules is None:
        rules = mn.association_rules(itemsets, confidence, group_col="g")
    docs = pattern_documents(hour_bounds(pings), itemsets, rules, keys=("g",))
    return docs.select(ntz_from_seconds("g").alias("hour"), "id", "data")


def itemset_documents(spark: SparkSession, tables: str) -> DataFrame:
    """One JSON document per clock hour with that hour's frequent cell sets."""
    pings = read_table(spark, tables, "pings")
    return itemset_docs(hour_bounds(pings), hourly_itemsets(pings), DEFAULT_FACTOR, ("g",)).select("id", "data")


def rule_documents(spark: SparkSession, tables: str) -> DataFrame:
    """One JSON document per clock hour with that hour's association rules."""
    pings = read_table(spark, tables, "pings")
    rules = mn.association_rules(reliable_checkpoint(hourly_itemsets(pings)), mn.DEFAULT_CONFIDENCE, group_col="g")
    return rule_docs(hour_bounds(pings), rules, DEFAULT_FACTOR, ("g",)).select("id", "data")


# -- over a time range -----------------------------------------------------

def patterns_range(
    spark: SparkSession,
    tables: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
    support: float = mn.DEFAULT_SUPPORT,
    out: str | None = None,
) -> DataFrame:
    """Frequent co-visited cell sets over ``[start, end)``.  Their document and that of
    their rules are stored in ``out``, keyed by the first and last ping."""
    pings = filter_time(read_table(spark, tables, "pings"), start, end)
    itemsets = reliable_checkpoint(cell_itemsets(pings, support))
    rules = mn.association_rules(itemsets, mn.DEFAULT_CONFIDENCE)
    # The range is one group of its own.
    whole = F.lit(0).alias("g")
    bounds = time_bounds(usable_pings(pings).select("ts")).where("t0 is not null").select(whole, "t0", "t1")
    docs = pattern_documents(bounds, itemsets.select(whole, "*"), rules.select(whole, "*"), keys=("g",))
    write_version(docs.drop("g"), out or scratch_folder(spark, "range-patterns"))
    return itemsets_table(itemsets)


# -- routes, tags, predictions ---------------------------------------------

def frequent_routes(
    spark: SparkSession, tables: str, support: float = ROUTE_SUPPORT, max_len: int = ROUTE_MAX_LEN
) -> DataFrame:
    """Frequent ordered cell sequences in users' first-visit orders."""
    # Read by the count and by every pass of the search.
    seqs = scratch_table(cell_sequences(read_table(spark, tables, "pings")), "cell-sequences")
    found = mn.frequent_sequences(seqs, support, max_len)
    return found.select(
        F.transform("sequence", lambda e: coords_of(F.array(e))[0]).alias("sequence"), F.col("freq").alias("frequency")
    )


def tag_baskets(tag_lines: DataFrame) -> DataFrame:
    """Each tag line split on single spaces (trailing empty tokens dropped),
    repeats removed keeping first occurrence: ``(line_id, items)``."""
    return tag_lines.select("line_id", F.array_distinct(split_keep_leading("line", " ")).alias("items"))


def text_baskets(spark: SparkSession, tables: str) -> DataFrame:
    """Tag lines turned into baskets of distinct tags."""
    return tag_baskets(read_table(spark, tables, "tag_lines"))


def tag_itemsets(tag_lines: DataFrame, support: float = TAG_SUPPORT) -> DataFrame:
    return mn.frequent_itemsets(tag_baskets(tag_lines), support)


def tag_patterns(
    spark: SparkSession, tables: str, support: float = TAG_SUPPORT, out: str | None = None
) -> DataFrame:
    """Frequent tag sets over the tag-line baskets, items in code-point order.  Their rules at confidence 0.8
    are stored in ``out``."""
    found = reliable_checkpoint(tag_itemsets(read_table(spark, tables, "tag_lines"), support))
    rules = mn.association_rules(found, mn.DEFAULT_CONFIDENCE).select("antecedent", "consequent", "confidence")
    write_version(rules, out or scratch_folder(spark, "tag-rules"))
    return found.select("items", F.col("freq").alias("frequency"))


def predicted_cells(
    spark: SparkSession, tables: str, support: float = mn.DEFAULT_SUPPORT, confidence: float = mn.DEFAULT_CONFIDENCE
) -> DataFrame:
    """For each user: cells that rules predict (antecedent within the user's
    basket) but that the user has not visited, sorted; empty when none.

    Rules are matched to baskets by an equi-join on the antecedent's first
    cell, then checked for containment, so no basket meets every rule.
    """
    pings = read_table(spark, tables, "pings")
    user_baskets = baskets(pings)
    itemsets = mn.frequent_itemsets(user_baskets.select("items"), support)
    rules = mn.association_rules(itemsets, confidence).select(
        "antecedent", F.col("consequent")[0].alias("c"), F.col("antecedent")[0].alias("first")
    )
    exploded = user_baskets.select("user_id", "items", F.explode("items").alias("first"))
    matched = exploded.join(rules, "first").where(F.size(F.array_except("antecedent", "items")) == 0)
    hits = matched.groupBy("user_id").agg(F.collect_set("c").alias("_c"))
    out = user_baskets.join(hits, "user_id", "left").select(
        "user_id",
        coords_of(F.array_except(F.coalesce("_c", F.array().cast("array<long>")), "items")).alias("predicted"),
    )
    return out
