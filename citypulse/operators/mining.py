"""Co-visit pattern mining: frequent itemsets, association rules and
frequent routes, over one set of baskets or many groups of baskets at once.

Frequent itemsets use Spark ML's parallel FP-growth.  An itemset is frequent
when it lies in at least ``ceil(support * baskets)`` baskets, computed in
double arithmetic (``0.05 * 140`` gives 8).

FP-growth has no grouping, so grouped mining (per clock hour, per request)
puts the group inside each item, ``struct(g, item)``; itemsets then never
cross groups.  One fit mines many groups at the smallest threshold among
them, after which each group keeps only the sets that reach its own
threshold.  Since one tiny group would lower the threshold for all, groups
are first sorted into classes whose thresholds lie within a factor of two,
and each class is fitted separately.  The class list is a handful of rows
(one per power of two), the only data the driver sees.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypulse.operators.closed_sets import closed_below
from citypulse.session import checkpoint_dir, reliable_checkpoint, scratch_table

#: Support of hourly and on-request mining.
DEFAULT_SUPPORT = 0.05
#: Confidence of all rule mining.
DEFAULT_CONFIDENCE = 0.8
#: Threshold classes fitted at the same time by grouped mining.
MAX_CONCURRENT_FITS = 4
#: Most baskets of a candidate whose closed sets are found in tasks of their own.
SUBTREE_BASKETS = 5_000
#: Tasks that share the closed sets below one candidate.
SUBTREE_PARTS = 24


def min_count(support: float, baskets: int) -> int:
    """Least basket count of a frequent set: ``ceil(support * baskets)``."""
    return int(math.ceil(float(support) * float(baskets)))


def _empty_itemsets(spark: SparkSession, item_type: T.DataType, grouped: bool) -> DataFrame:
    fields = [T.StructField("g", T.LongType())] if grouped else []
    fields += [T.StructField("items", T.ArrayType(item_type)), T.StructField("freq", T.LongType())]
    return spark.createDataFrame([], T.StructType(fields))


def frequent_itemsets(
    baskets: DataFrame,
    support: float,
    items_col: str = "items",
    num_partitions: int | None = None,
) -> DataFrame:
    """All frequent itemsets of one set of baskets: ``(items, freq)`` with
    ``items`` sorted.  Items within a basket must be distinct.

    A basket with ``k`` frequent items alone makes ``2^k - 1`` sets where one
    basket is enough for support; :func:`closed_itemsets` says the same in
    few rows, and :func:`long_itemsets` lists only the largest sets."""
    spark = baskets.sparkSession
    item_type = baskets.schema[items_col].dataType.elementType
    # The baskets are read by a count and by the fit: they are materialised
    # once instead of being rebuilt from the pings each time.
    b = reliable_checkpoint(baskets.select(F.col(items_col).alias("items")))
    n = b.count()
    if n == 0:
        return _empty_itemsets(spark, item_type, grouped=False)
    need = min_count(support, n)
    fp = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / n, minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(b)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("freq"))


def closed_itemsets(
    baskets: DataFrame,
    support: float,
    key_col: str = "user_id",
    items_col: str = "items",
    need: int | None = None,
    confidence: float | None = None,
    subtree_baskets: int = SUBTREE_BASKETS,
) -> DataFrame:
    """All closed frequent itemsets of one set of baskets: ``(items, freq)``, and with
    ``confidence`` also ``rules``, the items outside the set that at least this share of its baskets
    hold, if they are frequent with it: ``struct(item, confidence)``, sorted.  All
    other rules follow from these, as a set has the baskets of the closed set around it.

    A frequent set is closed when no superset lies in the same baskets.  The
    closed sets are a lossless summary of all frequent sets: a set is
    frequent exactly when it lies inside some closed set, and its frequency
    is the greatest frequency among the closed sets holding it.  Where many
    users share long runs of cells, listing every frequent set is impossible
    (a basket with 100 frequent items has 2^100 subsets) while the closed sets
    stay few.

    The enumeration is LCM's prefix-preserving closure extension, run one
    tree level at a time.  A candidate is a closed parent ``P`` plus an item
    ``e`` above the item that created ``P``; its baskets are kept in long form
    ``(path, key)``.  Per level, one join of those rows with the baskets'
    items and one count per ``(path, item)`` give both the closure of the
    candidate (items in all of its baskets) and the item counts for the
    next level's candidates.  A closure that adds an item below ``e`` that
    ``P`` lacks is generated elsewhere in the tree and is dropped here, so
    each closed set comes out exactly once.

    Long baskets have millions of closed sets, and rows for all baskets of each would fill the disks.
    So a candidate with at most ``subtree_baskets`` baskets leaves the levels: its baskets
    are brought together once, and tasks find all sets below it in memory.

    Baskets are keyed by
    ``key_col`` (not a generated id) so that recomputation after a lost
    executor gives the same rows, and every level is checkpointed.
    """
    spark = baskets.sparkSession
    item_type = baskets.schema[items_col].dataType.elementType
    checkpoint_dir(spark)
    n = baskets.count()
    rule = T.StructType([T.StructField("item", item_type), T.StructField("confidence", T.DoubleType())])
    if n == 0:
        nothing = _empty_itemsets(spark, item_type, grouped=False)
        return nothing if confidence is None else nothing.withColumn("rules", F.lit(None).cast(T.ArrayType(rule)))
    need = min_count(support, n) if need is None else need
    entries = baskets.select(F.col(key_col).alias("key"), F.explode(F.array_distinct(items_col)).alias("item"))
    frequent = entries.groupBy("item").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") >= need)
    items = reliable_checkpoint(entries.join(frequent.select("item"), "item", "left_semi"))
    no_path = F.array().cast(T.ArrayType(item_type))
    # The root: the empty set, held by every basket, with no parent items.
    cands = spark.range(1).select(
        no_path.alias("path"), no_path.alias("parent"), F.lit(None).cast(item_type).alias("e")
    )
    tids = baskets.select(no_path.alias("path"), F.col(key_col).alias("key"))
    whole = items.groupBy("key").agg(F.collect_list("item").alias("basket"))
    found = []
    while True:
        rows = tids.join(items, "key")
        support_of = tids.groupBy("path").agg(F.count(F.lit(1)).alias("sup"))
        counts = reliable_checkpoint(
            rows.groupBy("path", "item").agg(F.count(F.lit(1)).alias("c")).join(support_of, "path")
        )
        closure = counts.where(F.col("c") == F.col("sup")).groupBy("path").agg(
            F.array_sort(F.collect_list("item")).alias("items")
        )
        closed = (
            support_of.join(cands, "path")
            .join(closure, "path", "left")
            .withColumn("items", F.coalesce("items", no_path))
            .where(
                F.forall(
                    "items",
                    lambda j: F.col("e").isNull() | (j >= F.col("e")) | F.array_contains(F.col("parent"), j),
                )
            )
        )
        told = closed.where(F.size("items") > 0)
        if confidence is not None:
            share = F.col("c").cast("double") / F.col("sup").cast("double")
            strong = counts.where((F.col("c") >= need) & (F.col("c") < F.col("sup")) & (share >= confidence))
            rules = F.sort_array(F.collect_list(F.struct("item", share.alias("confidence")))).alias("rules")
            told = told.join(strong.groupBy("path").agg(rules), "path", "left")
        found.append(told.select("items", F.col("sup").alias("freq"), *(["rules"] if confidence is not None else [])))
        nxt = (
            counts.where(F.col("c") >= need)
            .join(closed.select("path", "items", "e"), "path")
            .where((F.col("e").isNull() | (F.col("item") > F.col("e"))) & ~F.array_contains("items", F.col("item")))
        )
        cands = reliable_checkpoint(
            nxt.select(
                F.concat("path", F.array("item")).alias("path"), F.col("items").alias("parent"), F.col("item").alias("e")
            )
        )
        if cands.isEmpty():
            break
        # A candidate's baskets: its parent's baskets that hold its new item.
        parent_and_item = cands.select(
            F.slice("path", 1, F.size("path") - 1).alias("path"), F.element_at("path", -1).alias("item")
        )
        tids = reliable_checkpoint(
            rows.join(parent_and_item, ["path", "item"], "left_semi").select(
                F.concat("path", F.array("item")).alias("path"), "key"
            )
        )
        few = reliable_checkpoint(tids.groupBy("path").count().where(F.col("count") <= subtree_baskets).select("path"))
        if few.isEmpty():
            continue
        together = tids.join(few, "path", "left_semi").join(whole, "key").groupBy("path").agg(F.collect_list("basket").alias("baskets"))
        found.append(_subtrees(together.join(cands, "path").select("baskets", "parent", "e"), need, confidence))
        cands, tids = (reliable_checkpoint(df.join(few, "path", "left_anti")) for df in (cands, tids))
        if cands.isEmpty():
            break
    out = found[0]
    for level in found[1:]:
        out = out.unionByName(level)
    out = out.withColumn("freq", F.col("freq").cast("long"))
    if confidence is None:
        return out
    return out.withColumn("rules", F.coalesce("rules", F.array().cast(T.ArrayType(rule))))


def _subtrees(candidates: DataFrame, need: int, confidence: float | None) -> DataFrame:
    """The closed sets at and below each candidate ``(baskets, parent, e)``, as :func:`closed_itemsets` returns them."""
    stored = scratch_table(candidates, "closed-set-candidates")
    kind = stored.schema["e"].dataType.simpleString()
    # Every part reads the stored baskets, so they are not copied for it.
    dealt = reduce(DataFrame.union, [stored.withColumn("part", F.lit(part)) for part in range(SUBTREE_PARTS)])
    # No share exceeds 1, so without a confidence there are no rules.
    find = closed_below(need, 2.0 if confidence is None else confidence, SUBTREE_PARTS)
    sets = dealt.mapInArrow(find, f"items array<{kind}>, freq long, others array<{kind}>, shares array<double>")
    if confidence is None:
        return sets.select("items", "freq")
    rules = F.zip_with("others", "shares", lambda item, share: F.struct(item.alias("item"), share.alias("confidence")))
    return sets.select("items", "freq", rules.alias("rules"))


def long_itemsets(
    baskets: DataFrame, support: float, longer_than: int, key_col: str = "user_id", items_col: str = "items"
) -> DataFrame:
    """Frequent itemsets of more than ``longer_than`` items: ``(items, freq)``.

    Listing all frequent sets first would be hopeless where long ones exist,
    since each has all its subsets below it.  Only baskets with that many
    frequent items can hold a long set, so their closed sets are mined, and
    smaller sets are derived from them one item at a time down to the limit.
    A set is as frequent as the most frequent closed set around it."""
    rows = reliable_checkpoint(baskets.select(key_col, F.array_distinct(items_col).alias("items")))
    need = max(1, min_count(support, rows.count()))
    entries = rows.select(key_col, F.explode("items").alias("item"))
    frequent = entries.groupBy("item").count().where(F.col("count") >= need).select("item")
    able = entries.join(frequent, "item", "left_semi").groupBy(key_col).agg(F.collect_list("item").alias("items"))
    able = reliable_checkpoint(able.where(F.size("items") > longer_than))
    closed = closed_itemsets(able, support, key_col, need=need).where(F.size("items") > longer_than)
    closed = reliable_checkpoint(closed)
    size = closed.agg(F.max(F.size("items"))).first()[0]
    if size is None:
        return closed
    level = closed.where(F.size("items") == size)
    found = level
    while size > longer_than + 1:
        size -= 1
        smaller = level.select(F.explode("items").alias("item"), "items", "freq").select(
            F.array_remove("items", F.col("item")).alias("items"), "freq"
        )
        same_size = closed.where(F.size("items") == size)
        level = reliable_checkpoint(smaller.unionByName(same_size).groupBy("items").agg(F.max("freq").alias("freq")))
        found = found.unionByName(level)
    return found


def grouped_frequent_itemsets(
    baskets: DataFrame,
    group_col: str,
    support: float | str = DEFAULT_SUPPORT,
    items_col: str = "items",
    num_partitions: int | None = None,
) -> DataFrame:
    """Frequent itemsets of each group of baskets: ``(g, items, freq)``.

    ``support`` is a number, or the name of a column holding each group's
    support (constant within a group).  Each group's threshold counts that
    group's baskets only, so the result equals one separate fit per group.
    """
    spark = baskets.sparkSession
    item_type = baskets.schema[items_col].dataType.elementType
    sup = F.col(support) if isinstance(support, str) else F.lit(float(support))
    # Read once per threshold class and for the class list: materialised once.
    b = reliable_checkpoint(baskets.select(F.col(group_col).cast("long").alias("g"), F.col(items_col).alias("items"), sup.alias("s")))
    sizes = b.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.first("s").alias("s"))
    thresholds = sizes.withColumn("need", F.ceil(F.col("s").cast("double") * F.col("n").cast("double")).cast("long"))
    thresholds = thresholds.withColumn("cls", F.floor(F.log2(F.col("need").cast("double"))).cast("int"))
    classes = thresholds.groupBy("cls").agg(F.min("need").alias("need"), F.sum("n").alias("n")).collect()
    if not classes:
        return _empty_itemsets(spark, item_type, grouped=True)

    def fit_class(row) -> DataFrame:
        members = thresholds.where(F.col("cls") == row["cls"]).select("g", "need")
        part = b.join(members, "g", "left_semi")
        fit_input = part.select(F.transform("items", lambda i: F.struct(F.col("g").alias("g"), i.alias("i"))).alias("items"))
        fp = FPGrowth(itemsCol="items", minSupport=(row["need"] - 0.5) / row["n"], minConfidence=1.0)
        if num_partitions:
            fp = fp.setNumPartitions(num_partitions)
        found = fp.fit(fit_input).freqItemsets.select(
            F.col("items")[0]["g"].alias("g"),
            F.array_sort(F.transform("items", lambda e: e["i"])).alias("items"),
            F.col("freq").cast("long").alias("freq"),
        )
        return found.join(members, "g").where(F.col("freq") >= F.col("need")).drop("need")

    # The classes are independent fits; submitting them from a few threads
    # lets Spark run their jobs side by side instead of leaving executors
    # idle while one small fit finishes.
    ordered = sorted(classes, key=lambda r: r["cls"])
    with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_FITS, len(ordered))) as pool:
        results = list(pool.map(fit_class, ordered))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def association_rules(
    itemsets: DataFrame,
    min_confidence: float | str = DEFAULT_CONFIDENCE,
    group_col: str | None = None,
) -> DataFrame:
    """Rules ``antecedent => [consequent]`` from frequent itemsets.

    For each itemset ``I`` of two or more items and each ``c`` in ``I``:
    antecedent ``I - c``, confidence ``freq(I) / freq(I - c)``, kept when at
    least ``min_confidence`` (a number or a column of ``itemsets``).  The
    antecedent's frequency comes from an equi-join of the itemsets with
    themselves on the sorted item array, so nothing is collected.
    """
    keys = [group_col] if group_col else []
    if isinstance(min_confidence, str):
        source = itemsets.withColumnRenamed(min_confidence, "_min_conf")
    else:
        source = itemsets.withColumn("_min_conf", F.lit(float(min_confidence)))
    big = source.where(F.size("items") >= 2).select(*keys, "_min_conf", "items", "freq", F.explode("items").alias("c"))
    big = big.withColumn("antecedent", F.array_sort(F.array_except("items", F.array("c"))))
    ante = itemsets.select(*keys, F.col("items").alias("antecedent"), F.col("freq").alias("ante_freq"))
    rules = big.join(ante, [*keys, "antecedent"]).withColumn(
        "confidence", F.col("freq").cast("double") / F.col("ante_freq").cast("double")
    )
    rules = rules.where(F.col("confidence") >= F.col("_min_conf"))
    return rules.select(*keys, "antecedent", F.array("c").alias("consequent"), "confidence", "freq")


def frequent_sequences(
    sequences: DataFrame,
    support: float,
    max_len: int,
    seq_col: str = "cells",
) -> DataFrame:
    """Frequent ordered subsequences (gaps allowed) of single items, with
    Spark ML's PrefixSpan: ``(sequence, freq)``."""
    spark = sequences.sparkSession
    item_type = sequences.schema[seq_col].dataType.elementType
    s = sequences.select(F.transform(seq_col, lambda e: F.array(e)).alias("sequence"))
    n = s.count()
    if n == 0:
        return spark.createDataFrame(
            [], T.StructType([T.StructField("sequence", T.ArrayType(item_type)), T.StructField("freq", T.LongType())])
        )
    need = min_count(support, n)
    ps = PrefixSpan(minSupport=(need - 0.5) / n, maxPatternLength=max_len, sequenceCol="sequence")
    found = ps.findFrequentSequentialPatterns(s)
    return found.select(F.transform("sequence", lambda e: e[0]).alias("sequence"), F.col("freq").cast("long").alias("freq"))
