"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of the corpus's words in proportion to its weight,
up to ``max_repeats`` times what it has; what a full source cannot take goes to
the others by weight.  A source that is to take ``r`` times its words takes
``floor(r)`` whole copies of each document for certain.  The rest is a Pareto
sample: a document's random odds ``u / (1 - u)`` are divided by its inclusion
odds, and documents are taken from the lowest rank on while they fit into the
source's words.  Inclusion odds fall with the root of a document's length, so that a few
long ones do not make up a source's share; what they have in common
within a source does not change its order.

Ranks are passed in a few sweeps.  A sweep ends at the first document that is too long for what is left, which
is found from word totals per source and rank range, then exactly within the one range
where it falls; the next sweep skips it and all others that are too long.  So no source is
ever ranked in one task, a sweep leaves one row per source, and texts are not shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.llm.common import stored, word_count

#: Rank ranges per source.
RANGES = 4096
#: Words of a document whose inclusion odds are one to one.
USUAL_WORDS = 500
#: Equal steps of the uniform draw: as many as a double holds exactly.
STEPS = 1 << 52


def _place(size: str, seed: int) -> Column:
    """Rank of a document, from 0 to 1, fixed by its id and text."""
    drawn = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(STEPS)) + 0.5) / F.lit(float(STEPS))
    inclusion = F.sqrt(F.lit(float(USUAL_WORDS)) / F.greatest(F.col(size), F.lit(1)))
    ratio = drawn / (1 - drawn) / inclusion
    return ratio / (1 + ratio)


def source_targets(sizes: DataFrame, max_repeats: int = 3, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``(source, source_size)`` with each source's ``target`` of words.

    Sources in code-point order, null last, weigh ``weights`` in turn.  With
    ``t_i = min(max_repeats * size_i, level * weight_i)``, sources fill up in
    the order of ``size_i / weight_i``; the level is what the open ones share
    once all before them are full."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    pick = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    ranked = sizes.withColumn("_weight", pick).withColumn("_most", F.lit(float(max_repeats)) * F.col("source_size"))
    by_fill = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").isNull(), "source")
    whole = Window.partitionBy()
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum(
        "_weight"
    ).over(onward)
    fits = F.col("_most") > F.col("_level") * F.col("_weight")
    found = ranked.withColumn("_level", level)
    # The first source that does not fill up fixes the level for all.
    shared = F.min(F.when(fits, F.struct(F.col("_most") / F.col("_weight"), F.col("_level").alias("level")))).over(whole)
    target = F.least("_most", F.coalesce(shared["level"] * F.col("_weight"), F.col("_most")))
    return found.withColumn("target", target).select("source", "source_size", "target")


def _sweep(rows: DataFrame, state: DataFrame) -> DataFrame:
    """``state(name, low, left)`` with ``stop``, the place of the first document after ``low`` that does not fit into the words
    left once those before it are taken (null if all fit), and ``used``, the words of those.  Longer documents
    than ``left`` are passed over."""
    open_rows = (
        rows.join(F.broadcast(state), F.col("source").eqNullSafe(F.col("name")))
        .where((F.col("place") > F.col("low")) & (F.col("size") <= F.col("left")))
        .select("name", "low", "left", "size", "place", F.floor(F.col("place") * RANGES).alias("range"))
    )
    keys = ["name", "low", "left"]
    upto = Window.partitionBy("name").orderBy("range")
    ranges = open_rows.groupBy(*keys, "range").agg(F.sum("size").alias("words"))
    ranges = ranges.withColumn("before", F.sum("words").over(upto) - F.col("words"))
    full = ranges.where((F.col("before") <= F.col("left")) & (F.col("before") + F.col("words") > F.col("left")))
    full = full.select(F.col("name").alias("_name"), F.col("range").alias("_range"), "before")
    # One row per source, like the state.
    inside = open_rows.join(F.broadcast(full), F.col("name").eqNullSafe(F.col("_name")) & (F.col("range") == F.col("_range")))
    inside = inside.groupBy(*keys, "before", "place").agg(F.sum("size").alias("words"))
    running = F.col("before") + F.sum("words").over(Window.partitionBy("name").orderBy("place"))
    stops = (
        inside.withColumn("_upto", running)
        .where(F.col("_upto") > F.col("left"))
        .groupBy("name")
        .agg(F.min(F.struct("place", (F.col("_upto") - F.col("words")).alias("used"))).alias("first"))
        .select(F.col("name").alias("_name"), F.col("first.place").alias("stop"), F.col("first.used").alias("used"))
    )
    return state.join(stops, F.col("name").eqNullSafe(F.col("_name")), "left").select(*keys, "stop", "used")


def mix_sources(
    docs: DataFrame, max_repeats: int = 3, weights: tuple[int, ...] = (1, 2, 3), seed: int = 11
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes a document, 0 to ``max_repeats``
    times.  Null texts have no words.  A null source is a source of its own.
    The draw depends on id, text and seed alone: reruns agree, and rows equal
    in all of these are taken equally often.  No source exceeds its target, and what it lacks is
    less than the shortest document (with its equal rows) that could still be taken.
    Existing columns of these names are replaced."""
    sized = docs.select("doc_id", "source", "text", word_count("text").alias("size"))
    rows = stored(sized.select("source", "size", _place("size", seed).alias("place")), "mixing")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, max_repeats, weights), "mixing-targets")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # A share a rounding error below a whole number is that number.
    whole = F.floor(share + 1e-9)
    targets = targets.withColumns({"whole": whole, "left": F.col("target") - whole * F.col("source_size")})
    state = targets.select(F.col("source").alias("name"), F.lit(0.0).alias("low"), "left").where("left >= 1")
    sweeps = []
    while not state.isEmpty():
        sweeps.append(stored(_sweep(rows, state), "mixing-sweep"))
        state = sweeps[-1].where("stop is not null and left - used >= 1")
        state = state.select("name", F.col("stop").alias("low"), (F.col("left") - F.col("used")).alias("left"))
    decisions = targets.select(F.col("source").alias("_name"), "source_size", "target", "whole")
    if sweeps:
        every = reduce(DataFrame.unionByName, sweeps)
        taken = every.groupBy(F.col("name").alias("_of")).agg(F.collect_list(F.struct("low", "left", "stop")).alias("sweeps"))
        decisions = decisions.join(taken, F.col("_name").eqNullSafe(F.col("_of")), "left").drop("_of")
    else:
        decisions = decisions.withColumn("sweeps", F.lit(None).cast("array<struct<low:double,left:double,stop:double>>"))
    # One row per source.
    decisions = stored(decisions.withColumnsRenamed({c: f"_{c}" for c in ("source_size", "target", "whole", "sweeps")}), "mixing-decisions")
    made = ["size", "source_size", "target", "copies"]
    rest = [c for c in docs.columns if c not in made]
    measured = docs.select(*rest, word_count("text").alias("size")).withColumn("_place", _place("size", seed))
    sampled = F.exists(
        "_sweeps",
        lambda s: (F.col("_place") > s["low"])
        & (F.col("size") <= s["left"])
        & (s["stop"].isNull() | (F.col("_place") < s["stop"])),
    )
    copies = F.col("_whole") + F.coalesce(sampled, F.lit(False)).cast("int")
    mixed = measured.join(decisions, F.col("source").eqNullSafe(F.col("_name")))
    return mixed.select(
        *rest, "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), copies.cast("int").alias("copies")
    )


def take_mix(docs: DataFrame, max_repeats: int = 3, weights: tuple[int, ...] = (1, 2, 3), seed: int = 11) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken."""
    mixed = mix_sources(docs, max_repeats, weights, seed)
    repeated = mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*docs.columns)
