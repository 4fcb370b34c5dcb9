"""Ping counts per second and cell, and heatmaps summed from them.

The counts are stored once.  Heatmaps of any time ranges and windows are sums of
them, so they need neither the pings nor another removal of repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypulse.functions.grid import DEFAULT_FACTOR, cell_degrees, unpack_x, unpack_y
from citypulse.functions.text import ntz_seconds
from citypulse.operators.blocks import block_of, levels_in, range_blocks
from citypulse.operators.cleaning import clean_points, with_cell
from citypulse.operators.heatmap import DEFAULT_STEPS, window_counts
from citypulse.operators.joins import join_small
from citypulse.session import scratch_table

SECOND_COUNTS = T.StructType(
    [T.StructField("ts", T.TimestampNTZType()), T.StructField("cell", T.LongType()), T.StructField("n", T.LongType())]
)


def second_counts(pings: DataFrame, factor: int = DEFAULT_FACTOR) -> DataFrame:
    """Clean pings per time and grid cell."""
    return with_cell(clean_points(pings), factor).groupBy("ts", "cell").agg(F.count("*").alias("n"))


def heatmap_of_counts(counts: DataFrame, steps: Sequence[int] = DEFAULT_STEPS, factor: int = DEFAULT_FACTOR) -> DataFrame:
    """The heatmap of the pings that ``counts`` stands for: ``(step, window_start, lat, lon, n)``."""
    return window_counts(counts, counts.select("ts"), steps, factor=factor)


def heatmaps_of_ranges(counts: DataFrame, ranges: DataFrame, factor: int = DEFAULT_FACTOR) -> DataFrame:
    """``(request_id, lat, lon, n)``: pings per cell in each ``[start_ts, end_ts)`` of ``ranges(request_id, start_ts, end_ts)``, to the second.

    Counts are summed per block of time first.  Every range then adds up its blocks, about a hundred
    for the longest, so overlapping ranges share the sums."""
    asked = range_blocks(ntz_seconds("start_ts"), ntz_seconds("end_ts"))
    blocks = ranges.where("start_ts < end_ts").select("request_id", F.inline(asked))
    blocks = scratch_table(blocks, "range-blocks")
    level = F.explode(F.array(*[F.lit(at) for at in levels_in(blocks)]).cast("array<int>"))
    each = counts.select("cell", "n", ntz_seconds("ts").alias("second"), level.alias("level"))
    each = each.select("level", block_of(F.col("second"), F.col("level")).alias("block"), "cell", "n")
    # Few of the short blocks are asked for; the others need no sums.
    asked_for = join_small(each, blocks.select("level", "block").distinct(), ["level", "block"])
    sums = asked_for.groupBy("level", "block", "cell").agg(F.sum("n").alias("n"))
    found = join_small(sums, blocks, ["level", "block"]).groupBy("request_id", "cell").agg(F.sum("n").alias("n"))
    return found.select(
        "request_id",
        cell_degrees(unpack_y("cell"), factor).alias("lat"),
        cell_degrees(unpack_x("cell"), factor).alias("lon"),
        "n",
    )
