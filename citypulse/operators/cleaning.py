"""Cleaning the ping feed.

Usable pings have a time and a finite position.  Devices re-deliver pings and
send corrections, so one row counts per ``(user_id, ts)``: the one with the
latest ``ingest_ts``, then the greatest ``lat``, then ``lon``.  The choice is a
``max`` over a struct, so Spark combines it map-side before the shuffle on
``(user_id, ts)``; that key is fine-grained, so a user who sends a large share
of all pings does not skew it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.grid import DEFAULT_FACTOR, cell_degrees, cell_index, pack_cell
from citypulse.functions.text import is_finite

PING_COLUMNS = ["user_id", "ts", "lat", "lon", "accuracy_m", "ingest_ts"]


def usable_condition() -> Column:
    """Rows with a time and a finite latitude and longitude."""
    return F.col("ts").isNotNull() & is_finite("lat") & is_finite("lon")


def usable_pings(pings: DataFrame) -> DataFrame:
    return pings.where(usable_condition())


def dedupe_pings(pings: DataFrame) -> DataFrame:
    """The clean ping table: one usable row per ``(user_id, ts)``, the last
    delivery winning (latest ``ingest_ts``, then greatest ``lat``, ``lon``).

    All input columns are kept; running it twice changes nothing.
    """
    others = [c for c in pings.columns if c not in ("user_id", "ts", "ingest_ts", "lat", "lon")]
    order = ["ingest_ts", "lat", "lon", *others]
    best = (
        usable_pings(pings)
        .groupBy("user_id", "ts")
        .agg(F.max(F.struct(*order)).alias("_best"))
    )
    return best.select("user_id", "ts", *[F.col(f"_best.{c}").alias(c) for c in order]).select(*pings.columns)


def clean_points(pings: DataFrame, placed: Sequence[str] = ()) -> DataFrame:
    """Only what the grid jobs need: ``user_id, ts, lat, lon`` after dedupe.

    Projecting first lets the Parquet scan read four of six columns.  Columns named in ``placed``
    are kept too.  They must follow from ``ts``; rows already partitioned by them, or by ``ts``, are not shuffled again.
    """
    best = usable_pings(pings).groupBy("ts", "user_id", *placed).agg(F.max(F.struct("ingest_ts", "lat", "lon")).alias("_best"))
    return best.select(*placed, "user_id", "ts", "_best.lat", "_best.lon")


def with_cell(points: DataFrame, factor: int = DEFAULT_FACTOR) -> DataFrame:
    """Add ``y``, ``x`` (cell indexes) and ``cell`` (packed long)."""
    return (
        points.withColumn("y", cell_index("lat", factor))
        .withColumn("x", cell_index("lon", factor))
        .withColumn("cell", pack_cell("y", "x"))
    )


def snap_to_grid(pings: DataFrame, factor: int = DEFAULT_FACTOR) -> DataFrame:
    """Snap each ping with a finite position to its grid cell, keeping the
    original coordinates (``ts`` may be null; no dedupe)."""
    return (
        pings.where(is_finite("lat") & is_finite("lon"))
        .select(
            "user_id",
            "ts",
            "lat",
            "lon",
            cell_index("lat", factor).alias("y"),
            cell_index("lon", factor).alias("x"),
        )
        .withColumn("cell_lat", cell_degrees("y", factor))
        .withColumn("cell_lon", cell_degrees("x", factor))
    )


def hour_of(ts: Column | str) -> Column:
    """Start of the clock hour of a zone-less time, whatever the session's time zone."""
    c = (F.col(ts) if isinstance(ts, str) else ts).cast("timestamp_ntz")
    return c - F.make_dt_interval(mins=F.minute(c), secs=F.extract(F.lit("SECOND"), c))


def filter_time(pings: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= ts < end``; a null ``ts`` never passes."""
    return pings.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))


def ping_quality_report(pings: DataFrame) -> DataFrame:
    """Rows per quality outcome: ``null_time``, ``null_position``,
    ``non_finite``, ``repeat`` (another row of the same ``(user_id, ts)`` wins)
    or ``ok``.  The counts add up to the table's rows."""
    usable = usable_pings(pings)
    # Exactly one usable row per (user_id, ts) wins; every other one is a
    # repeat.  Counting per key keeps the shuffle to one small row per key.
    per_key = usable.groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("_rows"))
    repeats = per_key.select((F.col("_rows") - 1).alias("n")).agg(F.sum("n").alias("n"))
    ok = per_key.agg(F.count(F.lit(1)).alias("n"))
    reason = (
        F.when(F.col("ts").isNull(), "null_time")
        .when(F.col("lat").isNull() | F.col("lon").isNull(), "null_position")
        .when(~(is_finite("lat") & is_finite("lon")), "non_finite")
    )
    dropped = pings.select(reason.alias("reason")).where(F.col("reason").isNotNull()).groupBy("reason").count()
    return (
        dropped.select("reason", F.col("count").alias("n"))
        .unionByName(ok.select(F.lit("ok").alias("reason"), "n"))
        .unionByName(repeats.select(F.lit("repeat").alias("reason"), F.col("n").cast("long")))
        .where(F.col("n") > 0)
    )
