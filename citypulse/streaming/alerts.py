"""Crowding alerts: cells where several people were seen within 15 minutes.

The windows overlap and are kept by the engine: a streaming aggregation holds the people of every
open window and cell, and hands a window on once the watermark has passed its end.

A window stays open for late pings by the clock of arrival, not by the times that devices report.
So every ping also gives a tick at its time of arrival, which moves the
watermark and is then dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citypulse.functions.grid import cell_degrees, cell_index, pack_cell, unpack_x, unpack_y
from citypulse.functions.text import ntz_from_seconds
from citypulse.operators.cleaning import usable_condition

WINDOW_S = 900
SLIDE_S = 300
MIN_USERS = 2
ALERTS = "window_start timestamp_ntz, lat double, lon double, users long"
#: Arrival of a tick: after any window.
NEVER_COUNTED = 1 << 60


def _micros(ts: str) -> Column:
    """Microseconds of a zone-less time, whatever the session's time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(ts))


def crowded_cells(pings: DataFrame, lateness_s: int, min_users: int) -> DataFrame:
    """``(window_start, lat, lon, users)`` of a stream of pings in order of arrival.

    A window starts at every full five minutes and is reported once, when a ping arrives ``lateness_s`` or
    more after its end.  Pings that arrive later, or are dated after their own
    arrival, do not count; nor do those without a time and a finite position."""
    seen, arrived = _micros("ts"), _micros("ingest_ts")
    ping = F.struct(seen.alias("at"), arrived.alias("arrived"), F.col("user_id"), F.col("cell"))
    tick = F.struct(
        arrived.alias("at"), F.lit(NEVER_COUNTED).alias("arrived"), F.lit("").alias("user_id"), F.lit(0).cast("long").alias("cell")
    )
    counts = usable_condition() & (F.col("ts") <= F.col("ingest_ts"))
    located = pings.withColumn("cell", F.when(counts, pack_cell(cell_index("lat"), cell_index("lon"))))
    events = located.select(F.inline(F.when(counts, F.array(ping, tick)).otherwise(F.array(tick))))
    timed = events.withColumn("at", F.timestamp_micros("at")).withWatermark("at", f"{lateness_s} seconds")
    windows = timed.withColumn("window", F.window("at", f"{WINDOW_S} seconds", f"{SLIDE_S} seconds"))
    closes = (F.unix_seconds("window.end") + lateness_s) * 1_000_000
    people = (
        windows.where(F.col("arrived") < closes)
        .groupBy("window", "cell")
        .agg(F.size(F.collect_set("user_id")).cast("long").alias("users"))
    )
    return people.where(F.col("users") >= min_users).select(
        ntz_from_seconds(F.unix_seconds("window.start")).alias("window_start"),
        cell_degrees(unpack_y("cell")).alias("lat"),
        cell_degrees(unpack_x("cell")).alias("lon"),
        "users",
    )


def alert_job(stream: DataFrame, work_dir: str, lateness_s: int, min_users: int = MIN_USERS) -> StreamingQuery:
    """Write the alerts of ``stream`` to ``<work_dir>/alerts``.  The sink lists finished files only, so a
    job restarted from its checkpoint loses and doubles none."""
    writer = crowded_cells(stream, lateness_s, min_users).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", f"{work_dir}/alerts").option("checkpointLocation", f"{work_dir}/checkpoint")
    return writer.trigger(availableNow=True).start()


def read_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(f"{work_dir}/alerts")
