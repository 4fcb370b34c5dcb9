"""Streaming jobs run to completion over a table of pings: the hourly
heatmap and hourly mining of closed hours, and the upserting ping ingest."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators import heatmap as hm
from citypulse.operators.cleaning import dedupe_pings
from citypulse.plans.mining import hourly_itemsets, hourly_pattern_documents, itemsets_table
from citypulse.functions.text import ntz_from_seconds
from citypulse.session import checkpoint_dir, scratch_folder
from citypulse.streaming import alerts, hours
from citypulse.sources.documents import write_results
from citypulse.sources.files import exists
from citypulse.sources.tables import read_table


def hourly_heatmap_of(pings: DataFrame) -> DataFrame:
    return hm.heatmap(pings, by_hour=True)


def hourly_patterns_of(pings: DataFrame) -> DataFrame:
    found = hourly_itemsets(pings)
    return itemsets_table(found.withColumn("hour", ntz_from_seconds("g")), keys=("hour",))


def _run_closed_hours(spark: SparkSession, tables: str, compute, lateness_s: int, work_dir: str | None) -> DataFrame:
    """Run the closed-hour job over the feed; ``compute(work)`` gives the
    per-batch step, which may store side results under ``work``."""
    checkpoint_dir(spark)
    work = work_dir or scratch_folder(spark, "closed-hours")
    query = hours.closed_hours_job(hours.table_stream(spark, tables), work, compute(work), lateness_s)
    query.awaitTermination()
    return _stored_hours(spark, tables, work, compute(work))


def _stored_hours(spark: SparkSession, tables: str, work: str, compute) -> DataFrame:
    """What a closed-hour job has stored under ``work``."""
    if not exists(spark, f"{work}/output"):
        # No hour has closed yet: the step's own columns, without rows.
        return compute(read_table(spark, tables, "pings").limit(0)).limit(0)
    out = spark.read.parquet(f"{work}/output")
    return out.withColumn("hour", F.col("hour").cast("timestamp_ntz"))


def stream_heatmap(
    spark: SparkSession, tables: str, lateness_s: int = hours.DEFAULT_LATENESS_S, work_dir: str | None = None
) -> DataFrame:
    """Hourly heatmap of closed hours, computed as the feed arrives."""
    out = _run_closed_hours(spark, tables, lambda work: hourly_heatmap_of, lateness_s, work_dir)
    return out.select("hour", "step", "window_start", "lat", "lon", "n")


HEATMAP = ["hour", "step", "window_start", "lat", "lon", "n"]

#: When the first run of :func:`stream_heatmap_restart` stops.
STOP_AT = datetime(2029, 4, 5, 12, 0, 0)


def stream_heatmap_restart(
    spark: SparkSession,
    tables: str,
    stop_at: datetime = STOP_AT,
    lateness_s: int = hours.DEFAULT_LATENESS_S,
    work_dir: str | None = None,
) -> DataFrame:
    """:func:`stream_heatmap`, stopped once all pings up to ``stop_at`` have arrived and restarted from
    its checkpoint for the rest, with the ``run`` (1 or 2) that emitted each hour."""
    checkpoint_dir(spark)
    work = work_dir or scratch_folder(spark, "restarted-hours")
    pings = read_table(spark, tables, "pings")
    first_hours = []
    for after, until in ((None, stop_at), (stop_at, None)):
        feed = hours.land_arrivals(pings, f"{work}/feed", after, until)
        hours.closed_hours_job(feed, work, hourly_heatmap_of, lateness_s).awaitTermination()
        if until and exists(spark, f"{work}/emitted"):
            # One row per clock hour.
            first_hours = [r["hour"] for r in spark.read.parquet(f"{work}/emitted").collect()]
    run = F.when(F.col("hour").isin(first_hours), 1).otherwise(2).cast("int")
    return _stored_hours(spark, tables, work, hourly_heatmap_of).select(*HEATMAP, run.alias("run"))


def repair_late_hours(
    spark: SparkSession, tables: str, lateness_s: int = hours.DEFAULT_LATENESS_S, work_dir: str | None = None
) -> DataFrame:
    """The hourly heatmap of all closed hours, complete: the stream stores hours as they close and sets
    late pings apart; afterwards their hours are computed again.  ``rerun`` marks those."""
    work = work_dir or scratch_folder(spark, "repaired-hours")
    _run_closed_hours(spark, tables, lambda _: hourly_heatmap_of, lateness_s, work)
    if not exists(spark, f"{work}/late"):
        return _stored_hours(spark, tables, work, hourly_heatmap_of).select(*HEATMAP, F.lit(False).alias("rerun"))
    again = hours.repair_late_hours(spark, work, hourly_heatmap_of).withColumn("rerun", F.lit(True))
    stored = _stored_hours(spark, tables, work, hourly_heatmap_of)
    # One row per clock hour.
    marked = stored.join(F.broadcast(again), "hour", "left")
    return marked.select(*HEATMAP, F.coalesce("rerun", F.lit(False)).alias("rerun"))


def crowding_alerts(
    spark: SparkSession,
    tables: str,
    lateness_s: int = hours.DEFAULT_LATENESS_S,
    min_users: int = alerts.MIN_USERS,
    work_dir: str | None = None,
) -> DataFrame:
    """Cells where at least ``min_users`` people were seen within 15 minutes, reported while the feed arrives."""
    checkpoint_dir(spark)
    work = work_dir or scratch_folder(spark, "crowding-alerts")
    alerts.alert_job(hours.table_stream(spark, tables), work, lateness_s, min_users).awaitTermination()
    return alerts.read_alerts(spark, work)


def stream_patterns(
    spark: SparkSession, tables: str, lateness_s: int = hours.DEFAULT_LATENESS_S, work_dir: str | None = None
) -> DataFrame:
    """Hourly frequent cell sets of closed hours, computed as the feed arrives."""
    out = _run_closed_hours(spark, tables, patterns_and_documents, lateness_s, work_dir)
    return out.select("hour", "items", "frequency")


def patterns_and_documents(work: str):
    """Closed-hour step of :func:`stream_patterns`: stores each hour's
    itemset and rule documents under ``<work>/documents`` (replaced per hour,
    so a replayed batch rewrites the same rows) and returns its itemsets."""

    def compute(pings: DataFrame) -> DataFrame:
        write_results(hourly_pattern_documents(pings), f"{work}/documents", ["hour"])
        return hourly_patterns_of(pings)

    return compute


def stream_ping_ingest(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Ingest the feed as a stream into the stored ping table (one row per
    user and second, the latest delivery winning), then read it back."""
    checkpoint_dir(spark)
    base = target or scratch_folder(spark, "ping-ingest")
    query = hours.upsert_job(
        hours.table_stream(spark, tables),
        f"{base}/table",
        dedupe_pings,
        f"{base}/checkpoint",
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/table").select(
        "user_id", "ts", "lat", "lon", "accuracy_m", "ingest_ts"
    )
