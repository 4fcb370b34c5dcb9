"""Closed-hour streaming equals the batch job over the pings it counts,
also when the feed arrives in two parts with a restart in between."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from citypulse.operators.cleaning import hour_of
from citypulse.plans import streams
from citypulse.sources.tables import read_table
from citypulse.streaming import hours
from tests.oracle import canonical_rows

LATENESS_S = 600
SPLIT = datetime(2029, 4, 5, 12, 0, 0)
HEATMAP_COLS = ["hour", "step", "window_start", "lat", "lon", "n"]


def _counted_and_closed(pings):
    """Batch statement of the stream's rules: a ping counts if it arrived
    before its hour closed; an hour appears once any row arrived after that."""
    close = F.timestamp_add("SECOND", F.lit(3600 + LATENESS_S), hour_of("ts"))
    clock = pings.agg(F.max("ingest_ts")).first()[0]
    counted = pings.where(F.col("ts").isNotNull() & (F.col("ingest_ts") < close))
    closed = counted.where(close <= F.lit(clock))
    return counted.join(closed.select(hour_of("ts").alias("_h")).distinct(), hour_of("ts") == F.col("_h"), "left_semi")


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def feed(spark, data_root):
    """The small ping table cut by arrival time into two files of one feed."""
    pings = read_table(spark, os.path.join(data_root, "sf0.001"), "pings")
    folder = tempfile.mkdtemp(prefix="citypulse-feed-")
    early, late = f"{folder}/early", f"{folder}/late"
    pings.where(F.col("ingest_ts") < F.lit(SPLIT)).coalesce(1).write.parquet(early)
    pings.where(F.col("ingest_ts") >= F.lit(SPLIT)).coalesce(1).write.parquet(late)
    return pings, early, late


def test_stream_heatmap_equals_batch_over_counted_pings(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    got = streams.stream_heatmap(spark, tables, lateness_s=LATENESS_S).select(*HEATMAP_COLS)
    want = streams.hourly_heatmap_of(_counted_and_closed(read_table(spark, tables, "pings"))).select(*HEATMAP_COLS)
    assert got.count() > 0
    _same(got, want)


def test_stream_heatmap_restarts_from_checkpoint(spark, feed):
    pings, early, late = feed
    source = tempfile.mkdtemp(prefix="citypulse-source-")
    work = tempfile.mkdtemp(prefix="citypulse-work-")
    # First run sees only the early arrivals, then stops.
    for part in os.listdir(early):
        if part.endswith(".parquet"):
            os.link(os.path.join(early, part), os.path.join(source, "early-" + part))
    hours.closed_hours_job(hours.ping_stream(spark, source, "*.parquet"), work, streams.hourly_heatmap_of, LATENESS_S).awaitTermination()
    first = spark.read.parquet(f"{work}/output").select(F.col("hour").cast("timestamp_ntz").alias("hour")).distinct().count()
    # The rest of the feed lands; the restarted job resumes from its checkpoint.
    for part in os.listdir(late):
        if part.endswith(".parquet"):
            os.link(os.path.join(late, part), os.path.join(source, "late-" + part))
    hours.closed_hours_job(hours.ping_stream(spark, source, "*.parquet"), work, streams.hourly_heatmap_of, LATENESS_S).awaitTermination()
    out = spark.read.parquet(f"{work}/output").withColumn("hour", F.col("hour").cast("timestamp_ntz"))
    got = out.select(*HEATMAP_COLS)
    want = streams.hourly_heatmap_of(_counted_and_closed(pings)).select(*HEATMAP_COLS)
    assert 0 < first < got.select("hour").distinct().count()
    _same(got, want)
    emitted = spark.read.parquet(f"{work}/emitted")
    assert emitted.count() == emitted.distinct().count()


def test_stream_patterns_store_documents_of_each_emitted_hour(spark, data_root):
    from citypulse.plans.mining import hourly_pattern_documents

    tables = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="citypulse-patterns-")
    got = streams.stream_patterns(spark, tables, lateness_s=LATENESS_S, work_dir=work)
    counted = _counted_and_closed(read_table(spark, tables, "pings"))
    _same(got.select("hour", "items", "frequency"), streams.hourly_patterns_of(counted).select("hour", "items", "frequency"))
    docs = spark.read.parquet(f"{work}/documents").withColumn("hour", F.col("hour").cast("timestamp_ntz"))
    cols = ["hour", "id", "data"]
    # Element order inside a document's array is free: compare parsed, sorted.
    stored = canonical_rows(docs.select(*cols).collect(), cols, ("data",), ("data",))
    want = canonical_rows(hourly_pattern_documents(counted).select(*cols).collect(), cols, ("data",), ("data",))
    assert stored == want


def test_ping_ingest_restarts_without_losing_or_doubling_rows(spark, feed):
    from citypulse.operators.cleaning import dedupe_pings

    pings, early, late = feed
    source = tempfile.mkdtemp(prefix="citypulse-ingest-source-")
    base = tempfile.mkdtemp(prefix="citypulse-ingest-")
    table, checkpoint = f"{base}/table", f"{base}/checkpoint"
    for folder, tag in ((early, "early"), (late, "late")):
        for part in os.listdir(folder):
            if part.endswith(".parquet"):
                os.link(os.path.join(folder, part), os.path.join(source, f"{tag}-{part}"))
        # Each part is ingested by a fresh start from the same checkpoint.
        hours.upsert_job(hours.ping_stream(spark, source, "*.parquet"), table, dedupe_pings, checkpoint).awaitTermination()
    stored = spark.read.parquet(table)
    assert stored.groupBy("user_id", "ts").count().where(F.col("count") > 1).count() == 0
    cols = ["user_id", "ts", "lat", "lon", "accuracy_m", "ingest_ts"]
    _same(stored.select(*cols), dedupe_pings(pings).select(*cols))
    assert stored.where(F.col("ping_date") != F.to_date("ts")).count() == 0
