"""Streams over folders of files, restarts, late hours and crowding alerts,
against what the same rules give over the whole table."""

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from citypulse.operators.cleaning import dedupe_pings, hour_of, usable_pings
from citypulse.plans import heatmaps, streams
from citypulse.sources.tables import read_table
from citypulse.streaming import alerts, hours

LATENESS = timedelta(minutes=10)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory):
    """The small ping table as a folder of several files."""
    root = str(tmp_path_factory.mktemp("tables"))
    read_table(spark, sf0001, "pings").repartition(5).write.parquet(f"{root}/pings.parquet")
    return root


def test_streams_read_files_and_folders_alike(spark, sf0001, folders):
    heatmap = _rows(streams.stream_heatmap(spark, sf0001))
    assert heatmap and _rows(streams.stream_heatmap(spark, folders)) == heatmap
    assert _rows(streams.stream_ping_ingest(spark, folders)) == _rows(dedupe_pings(read_table(spark, sf0001, "pings")))


@pytest.mark.parametrize("stop", [datetime(2029, 4, 1), datetime(2029, 4, 4, 7, 13, 5), datetime(2029, 4, 6, 0, 0, 1)])
def test_a_stopped_stream_goes_on_where_it_was(spark, sf0001, stop, scratch):
    got = streams.stream_heatmap_restart(spark, sf0001, stop, work_dir=scratch)
    assert _rows(got.drop("run")) == _rows(streams.stream_heatmap(spark, sf0001))
    last = read_table(spark, sf0001, "pings").where(F.col("ingest_ts") <= stop).agg(F.max("ingest_ts")).first()[0]
    for row in got.select("hour", "run").distinct().collect():
        closed = last is not None and row["hour"] + timedelta(hours=1) + LATENESS <= last
        assert row["run"] == (1 if closed else 2)


def test_late_hours_are_complete_after_repair(spark, folders, scratch):
    got = streams.repair_late_hours(spark, folders, work_dir=scratch)
    pings = read_table(spark, folders, "pings")
    clock = pings.agg(F.max("ingest_ts")).first()[0]
    want = heatmaps.hourly_heatmap(spark, folders).where(F.col("hour") <= clock - timedelta(hours=1) - LATENESS)
    assert _rows(got.drop("rerun")) == _rows(want)
    late = usable_pings(pings).where(F.col("ingest_ts") >= hour_of("ts") + F.expr("INTERVAL '70' MINUTE"))
    hours_with_late = {r[0] for r in late.select(hour_of("ts")).collect()}
    assert {r["hour"] for r in got.where("rerun").collect()} <= hours_with_late
    assert not {r["hour"] for r in got.where("not rerun").collect()} & hours_with_late
    before = {f: os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(f"{scratch}/output") for f in files}
    hours.repair_late_hours(spark, scratch, streams.hourly_heatmap_of)
    assert before == {f: os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(f"{scratch}/output") for f in files}


def expected_alerts(pings, least):
    """Alerts by plain rules over all rows."""
    people, clock = defaultdict(set), max(r["ingest_ts"] for r in pings)
    for r in pings:
        if r["ts"] is None or r["lat"] is None or r["lon"] is None or not (math.isfinite(r["lat"]) and math.isfinite(r["lon"])):
            continue
        start = r["ts"].replace(minute=r["ts"].minute // 5 * 5, second=0, microsecond=0)
        cell = tuple(math.floor(v * 1000) + (v * 1000 - math.floor(v * 1000) >= 0.5) for v in (r["lat"], r["lon"]))
        for back in range(3):
            window = start - timedelta(minutes=5 * back)
            closes = window + timedelta(minutes=15) + LATENESS
            if r["ingest_ts"] < closes <= clock:
                people[(window, *(index / 1000 for index in cell))].add(r["user_id"])
    return sorted((*key, len(users)) for key, users in people.items() if len(users) >= least)


def test_alerts_equal_plain_rules_with_and_without_a_stop(spark, sf0001, folders, scratch):
    pings = read_table(spark, sf0001, "pings")
    want = expected_alerts(pings.collect(), 2)
    assert want and _rows(streams.crowding_alerts(spark, folders)) == want
    assert _rows(streams.crowding_alerts(spark, sf0001, min_users=1)) == expected_alerts(pings.collect(), 1)
    stop = datetime(2029, 4, 5, 12, 7, 0)
    for after, until in ((None, stop), (stop, None)):
        feed = hours.land_arrivals(pings, f"{scratch}/feed", after, until)
        alerts.alert_job(feed, scratch, 600).awaitTermination()
    assert _rows(alerts.read_alerts(spark, scratch)) == want
