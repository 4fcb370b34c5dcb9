"""Exact small cases of grid snapping and windowed counting."""

from datetime import datetime

from pyspark.sql import functions as F

from citypulse.functions.grid import cell_index, pack_cell, unpack_x, unpack_y
from citypulse.functions.text import time_key
from citypulse.operators import heatmap as hm
from citypulse.sources.tables import read_table
from tests.helpers import BASE, pings_df


def test_ties_round_up_on_the_double_product(spark):
    df = spark.createDataFrame([(-0.0025,), (-0.0005,), (0.0005,), (0.5005,)], "v double")
    got = [r[0] for r in df.select(cell_index("v", 1000)).collect()]
    assert got == [-2, 0, 1, 500]


def test_packed_cells_round_trip_and_keep_order(spark):
    pairs = [(-3, -7), (-3, 5), (0, 0), (44812, -4), (44812, 3), (900000, 1800000)]
    df = spark.createDataFrame(pairs, "y long, x long").withColumn("c", pack_cell("y", "x"))
    rows = df.select("y", "x", unpack_y("c").alias("uy"), unpack_x("c").alias("ux"), "c").collect()
    assert all(r.y == r.uy and r.x == r.ux for r in rows)
    assert [(r.y, r.x) for r in sorted(rows, key=lambda r: r.c)] == sorted(pairs)


def test_windows_start_at_first_ping_and_empty_frames_are_kept(spark):
    pings = pings_df(spark, [("u1", 2, 1.0, 1.0), ("u2", 6, 1.0, 1.0), ("u3", 14, 1.0, 1.0)])
    counts = hm.heatmap(pings, steps=(5,)).orderBy("window_start").collect()
    assert [(r.window_start.second, r.n) for r in counts] == [(2, 2), (12, 1)]
    dense = hm.dense_windows(pings, steps=(5,)).orderBy("window_start").collect()
    assert [(r.window_start.second, r.cells, r.n) for r in dense] == [(2, 1, 2), (7, 0, 0), (12, 1, 1)]
    frames = {r.id: r.data for r in hm.heatmap_frames(pings, steps=(5,)).collect()}
    assert frames["5s2029-04-03T08:00:07"] == '{"data":[]}'
    assert len(frames) == 3


def test_window_counts_follow_the_earliest_ping(spark):
    pings = pings_df(spark, [("a", 2, 1.0, 1.0), ("b", 3, 1.0, 1.0), ("c", 6, 1.0, 1.0), ("d", 14, 1.0, 1.0)])
    dense = hm.dense_windows(pings, steps=(5,)).orderBy("window_start").collect()
    # d = 12 s: windows start at 2, 7 and 12; 2, 3 and 6 share the first.
    assert [(r.window_start.second, r.cells, r.n) for r in dense] == [(2, 1, 3), (7, 0, 0), (12, 1, 1)]
    frames = {r.id: r.data for r in hm.heatmap_frames(pings, steps=(5,)).collect()}
    assert frames["5s2029-04-03T08:00:12"] == '{"data":[{"a":1.0,"c":1,"o":1.0}]}'


def test_middle_window_can_be_empty(spark):
    pings = pings_df(spark, [("a", 2, 1.0, 1.0), ("b", 6, 1.0, 1.0), ("c", 14, 1.0, 1.0), ("d", 18, 1.0, 1.0)])
    frames = {r.id: r.data for r in hm.heatmap_frames(pings, steps=(5,)).collect()}
    assert frames["5s2029-04-03T08:00:12"] == '{"data":[{"a":1.0,"c":1,"o":1.0}]}'
    assert frames["5s2029-04-03T08:00:07"] == '{"data":[]}'
    unpacked = hm.unpack_frames(hm.heatmap_frames(pings, steps=(5,))).where("id = '5s2029-04-03T08:00:07'").collect()
    assert len(unpacked) == 1 and unpacked[0].n is None


def test_last_instant_falls_in_no_window(spark):
    pings = pings_df(spark, [("a", 0, 1.0, 1.0), ("b", 10, 1.0, 1.0)])
    rows = hm.heatmap(pings, steps=(5,)).collect()
    assert sum(r.n for r in rows) == 1
    assert hm.dense_windows(pings, steps=(5,)).count() == 2


def test_one_instant_or_none_gives_no_rows(spark):
    one = pings_df(spark, [("a", 0, 1.0, 1.0), ("b", 0, 1.0, 2.0)])
    assert hm.heatmap(one).count() == 0
    assert hm.dense_windows(one).count() == 0
    empty = pings_df(spark, [])
    assert hm.heatmap(empty).count() == 0
    assert hm.heatmap_frames(empty).count() == 0


def test_counts_add_up_per_step(spark):
    rows = [(f"u{i % 7}", i * 3, 44.8 + (i % 5) * 0.001, 0.01 * (i % 3)) for i in range(200)]
    pings = pings_df(spark, rows)
    got = hm.heatmap(pings).groupBy("step").agg(F.sum("n").alias("n")).collect()
    t1 = max(r[1] for r in rows)
    for r in got:
        at_tail = sum(1 for x in rows if x[1] >= (t1 // r.step) * r.step and t1 % r.step == 0 and x[1] == t1)
        assert r.n == len(rows) - at_tail


def test_hourly_windows_anchor_per_hour(spark):
    pings = pings_df(spark, [("a", 10, 1.0, 1.0), ("b", 20, 1.0, 1.0), ("c", 3610, 1.0, 1.0), ("d", 3625, 1.0, 1.0)])
    rows = hm.heatmap(pings, steps=(5,), by_hour=True).collect()
    starts = sorted((r.hour.hour, r.window_start.minute, r.window_start.second) for r in rows)
    assert starts == [(8, 0, 10), (9, 0, 10)]


def test_key_format_drops_zero_seconds(spark):
    df = spark.createDataFrame([(datetime(2008, 10, 23, 2, 54, 0),), (datetime(2008, 10, 23, 2, 54, 5),)], "t timestamp_ntz")
    assert [r[0] for r in df.select(time_key("t")).collect()] == ["2008-10-23T02:54", "2008-10-23T02:54:05"]


def test_horizon_ignores_later_pings(spark):
    pings = pings_df(spark, [("a", 0, 1.0, 1.0), ("b", 7, 1.0, 1.0), ("c", 30, 1.0, 1.0)])
    rows = hm.heatmap(pings, steps=(5,), horizon=10).collect()
    assert sorted((r.window_start - BASE).seconds for r in rows) == [0, 5]


def test_frames_of_ids_equal_filtered_frames(spark, sf0001):
    pings = read_table(spark, sf0001, "pings").where("ts < timestamp_ntz'2029-04-02 03:00:00'")
    every = {r["_id"]: r["data"] for r in hm.frame_documents(pings, by_hour=False).collect()}
    ranges = [
        ("10s2029-04-02T01:00", "10s2029-04-02T01:20:05"),
        ("10s2029-04-02T02:3", "15s2029-04-02T00:1"),
        ("15s2029-04-02T02:00:10", "9"),
        ("", "10s"),
        ("5s2029-04-02T00:59:61", "5s2029-04-02T01:05:00x"),
        ("6", "7"),
    ]
    for lo, hi in ranges:
        found = {r["_id"]: r["data"] for r in hm.frames_of_ids(pings, lo, hi).collect()}
        assert found == {key: data for key, data in every.items() if lo <= key <= hi}, (lo, hi)
