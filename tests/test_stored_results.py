"""What jobs store: complete, unchanged by a rerun, and enough to answer from."""

import os

import pytest
from pyspark.sql import functions as F

from citypulse.functions.text import ntz_seconds
from citypulse.operators import  trajectory
from citypulse.operators.cleaning import clean_points
from citypulse.plans import heatmaps, loading, mining
from citypulse.sources.files import read_large_files, read_lines
from citypulse.sources.tables import read_table


def _rows(df):
    return sorted((tuple(map(str, r)) for r in df.collect()))


def _files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files}


def test_lines_of_a_large_file_are_numbered_across_tasks(spark, scratch):
    # Made-up lines: empty ones, carriage returns, non-ASCII letters and a header.
    lines = [["", "lat;lon", "1;2;3\r", "é;1;0;1;2029-04-03 08:00:00;1;1;u", "44.1;0.1;0;1;2029-04-03 08:00:00;1;1;u", "44.1;0.1;0;1;2029-04-31 08:00:00;1;1;u"][i % 6] for i in range(3000)]
    for folder, mine in (("a", lines), ("b", lines[:7])):
        os.makedirs(f"{scratch}/{folder}/Trajectory")
        with open(f"{scratch}/{folder}/Trajectory/1.csv", "w", newline="") as file:
            file.write("\n".join(mine) + "\n")
    pattern, limit = f"{scratch}/*/Trajectory/*.csv", "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "7000")
    try:
        found = read_large_files(spark, pattern)
        assert found.select("line_no").count() == 3007 and _rows(found) == _rows(read_lines(spark, pattern))
        assert spark.read.text(pattern).rdd.getNumPartitions() > 5
        bad = {(r["line_number"], r["reason"], r["line"]) for r in loading.bad_line_report(spark, f"{scratch}/a/Trajectory/1.csv").collect()}
    finally:
        spark.conf.set(limit, before)
    reasons = {0: "missing_fields", 2: "missing_fields", 3: "bad_number", 5: "bad_time"}
    assert bad == {(i + 1, reasons[i % 6], line.rstrip("\r")) for i, line in enumerate(lines) if i % 6 in reasons}
    loaded = loading.load_text_files(spark, pattern, f"{scratch}/out")
    assert [r["row_key"] for r in loaded.collect()] == ["2029-04-03 08:00:00u"]


def test_pieces_joined_in_order_are_the_trajectory(spark, sf0001):
    pings = read_table(spark, sf0001, "pings")
    pieces = trajectory.trajectory_pieces(pings, size=7)
    assert pieces.where("n > 7 or n != size(points)").count() == 0
    joined = pieces.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("piece", "points"))).alias("p"))
    joined = joined.select("user_id", F.flatten("p.points").alias("points"), F.size("p").alias("pieces"))
    assert joined.where(F.col("pieces") != F.ceil(F.size("points") / 7)).count() == 0
    assert _rows(joined.drop("pieces")) == _rows(trajectory.trajectories(pings).select("user_id", "points"))


def test_hourly_jobs_store_every_hour_once(spark, sf0001, scratch):
    pings = read_table(spark, sf0001, "pings")
    counts = _rows(heatmaps.hourly_heatmap(spark, sf0001, f"{scratch}/frames"))
    frames = spark.read.parquet(f"{scratch}/frames")
    assert frames.where(F.col("data") == '{"data":[]}').count() > 0
    assert frames.groupBy("hour", "id").count().where("count > 1").count() == 0
    cells = frames.select(F.from_json("data", "data array<struct<c:long>>")["data"].alias("d")).select(F.sum(F.aggregate("d.c", F.lit(0).cast("long"), lambda a, c: a + c)))
    assert cells.first()[0] == sum(int(r[-1]) for r in counts)
    windows = frames.count()
    itemsets = _rows(mining.hourly_patterns(spark, sf0001, out=f"{scratch}/patterns"))
    stored = spark.read.parquet(f"{scratch}/patterns")
    hours = clean_points(pings).select(F.floor(ntz_seconds("ts") / 3600)).distinct().count()
    assert stored.count() == 2 * hours
    assert (_rows(heatmaps.hourly_heatmap(spark, sf0001, f"{scratch}/frames")), spark.read.parquet(f"{scratch}/frames").count()) == (counts, windows)
    assert itemsets
