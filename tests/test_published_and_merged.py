"""The publishable heatmap and the merged ping table against plain rules."""

import math

from citypulse.operators.cleaning import clean_points
from citypulse.plans import loading, merging
from citypulse.sources.tables import read_latest, read_table


def _cell(value, factor):
    scaled = value * factor
    return (math.floor(scaled) + (scaled - math.floor(scaled) >= 0.5)) / factor


def test_merged_table_takes_the_first_source_and_stays(spark, sf0001, scratch):
    found = merging.merge_ping_sources(spark, sf0001, scratch)
    rows = {(r["user_id"], r["ts"]): r for r in found.collect()}
    feed = {(r["user_id"], r["ts"]): (r["lat"], r["lon"]) for r in clean_points(read_table(spark, sf0001, "pings")).collect()}
    files = {(r["user_id"], r["ts"]) for r in loading.load_track_files(spark, sf0001).collect()}
    stored = {(r["user_id"], r["ts"]) for r in loading.decode_pings(spark, sf0001).where("reject_reason is null").collect()}
    assert len(rows) == found.count() and set(feed) | files | stored <= set(rows)
    for key, r in rows.items():
        first = "feed" if key in feed else "store" if key in stored else "files" if key in files else "csv"
        assert r["source"] == first
        assert 0 <= r["n_sources"] - sum(key in part for part in (feed, stored, files)) <= 1
        assert key not in feed or (r["lat"], r["lon"]) == feed[key]
    rejects = read_latest(spark, f"{scratch}/rejects", spark.read.parquet(f"{scratch}/rejects").drop("version").schema)
    assert {r["source"] for r in rejects.collect()} == {"feed", "store", "files", "csv"}
    again = merging.merge_ping_sources(spark, sf0001, scratch)
    assert {(r["user_id"], r["ts"]): r for r in again.collect()} == rows
