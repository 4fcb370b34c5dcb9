"""Stores keep what earlier runs put into them; long and odd lines parse."""

from datetime import datetime

from pyspark.sql import functions as F

from citypulse.operators import ingest
from citypulse.operators.cleaning import hour_of
from citypulse.plans.erasure import erase_users
from citypulse.plans.loading import store_keyed_pings, store_typed_pings
from citypulse.plans.store import change_store
from citypulse.plans.streams import stream_heatmap
from citypulse.functions.text import split_keep_leading
from citypulse.sources.tables import SCHEMAS, read_latest, write_version
from tests.helpers import BASE, pings_df


def test_two_loads_of_one_day_add_up(spark, scratch):
    rows = pings_df(spark, [("a", i, 44.8, 0.1) for i in range(10)]).select("user_id", "ts", "lat", "lon")
    half = F.second("ts") < 5
    for part in (rows.where(half), rows.where(~half), rows.where(half)):
        store_typed_pings(part, f"{scratch}/pings")
    assert spark.read.parquet(f"{scratch}/pings").count() == 10


def test_keyed_loads_add_versions(spark, scratch):
    keyed = spark.createDataFrame([("k1", "a"), ("k2", "b")], "row_key string, payload string")
    for stamp in (1, 2, 2):
        store_keyed_pings(keyed, f"{scratch}/cells", stamp)
    assert spark.read.parquet(f"{scratch}/cells").count() == 4


def test_csv_fields_on_long_and_odd_lines(spark):
    long_note = "n," * 50_000
    lines = [
        f'"1","2","0","3","t","5","{long_note}","u"',
        '"1","2","0","3","t","5","open,u',
        'a"b"c,2,0,3,t,5,"say ""hi"", ok",u',
        '"1","2","0","3","t","5","6","u"\r',
    ]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "n int, line string")
    found = [r["f"] for r in rows.orderBy("n").select(ingest.csv_fields(F.col("line")).alias("f")).collect()]
    assert found[0][6] == long_note and len(found[0]) == 8
    assert found[1] is None
    assert found[2] == ['a"b"c', "2", "0", "3", "t", "5", 'say "hi", ok', "u"]
    assert found[3][7] == "u"


def test_split_keeps_tokens_before_a_final_carriage_return(spark):
    row = spark.createDataFrame([("a,b,,\r",), ("a,,",)], "line string").select(split_keep_leading("line", ",").alias("t"))
    assert [r["t"] for r in row.collect()] == [["a", "b", "", "\r"], ["a"]]


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        times = spark.sql("select timestamp_ntz'2029-03-25 02:30:00' as ts")
        assert times.select(hour_of("ts").alias("h")).first()["h"] == datetime(2029, 3, 25, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_stream_without_a_closed_hour_has_no_rows(spark, scratch):
    pings_df(spark, [("a", i, 44.8, 0.1) for i in range(5)]).write.parquet(f"{scratch}/pings.parquet")
    assert stream_heatmap(spark, scratch).collect() == []


def test_a_batch_of_changes_lasts_and_counts_once(spark, scratch):
    schema = SCHEMAS["ping_cells"]
    write_version(spark.createDataFrame([("a", "data", "", "old", 1), ("b", "data", "", "b1", 1), ("c", "meta", "x", "c1", 1)], schema), scratch)
    writes = spark.createDataFrame([("a", "data", "", "new", 9), ("b", "data", "", "early", 4)], schema)
    deletes = spark.createDataFrame([("a", 5), ("b", 5), ("b", 2), ("absent", 5)], "row_key string, deleted_at long")
    for _ in range(2):
        change_store(writes, deletes, scratch)
        found = {r["row_key"]: r["value"] for r in read_latest(spark, scratch, schema).collect()}
        assert found == {"a": "new", "c": "c1"}


def test_erased_people_are_gone_and_others_stay(spark, scratch):
    # Made-up people; the id with a trailing space is another person's.
    rows = {
        "pings": [("07", BASE, 1.0, 1.0, 1.0, BASE), ("07 ", BASE, 1.0, 1.0, 1.0, BASE)],
        "track_lines": [("root/07/a.csv", 1, "x"), ("root/8/07.csv", 1, "x")],
        "track_csv_lines": [],
        "ping_cells": [("2029-04-03 08:00:0007", "data", "", "v", 1), ("07", "data", "", "v", 1)],
        "projects": [("p", "n", 7, 1, []), ("q", "n", 70, 2, None)],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{scratch}/in/{name}.parquet")
    found = {r["table_name"]: (r["n_removed"], r["n_kept"]) for r in erase_users(spark, f"{scratch}/in", ["07"], f"{scratch}/out").collect()}
    assert found == {name: (1, 1) if values else (0, 0) for name, values in rows.items()}
    assert [r["user_id"] for r in read_latest(spark, f"{scratch}/out/pings", SCHEMAS["pings"]).collect()] == ["07 "]
