"""Loading jobs: raw trajectory lines to the keyed ping store and to the
typed ping table, with reject counts."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions.text import split_keep_leading, strip_cr
from citypulse.operators import heatmap as hm
from citypulse.operators import ingest, store
from citypulse.session import scratch_folder
from citypulse.sources.documents import write_results
from citypulse.sources.files import exists, read_large_files
from citypulse.sources.tables import SCHEMAS, read_table, write_version


def load_lines(lines: DataFrame, out: str) -> DataFrame:
    """Add the pings of raw ``;`` trajectory lines to the typed table
    ``<out>/pings``, store the number of lines per outcome in ``<out>/outcomes``, and
    return the table as stored."""
    loaded = ingest.load_track_lines(lines)
    store_typed_pings(loaded, f"{out}/pings")
    write_version(ingest.line_outcomes(lines), f"{out}/outcomes")
    return lines.sparkSession.read.schema(loaded.schema).parquet(f"{out}/pings").select(loaded.columns)


def load_text_files(spark: SparkSession, pattern: str, out: str) -> DataFrame:
    """Load trajectory text files, such as ``root/*/Trajectory/*.csv``, like :func:`load_lines`.  A file may be
    of any size; several tasks read it."""
    return load_lines(read_large_files(spark, pattern), out)


def bad_line_report(spark: SparkSession, pattern: str) -> DataFrame:
    """Which lines of a trajectory text file are bad, by line number and reason."""
    return ingest.bad_lines(read_large_files(spark, pattern))


def load_track_files(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Load the raw ``;`` trajectory files into a typed ping table: one ping per
    user and second, bad lines rejected and counted."""
    return load_lines(read_table(spark, tables, "track_lines"), out or scratch_folder(spark, "track-load"))


def heatmap_from_files(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """From raw trajectory files to the hourly heatmap in one run.

    Stores the pings and the rejected lines like :func:`load_track_files`, and the
    frames of every hour in ``<out>/frames``; a rerun changes nothing."""
    target = out or scratch_folder(spark, "track-heatmap")
    pings = load_lines(read_table(spark, tables, "track_lines"), target).withColumn("ingest_ts", F.col("ts"))
    write_results(hm.heatmap_frames(pings, by_hour=True), f"{target}/frames", ["hour"])
    return hm.heatmap(pings, by_hour=True)


def store_typed_pings(pings: DataFrame, path: str) -> None:
    """Add typed pings to a table partitioned by ping date.  A user and second
    that the table already holds stays as it is, so a rerun over the same
    files changes nothing and loads of different files add up."""
    pings = pings.withColumn("ping_date", F.to_date("ts"))
    spark = pings.sparkSession
    if exists(spark, path):
        held = spark.read.parquet(path).select("ping_date", "user_id", "ts")
        pings = pings.join(held, ["ping_date", "user_id", "ts"], "left_anti").select(pings.columns)
    # Each task writes its own files per date; shuffling by date would put a
    # whole day of pings into one task.
    (
        pings.sortWithinPartitions("ping_date")
        .write.mode("append")
        .partitionBy("ping_date")
        .parquet(path)
    )


def load_csv_track_files(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Load quoted CSV trajectory files into the keyed ping store
    ``<out>/cells``: one payload per row key.  Rejected lines are counted in ``<out>/rejects``."""
    target = out or scratch_folder(spark, "csv-load")
    lines = read_table(spark, tables, "track_csv_lines")
    store_keyed_pings(ingest.load_csv_lines(lines), f"{target}/cells", time.time_ns() // 1_000_000)
    write_version(ingest.csv_reject_counts(lines), f"{target}/rejects")
    cells = spark.read.schema(SCHEMAS["ping_cells"]).parquet(f"{target}/cells")
    return store.scan(cells).withColumnRenamed("data", "payload")


def store_keyed_pings(keyed: DataFrame, path: str, write_ts: int) -> None:
    """Write keyed payloads as store cells (family ``data``, empty qualifier)
    stamped with ``write_ts``.  Earlier versions stay: readers take the
    latest.  A rerun with the same ``write_ts`` adds nothing."""
    cells = keyed.select(
        "row_key",
        F.lit(store.DATA_FAMILY).alias("family"),
        F.lit(store.DATA_QUALIFIER).alias("qualifier"),
        F.col("payload").alias("value"),
        F.lit(int(write_ts)).cast("long").alias("write_ts"),
    )
    spark = keyed.sparkSession
    if exists(spark, path):
        cells = cells.join(spark.read.parquet(path).select("row_key", "write_ts"), ["row_key", "write_ts"], "left_anti").select(cells.columns)
    cells.write.mode("append").parquet(path)


def csv_reject_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Side output of the CSV loader: parse errors, short lines and empty
    latitudes."""
    return ingest.csv_reject_counts(read_table(spark, tables, "track_csv_lines"))


def read_track_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of every file whose name contains ``.csv``, carriage returns
    removed; nothing else is filtered."""
    lines = read_table(spark, tables, "track_lines")
    name = F.regexp_extract("path", "([^/]*)$", 1)
    return lines.where(name.contains(".csv")).select("path", "line_no", strip_cr("line").alias("line"))


def whole_track_files(spark: SparkSession, tables: str) -> DataFrame:
    """Each file whole: its lines in order, each followed by a newline."""
    lines = read_table(spark, tables, "track_lines")
    files = lines.groupBy("path").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_l"), F.count(F.lit(1)).alias("n_lines")
    )
    text = F.array_join(F.transform("_l", lambda e: F.concat(e["line"], F.lit("\n"))), "")
    return files.select("path", text.alias("text"), "n_lines")


def drop_headers(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lines without header lines (those containing ``lat``)."""
    return ingest.drop_headers(read_table(spark, tables, "track_lines"))


def key_raw_pings(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lines keyed by time plus user with the stored payload."""
    return ingest.key_raw_pings(read_table(spark, tables, "track_lines"))


def key_csv_pings(spark: SparkSession, tables: str) -> DataFrame:
    """Quoted CSV lines keyed, with a reject reason per unusable line."""
    return ingest.key_csv_pings(read_table(spark, tables, "track_csv_lines"))


def decode_pings(spark: SparkSession, tables: str) -> DataFrame:
    """Current stored payloads decoded into typed pings with reject reasons."""
    cells = read_table(spark, tables, "ping_cells")
    current = store.scan(cells).withColumnRenamed("data", "value")
    return ingest.decode_payloads(current)


def key_by_first_field(spark: SparkSession, tables: str) -> DataFrame:
    """Each raw line split at its first ``;`` into key and rest."""
    lines = read_table(spark, tables, "track_lines")
    parts = F.split("line", ";", 2)
    return lines.select("path", "line_no", F.get(parts, 0).alias("key"), F.get(parts, 1).alias("rest"))


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each comma-separated token over all CSV lines (no CSV
    parsing; trailing empty tokens dropped)."""
    lines = read_table(spark, tables, "track_csv_lines")
    tokens = lines.select(F.explode(split_keep_leading("line", ",")).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def reject_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Raw ``.csv`` lines per load outcome."""
    return ingest.line_outcomes(read_table(spark, tables, "track_lines"))
