"""Heatmap jobs over the ping feed: whole table, per clock hour, over a
requested range, for a fixed horizon, and the frames built from them."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators import heatmap as hm
from citypulse.operators.cleaning import filter_time
from citypulse.operators.second_counts import SECOND_COUNTS, heatmap_of_counts
from citypulse.session import scratch_folder, scratch_table
from citypulse.sources.documents import read_documents, write_documents, write_results
from citypulse.sources.tables import read_latest, read_table, write_version


def heatmap(spark: SparkSession, tables: str) -> DataFrame:
    """Ping counts per grid cell in every 5, 10 and 15 second window,
    windows anchored at the first ping of the table."""
    return hm.heatmap(read_table(spark, tables, "pings"))


def hourly_heatmap(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The heatmap of each clock hour, windows anchored at the hour's first ping.  One JSON frame per
    window is stored in ``out`` by hour; a rerun replaces the hours it has."""
    pings = read_table(spark, tables, "pings")
    counts = scratch_table(hm.heatmap(pings, by_hour=True), "hourly-heatmap")
    write_results(hm.heatmap_frames(pings, by_hour=True, counts=counts), out or scratch_folder(spark, "hourly-frames"), ["hour"])
    return counts


def heatmap_horizon(
    spark: SparkSession, tables: str, horizon: int = hm.DEFAULT_HORIZON, out: str | None = None
) -> DataFrame:
    """The standalone heatmap: windows for exactly ``horizon`` seconds
    (four hours) from the first ping, whatever the data's extent.  Its frames are stored in ``out``."""
    pings = read_table(spark, tables, "pings")
    counts = scratch_table(hm.heatmap(pings, horizon=horizon), "horizon-heatmap")
    write_version(hm.heatmap_frames(pings, horizon=horizon, counts=counts), out or scratch_folder(spark, "horizon-frames"))
    return counts


#: Default range of the ranged jobs: the busiest requested hour of the week.
RANGE_START = datetime(2029, 4, 3, 8, 0, 0)
RANGE_END = datetime(2029, 4, 3, 9, 0, 0)


def heatmap_range(
    spark: SparkSession, tables: str, start: datetime = RANGE_START, end: datetime = RANGE_END, counts: str | None = None
) -> DataFrame:
    """Heatmap of ``[start, end)``, anchored at the range's first ping.

    ``counts`` may name a folder of stored counts per second and cell, such as
    ``requested_heatmaps`` keeps; the pings are not read then."""
    if counts is not None:
        return heatmap_of_counts(filter_time(read_latest(spark, counts, SECOND_COUNTS), start, end))
    return hm.heatmap(filter_time(read_table(spark, tables, "pings"), start, end))


def dense_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Every heatmap window, empty ones included, with occupied cells and pings."""
    return hm.dense_windows(read_table(spark, tables, "pings"))


def heatmap_frames(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """One JSON frame per window of the whole-table heatmap, keyed by step
    and window start, stored as a version of ``out``."""
    return write_version(hm.heatmap_frames(read_table(spark, tables, "pings")), out or scratch_folder(spark, "frames"))


#: Default days of :func:`frames_by_day`.
FIRST_DAY = date(2029, 4, 3)
LAST_DAY = date(2029, 4, 4)


def frames_by_day(
    spark: SparkSession, tables: str, first_day: date = FIRST_DAY, last_day: date = LAST_DAY, out: str | None = None
) -> DataFrame:
    """Store the hourly frames of all days, partitioned by day, and read back
    those from ``first_day`` to ``last_day``: ``(day, id, data)``.  Only these
    days' files are read, and a rerun replaces the days it has."""
    target = out or scratch_folder(spark, "frames-by-day")
    frames = hm.frame_cells(read_table(spark, tables, "pings"), by_hour=True).select(
        F.to_date("window_start").alias("day"), hm.frame_id("step", "window_start").alias("id"), "data"
    )
    write_results(frames, target, ["day"])
    return spark.read.schema(frames.schema).parquet(target).where(F.col("day").between(first_day, last_day)).select("day", "id", "data")


def unpack_frames(spark: SparkSession, tables: str) -> DataFrame:
    """Frames of the whole-table heatmap, built and then unpacked to one row
    per cell."""
    return hm.unpack_frames(heatmap_frames(spark, tables))


#: Default closed id range of :func:`frames_in_id_range`.
FRAME_ID_LO = "10s2029-04-03T08:15:00"
FRAME_ID_HI = "10s2029-04-03T08:30"


def frames_in_id_range(spark: SparkSession, tables: str, lo: str = FRAME_ID_LO, hi: str = FRAME_ID_HI) -> DataFrame:
    """Frame documents of the whole-table heatmap with ``lo <= _id <= hi``."""
    return hm.frames_of_ids(read_table(spark, tables, "pings"), lo, hi)


def export_frame_documents(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Export the hourly heatmap frames to the collection in ``out`` as ``(_id, data)``
    documents, one JSON line each, and read the collection back."""
    target = out or scratch_folder(spark, "frame-documents")
    write_documents(hm.frame_documents(read_table(spark, tables, "pings"), by_hour=True), target)
    return read_documents(spark, target)


def time_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """First and last ping time and the seconds between, per clock hour."""
    return hm.hourly_time_bounds(read_table(spark, tables, "pings"))
