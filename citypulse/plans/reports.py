"""Report jobs over the ping feed: cleaning, grid occupancy, volumes,
lateness, approximate dashboards, movement flows and groups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions.grid import DEFAULT_FACTOR, cell_degrees, unpack_x, unpack_y

from citypulse.operators import cleaning, reports, trajectory
from citypulse.operators.forecast import HOURLY_MODEL, forecast_day, learn_hourly_users
from citypulse.operators.prediction import next_cell_report
from citypulse.plans.heatmaps import RANGE_END, RANGE_START
from citypulse.session import scratch_folder
from citypulse.sources.tables import latest_version, read_latest, read_table, write_version


def _pings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "pings")


def dedupe_pings(spark: SparkSession, tables: str) -> DataFrame:
    """The clean ping table: one row per user and second."""
    return cleaning.dedupe_pings(_pings(spark, tables))


def ping_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Feed rows per quality outcome."""
    return cleaning.ping_quality_report(_pings(spark, tables))


def snap_to_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Every ping with a finite position and its grid cell."""
    return cleaning.snap_to_grid(_pings(spark, tables))


def filter_time(spark: SparkSession, tables: str) -> DataFrame:
    """Feed rows of the default range, unchanged."""
    return cleaning.filter_time(_pings(spark, tables), RANGE_START, RANGE_END)


def count_per_cell(spark: SparkSession, tables: str) -> DataFrame:
    """Pings per grid cell over the whole table."""
    return reports.count_per_cell(_pings(spark, tables))


def pings_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Raw feed rows per clock hour."""
    return reports.pings_per_hour(_pings(spark, tables))


def late_ping_report(spark: SparkSession, tables: str) -> DataFrame:
    """How late pings arrive, per clock hour of event time."""
    return reports.late_ping_report(_pings(spark, tables))


def cell_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct users and pings per cell per clock hour."""
    return reports.cell_visitors(_pings(spark, tables))


def publishable_heatmap(spark: SparkSession, tables: str, min_users: int = 3, out: str | None = None) -> DataFrame:
    """An hourly heatmap without cells of fewer than ``min_users`` people.  The pings left out are
    counted per clock hour in ``out``."""
    published, left_out = reports.publishable_heatmap(_pings(spark, tables), min_users)
    write_version(left_out, out or scratch_folder(spark, "unpublished-pings"))
    return published


def approx_cell_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct users per cell per clock hour."""
    return reports.approx_cell_visitors(_pings(spark, tables))


def sampled_heatmap(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly cell counts estimated from a 10% sample of pings."""
    return reports.sampled_heatmap(_pings(spark, tables))


def approx_busiest_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Cells holding more than 1% of a day's pings."""
    return reports.busiest_cells(_pings(spark, tables))


def busiest_cells_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """The ten busiest cells of each clock hour."""
    return reports.busiest_cells_per_hour(_pings(spark, tables))


def hotspot_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Busy cells grouped into connected regions."""
    return reports.hotspot_regions(_pings(spark, tables))


def covisit_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Users linked by sharing a cell within a clock hour, as groups."""
    return reports.covisit_groups(_pings(spark, tables))


def cell_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """How often users move directly from one cell to another."""
    return trajectory.transitions(_pings(spark, tables))


def cell_dwell_times(spark: SparkSession, tables: str) -> DataFrame:
    """How long people stay in each place: every stay of a user in one grid
    cell (consecutive pings, no gap over five minutes) with its start, end,
    length in whole seconds and number of pings."""
    found = trajectory.stays(_pings(spark, tables))
    return found.select(
        "user_id",
        cell_degrees(unpack_y("cell"), DEFAULT_FACTOR).alias("lat"),
        cell_degrees(unpack_x("cell"), DEFAULT_FACTOR).alias("lon"),
        "start_ts",
        "end_ts",
        F.timestamp_diff("SECOND", F.col("start_ts"), F.col("end_ts")).alias("seconds"),
        "pings",
    )


def trajectories(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's whole trajectory in time order."""
    return trajectory.trajectories(_pings(spark, tables))


def trajectory_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's trajectory in numbered pieces of a thousand points."""
    return trajectory.trajectory_pieces(_pings(spark, tables))


def visited_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's distinct cells in first-visit order."""
    return trajectory.visited_cells(_pings(spark, tables))


def next_cell_predictor(spark: SparkSession, tables: str) -> DataFrame:
    """Train the next-cell model on the first four fifths of the observed time
    and score it on the rest."""
    return next_cell_report(_pings(spark, tables))


#: Default day of :func:`crowd_forecast`.
FORECAST_DAY = datetime(2029, 4, 8)


def crowd_forecast(spark: SparkSession, tables: str, day: datetime = FORECAST_DAY, out: str | None = None) -> DataFrame:
    """People expected in every cell and hour of ``day``, beside those who came.

    The model learned from the six days before is stored in ``out`` under its day; a later run
    forecasts from there and reads only the pings of ``day`` itself."""
    pings = _pings(spark, tables)
    path = f"{out or scratch_folder(spark, 'crowd-forecast')}/{day:%Y-%m-%d}"
    if latest_version(spark, path) is None:
        write_version(learn_hourly_users(pings, day), path)
    return forecast_day(read_latest(spark, path, HOURLY_MODEL), pings, day)


def unusual_crowds(spark: SparkSession, tables: str) -> DataFrame:
    """Visitors of every cell and clock hour against the same hour of the other days."""
    return reports.unusual_crowds(_pings(spark, tables))


def project_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Visitors of each project's points of interest per clock hour."""
    return reports.project_visits(read_table(spark, tables, "projects"), _pings(spark, tables))
