"""The keyed ping store as a long table of cell versions.

``(row_key, family, qualifier, value, write_ts)``: a write adds a version and
the current value of a ``(row_key, family, qualifier)`` is its version with
the greatest ``write_ts`` (the last write wins).  Point lookups, deletes and
filters of a key-value client become set operations: semi, anti and left
joins against a key table, so any number of keys is handled in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Family and qualifier of the ping payload cell.
DATA_FAMILY = "data"
DATA_QUALIFIER = ""
CELL_KEY = ["row_key", "family", "qualifier"]


def latest_per_key(cells: DataFrame) -> DataFrame:
    """Resolve upserts: one row per ``(row_key, family, qualifier)`` with the
    value and ``write_ts`` of its latest version.  Combined map-side."""
    best = cells.groupBy(*CELL_KEY).agg(F.max(F.struct("write_ts", "value")).alias("_v"))
    return best.select(*CELL_KEY, F.col("_v.value").alias("value"), F.col("_v.write_ts").alias("write_ts"))


def data_cells(cells: DataFrame) -> DataFrame:
    """Versions of the payload cells only."""
    return cells.where((F.col("family") == DATA_FAMILY) & (F.col("qualifier") == DATA_QUALIFIER))


def scan(cells: DataFrame) -> DataFrame:
    """Full scan projected to ``(row_key, data)``: the current payload of
    every key that has one (unvalidated)."""
    current = data_cells(cells).groupBy("row_key").agg(F.max_by("value", "write_ts").alias("data"))
    return current


def scan_key_range(cells: DataFrame, start: str = "", stop: str = "") -> DataFrame:
    """:func:`scan` over ``start <= row_key < stop`` (string order); an empty
    bound leaves that side open.  The filter is applied before the
    aggregation so it reaches the Parquet scan."""
    cond = F.lit(True)
    if start:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if stop:
        cond = cond & (F.col("row_key") < F.lit(stop))
    return scan(cells.where(cond))


def list_row_keys(cells: DataFrame, distinct: bool = False) -> DataFrame:
    """Row keys, once per stored cell version, or once per key."""
    keys = cells.select("row_key")
    return keys.distinct() if distinct else keys


def filter_by_attribute(cells: DataFrame, family: str, qualifier: str, value: str) -> DataFrame:
    """All versions of every row whose current ``(family, qualifier)`` value
    equals ``value``; rows without that attribute pass too."""
    attr = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    current = attr.groupBy("row_key").agg(F.max_by("value", "write_ts").alias("_current"))
    differing = current.where(~F.col("_current").eqNullSafe(F.lit(value))).select("row_key")
    return cells.join(differing, "row_key", "left_anti")


def lookup_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Current attributes of the listed keys (``keys`` has ``row_key``)."""
    wanted = cells.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    return latest_per_key(wanted)


def lookup_values(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """For each listed key its first current value, by ``(family,
    qualifier)`` in code-point order, or ``''`` when the key is absent."""
    wanted = latest_per_key(cells.join(keys.select("row_key"), "row_key", "left_semi"))
    first = wanted.groupBy("row_key").agg(F.min_by("value", F.struct("family", "qualifier")).alias("_first"))
    return keys.select("row_key").join(first, "row_key", "left").select(
        "row_key", F.coalesce("_first", F.lit("")).alias("value")
    )


def delete_keys(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Every version of every row whose key is not listed."""
    return cells.join(keys.select("row_key"), "row_key", "left_anti")


def apply_changes(cells: DataFrame, writes: DataFrame, deletes: DataFrame) -> DataFrame:
    """The current cells after new ``writes`` and row ``deletes(row_key, deleted_at)``.

    A delete removes every cell of its key written at ``deleted_at`` or before;
    later writes stay.  The order within a batch does not matter, and applying
    a batch twice gives the same cells."""
    latest = deletes.groupBy("row_key").agg(F.max("deleted_at").alias("_deleted_at"))
    every = cells.unionByName(writes).join(latest, "row_key", "left")
    return latest_per_key(every.where(F.col("_deleted_at").isNull() | (F.col("write_ts") > F.col("_deleted_at"))))


def write_time_bounds(cells: DataFrame) -> DataFrame:
    """Earliest and latest write time over all versions (nulls when empty)."""
    return cells.agg(F.min("write_ts").alias("min_write_ts"), F.max("write_ts").alias("max_write_ts"))


def first_rows(cells: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` current payloads with the least row keys (a top-k, so only
    ``n`` rows per task reach the final sort)."""
    return scan(cells).orderBy("row_key").limit(n)


def write_sorted(df: DataFrame, path: str, key: str = "row_key", partitions: int | None = None) -> None:
    """Bulk write: files hold disjoint key ranges (range partitioning on
    ``key``) and rows are sorted by ``key`` within each file.  Writes to a
    new folder; an existing one is an error, so nothing is overwritten."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    df.repartitionByRange(n, key).sortWithinPartitions(key).write.mode("errorifexists").parquet(path)
