"""Jobs over the keyed ping store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citypulse.operators import store
from citypulse.session import scratch_folder
from citypulse.sources.tables import SCHEMAS, read_latest, read_table, write_version

#: Default key range: every key of one day, 2029-04-03.
KEY_RANGE_START = "2029-04-03 00:00:00"
KEY_RANGE_STOP = "2029-04-04 00:00:00"


def scan_ping_store(spark: SparkSession, tables: str) -> DataFrame:
    """Current payload of every row key."""
    return store.scan(read_table(spark, tables, "ping_cells"))


def scan_key_range(spark: SparkSession, tables: str, start: str = KEY_RANGE_START, stop: str = KEY_RANGE_STOP) -> DataFrame:
    """Current payloads with ``start <= row_key < stop``."""
    return store.scan_key_range(read_table(spark, tables, "ping_cells"), start, stop)


def list_row_keys(spark: SparkSession, tables: str, distinct: bool = False) -> DataFrame:
    """Row keys, once per stored cell (or per key)."""
    return store.list_row_keys(read_table(spark, tables, "ping_cells"), distinct)


#: Default attribute filter: rows stored from device ``gx-07``.
ATTRIBUTE = ("meta", "device", "gx-07")


def filter_by_attribute(
    spark: SparkSession, tables: str, family: str = ATTRIBUTE[0], qualifier: str = ATTRIBUTE[1], value: str = ATTRIBUTE[2]
) -> DataFrame:
    """Whole rows whose attribute equals ``value`` or is absent."""
    return store.filter_by_attribute(read_table(spark, tables, "ping_cells"), family, qualifier, value)


def latest_per_key(spark: SparkSession, tables: str) -> DataFrame:
    """The last written value of every attribute."""
    return store.latest_per_key(read_table(spark, tables, "ping_cells"))


def write_time_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Earliest and latest write time in the store."""
    return store.write_time_bounds(read_table(spark, tables, "ping_cells"))


def first_rows(spark: SparkSession, tables: str, n: int = 1) -> DataFrame:
    """The first ``n`` current payloads in row-key order."""
    return store.first_rows(read_table(spark, tables, "ping_cells"), n)


def bulk_sorted_write(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Write the current payloads sorted by row key into a new folder of
    key-range files, and read them back as ``(row_key, value)``."""
    target = path or scratch_folder(spark, "bulk-sorted")
    current = store.scan(read_table(spark, tables, "ping_cells")).withColumnRenamed("data", "value")
    store.write_sorted(current, target)
    return spark.read.parquet(target)


def change_store(writes: DataFrame, deletes: DataFrame, path: str) -> DataFrame:
    """Apply a batch of writes and row deletes to the versioned ping store in
    ``path``; the result becomes its new version."""
    cells = read_latest(writes.sparkSession, path, SCHEMAS["ping_cells"])
    return write_version(store.apply_changes(cells, writes, deletes), path)


def drop_rows(cells: DataFrame, keys: DataFrame, path: str) -> DataFrame:
    """Store ``cells`` without the listed row keys as a new version of the table in ``path``."""
    return write_version(store.delete_keys(cells, keys), path)
