"""Typed tables of the crowd-movement data, read with explicit schemas.

Every table lives as ``<folder>/<name>.parquet``.  Reading with a declared
schema keeps types stable (user ids stay strings, times stay zone-less) and
lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COORD = T.StructType([T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())])

SCHEMAS: dict[str, T.StructType] = {
    # The landed ping feed, one row per delivery.
    "pings": T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("ts", T.TimestampNTZType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("accuracy_m", T.FloatType()),
            T.StructField("ingest_ts", T.TimestampNTZType()),
        ]
    ),
    # Raw trajectory text files, one row per line.
    "track_lines": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    # Raw trajectory files in quoted CSV, one row per line.
    "track_csv_lines": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    # The keyed ping store: one row per stored cell version.
    "ping_cells": T.StructType(
        [
            T.StructField("row_key", T.StringType()),
            T.StructField("family", T.StringType()),
            T.StructField("qualifier", T.StringType()),
            T.StructField("value", T.StringType()),
            T.StructField("write_ts", T.LongType()),
        ]
    ),
    # Requests to mine co-visit patterns over a time range.
    "mining_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("to_start", T.StringType()),
            T.StructField("to_end", T.StringType()),
            T.StructField("support", T.DoubleType()),
            T.StructField("confidence", T.DoubleType()),
            T.StructField("requested_at", T.TimestampNTZType()),
        ]
    ),
    # Users' projects with ordered points of interest.
    "projects": T.StructType(
        [
            T.StructField("project_key", T.StringType()),
            T.StructField("user_name", T.StringType()),
            T.StructField("user_id", T.IntegerType()),
            T.StructField("project_id", T.IntegerType()),
            T.StructField("poi", T.ArrayType(COORD)),
        ]
    ),
    # Space-separated place tags per visit log.
    "tag_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as a new version of the table in ``path`` and read it back.
    Earlier versions stay as they are, so readers are never disturbed and
    ``df`` may read one of them."""
    target = f"{path}/version={time.time_ns():020d}"
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the latest version that :func:`write_version` finished in ``path``, if there is one."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((str(file.getPath().getParent()) for file in files or []), default=None)


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The latest version that :func:`write_version` finished in ``path``."""
    return spark.read.schema(schema).parquet(latest_version(spark, path))
