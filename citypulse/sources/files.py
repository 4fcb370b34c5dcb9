"""Raw text files as line tables ``(path, line_no, line)``.

Spark's line reader gives no line numbers.  Small files, one per device and
session, are read whole (``wholetext``) and split into numbered lines inside
their task.  Large ones are read in parts by many tasks: each part numbers its
own lines, and the lines of all earlier parts are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypulse.session import scratch_table


def _numbered(whole: DataFrame) -> DataFrame:
    # A final newline ends the last line rather than starting an empty one.
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return whole.select(
        F.col("_metadata.file_path").alias("path"), F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")
    ).select("path", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Numbered lines of every file matching a glob, such as
    ``root/*/Trajectory/*.csv``.  Carriage returns stay in the lines."""
    return _numbered(spark.read.text(pattern, wholetext=True))


def read_large_files(spark: SparkSession, pattern: str) -> DataFrame:
    """The same rows as :func:`read_lines`, for files of any size: several tasks read one file.

    Only a newline ends a line."""
    start = F.col("_metadata.file_block_start")
    raw = spark.read.option("lineSep", "\n").text(pattern)
    parts = raw.select(F.col("_metadata.file_path").alias("path"), start.alias("start"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    # Stored, because the parts of a second reading may be cut elsewhere.
    parts = scratch_table(parts, "file-parts")
    upto = Window.partitionBy("path").orderBy("start")
    held = parts.groupBy("path", "start").agg(F.min("at").alias("first"), F.count("*").alias("lines"))
    # One row per part of a file.
    before = held.select("path", "start", (F.sum("lines").over(upto) - F.col("lines") - F.col("first")).alias("shift"))
    return parts.join(before, ["path", "start"]).select("path", (F.col("at") + F.col("shift") + 1).alias("line_no"), "line")


def read_tree(spark: SparkSession, root: str, name_contains: str = ".csv") -> DataFrame:
    """Numbered lines of every file under ``root`` (any depth) whose name
    contains ``name_contains`` (so ``x.csv.bak`` counts)."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{name_contains}*")
    return _numbered(reader.text(root, wholetext=True))


def read_whole_files(spark: SparkSession, pattern: str) -> DataFrame:
    """One row per file: ``(path, text)``."""
    whole = spark.read.text(pattern, wholetext=True)
    return whole.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder, in whatever store it lies."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(target) and store.getFileStatus(target).isDirectory()
