"""What several text operators share: words, text columns and stored tables.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; every other character, including Unicode
spaces, belongs to words.  ``bytes.split()`` splits on exactly those six, so
Python code works on UTF-8 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.session import scratch_folder

#: A word, for Spark's (Java) regular expressions.
WORD = r"[^\x20\x09-\x0D]++"

#: Whether a query's shuffle files go when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def words(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8; none for null.  Lone surrogates, which
    no valid column holds, would be kept as they are."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_count(text: str) -> Column:
    """Number of words in the column ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later stages then read files that every executor sees, so a lost executor
    costs the tasks it ran and not the whole lineage.  The files stay until the
    checkpoint folder is cleaned, since the result is read lazily; the shuffle
    files behind them are dropped once they are written."""
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
