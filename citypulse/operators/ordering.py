"""Running numbers of rows within groups, however large a group is.

A window over a whole group would put all its rows into one task.  Here the
rows are dealt by ranges of (group, order), so a large group spans many tasks.
Each range numbers its own rows; what earlier ranges hold of a group is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.session import scratch_table


def with_running_number(rows: DataFrame, by: Sequence[str], order: Sequence[str], name: str = "number") -> DataFrame:
    """Add ``name``, the place (from 1) of each row within its ``by`` group in
    ascending ``order``, nulls first.  A null group is a group too.  Rows equal in
    ``order`` are numbered in any order, so they should be alike."""
    ranged = rows.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    # Written once: ranges are drawn from a sample, and both uses must see the same ones.
    ranged = scratch_table(ranged, "ranges")
    upto = Window.partitionBy(*by).orderBy("_range")
    held = ranged.groupBy(*by, "_range").agg(F.count("*").alias("_rows"))
    before = held.withColumn("_before", F.sum("_rows").over(upto) - F.col("_rows")).where("_before > 0")
    # Only the first group of a range can have begun in an earlier one, so there is at most one row per range.
    before = before.select("_before", F.col("_range").alias("_at"), *[F.col(c).alias(f"_of_{c}") for c in by])
    same = F.col("_range") == F.col("_at")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    local = F.row_number().over(Window.partitionBy("_range", *by).orderBy(*order))
    numbered = ranged.withColumn(name, local).join(F.broadcast(before), same, "left")
    return numbered.withColumn(name, F.col(name) + F.coalesce("_before", F.lit(0))).select(*rows.columns, name)
