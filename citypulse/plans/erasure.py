"""Erasing people from every stored table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.session import scratch_folder
from citypulse.sources.tables import read_table, write_version


def _owned(users: Sequence[str]) -> dict[str, Column]:
    """For each table, which rows belong to one of ``users``."""
    users = list(users)
    numbers = [int(user) for user in users if user.isascii() and user.isdigit()]
    in_path = F.get(F.split("path", "/"), F.lit(1)).isin(users)
    return {
        "pings": F.col("user_id").isin(users),
        "track_lines": in_path,
        "track_csv_lines": in_path,
        # A row key is a 19-character time and the user.
        "ping_cells": F.substring("row_key", 20, 1 << 30).isin(users),
        "projects": F.col("user_id").cast("decimal(38,0)").isin(numbers),
    }


def erase_users(spark: SparkSession, tables: str, users: Sequence[str], out: str | None = None) -> DataFrame:
    """Write every table without the rows of ``users`` as a new version under
    ``out``, and report ``(table_name, n_removed, n_kept)``.

    Ids compare exactly; projects hold numbers, so there an id of digits
    matches by value.  The input stays, and a stopped run can be started again."""
    target = out or scratch_folder(spark, "erased")
    report = []
    for name, owned in _owned(users).items():
        table = read_table(spark, tables, name)
        kept = write_version(table.where(~F.coalesce(owned, F.lit(False))), f"{target}/{name}")
        # Both counts come from file footers.
        before, after = table.agg(F.count(F.lit(1)).alias("n")), kept.agg(F.count(F.lit(1)).alias("n"))
        counts = before.select(F.lit(name).alias("table_name"), (F.col("n") - after.scalar()).alias("n_removed"))
        report.append(counts.withColumn("n_kept", after.scalar()))
    return reduce(DataFrame.unionByName, report)
