"""Jobs over users' projects and their points of interest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citypulse.operators import projects as pj
from citypulse.sources.tables import read_table

#: Default size floor of :func:`projects_with_min_points`.
MIN_POINTS = 5


def project_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Projects as JSON documents with their ordered points."""
    return pj.project_documents(read_table(spark, tables, "projects"))


def project_points(spark: SparkSession, tables: str) -> DataFrame:
    """One row per point of interest, in order."""
    return pj.project_points(read_table(spark, tables, "projects"))


def projects_with_min_points(spark: SparkSession, tables: str, k: int = MIN_POINTS) -> DataFrame:
    """Projects with at least ``k`` points, in key order."""
    return pj.projects_with_min_points(read_table(spark, tables, "projects"), k)
