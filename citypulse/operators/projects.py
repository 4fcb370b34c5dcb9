"""Projects with ordered points of interest: documents, flattening,
owner-name corrections and size filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_JSON_OPTS = {"ignoreNullFields": "false"}


def project_documents(projects: DataFrame) -> DataFrame:
    """``(project_key, data)`` with ``data`` the JSON object ``{userName,
    userID, projectID, poi}``; points keep their order and nulls stay null."""
    body = F.struct(
        F.col("user_name").alias("userName"),
        F.col("user_id").alias("userID"),
        F.col("project_id").alias("projectID"),
        F.col("poi").alias("poi"),
    )
    return projects.select("project_key", F.to_json(body, _JSON_OPTS).alias("data"))


PROJECT_DOC_SCHEMA = (
    "struct<userName:string,userID:int,projectID:int,poi:array<struct<latitude:double,longitude:double>>>"
)


def parse_project_documents(docs: DataFrame) -> DataFrame:
    """Inverse of :func:`project_documents`."""
    d = docs.select("project_key", F.from_json("data", PROJECT_DOC_SCHEMA).alias("d"))
    return d.select(
        "project_key",
        F.col("d.userName").alias("user_name"),
        F.col("d.userID").alias("user_id"),
        F.col("d.projectID").alias("project_id"),
        F.col("d.poi").alias("poi"),
    )


def project_points(projects: DataFrame) -> DataFrame:
    """One row per point of interest with its 0-based position."""
    return projects.select(
        "project_key", "user_id", "project_id", F.posexplode("poi").alias("pos", "p")
    ).select("project_key", "user_id", "project_id", "pos", F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude"))


def regroup_points(points: DataFrame) -> DataFrame:
    """Inverse of :func:`project_points`: ``(project_key, poi)`` in order."""
    return points.groupBy("project_key").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("pos", "latitude", "longitude"))),
            lambda e: F.struct(e["latitude"].alias("latitude"), e["longitude"].alias("longitude")),
        ).alias("poi")
    )


def apply_updates(projects: DataFrame, updates: DataFrame) -> DataFrame:
    """Set ``user_name`` of every project whose ``user_id`` has an update
    (``updates``: distinct ``user_id`` with ``user_name``)."""
    u = updates.select("user_id", F.col("user_name").alias("_new"), F.lit(True).alias("_hit"))
    joined = projects.join(u, "user_id", "left")
    return joined.select(
        "project_key",
        F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("user_name")).alias("user_name"),
        "user_id",
        "project_id",
        "poi",
    )


def projects_with_min_points(projects: DataFrame, k: int) -> DataFrame:
    """Projects with at least ``k`` points (null counts as 0), by key."""
    n = F.coalesce(F.size("poi"), F.lit(0))
    sized = projects.select("project_key", "user_name", F.when(F.col("poi").isNull(), 0).otherwise(n).cast("long").alias("n_points"))
    return sized.where(F.col("n_points") >= k).orderBy("project_key")
