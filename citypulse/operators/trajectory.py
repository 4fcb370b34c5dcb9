"""Per-user movement: trajectories, first-visit cell orders, baskets and
cell-to-cell transitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.grid import DEFAULT_FACTOR, cell_degrees, coords_of, unpack_x, unpack_y
from citypulse.functions.text import ntz_seconds
from citypulse.operators.cleaning import clean_points, with_cell
from citypulse.operators.ordering import with_running_number
from citypulse.session import scratch_table


def cell_points(pings: DataFrame, factor: int = DEFAULT_FACTOR) -> DataFrame:
    """Clean pings with their cell: ``user_id, ts, lat, lon, y, x, cell``."""
    return with_cell(clean_points(pings), factor)


def trajectories(pings: DataFrame, factor: int = DEFAULT_FACTOR) -> DataFrame:
    """One row per user: all of its pings in time order with their cell
    degrees, and their number.  There is no split into trips.

    A user's points form one array value, so its size is bounded by that
    user's pings; for very long inputs, group by day first or use the long
    form of :func:`cell_points`.
    """
    pts = cell_points(pings, factor)
    point = F.struct(
        "ts",
        "lat",
        "lon",
        cell_degrees("y", factor).alias("cell_lat"),
        cell_degrees("x", factor).alias("cell_lon"),
    )
    return pts.groupBy("user_id").agg(
        F.sort_array(F.collect_list(point)).alias("points"), F.count(F.lit(1)).alias("n")
    )


#: Points of a full trajectory piece.
PIECE_SIZE = 1000


def trajectory_pieces(pings: DataFrame, size: int = PIECE_SIZE, factor: int = DEFAULT_FACTOR) -> DataFrame:
    """Each user's trajectory in numbered pieces of ``size`` points: ``(user_id, piece, points, n)``.

    Joined in order, a user's pieces are the row of :func:`trajectories`; only the last can be
    shorter.  A user's pings are numbered by several tasks, so no task holds them all."""
    numbered = with_running_number(cell_points(pings, factor), ["user_id"], ["ts"])
    point = F.struct("ts", "lat", "lon", cell_degrees("y", factor).alias("cell_lat"), cell_degrees("x", factor).alias("cell_lon"))
    piece = (F.floor((F.col("number") - 1) / size) + 1).alias("piece")
    return numbered.groupBy("user_id", piece).agg(F.sort_array(F.collect_list(point)).alias("points"), F.count("*").alias("n"))


def first_visits(pings: DataFrame, factor: int = DEFAULT_FACTOR, by: Sequence[str] = ()) -> DataFrame:
    """Earliest time of each ``(by..., user_id, cell)``; reduced map-side, so
    a user with very many pings collapses to its few distinct cells."""
    return cell_points(pings, factor).groupBy(*by, "user_id", "cell").agg(F.min("ts").alias("first_ts"))


def visited_cells(pings: DataFrame, factor: int = DEFAULT_FACTOR) -> DataFrame:
    """Each user's distinct cells in order of first visit (all revisits go:
    visits B, A, B, C give [B, A, C])."""
    firsts = first_visits(pings, factor)
    ordered = firsts.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("first_ts", "cell"))).alias("_v"))
    return ordered.select(
        "user_id",
        F.transform(
            "_v",
            lambda e: F.struct(
                cell_degrees(unpack_y(e["cell"]), factor).alias("latitude"),
                cell_degrees(unpack_x(e["cell"]), factor).alias("longitude"),
            ),
        ).alias("items"),
    )


def cell_sequences(pings: DataFrame, factor: int = DEFAULT_FACTOR) -> DataFrame:
    """Each user's first-visit order as packed cells: ``(user_id, cells)``."""
    firsts = first_visits(pings, factor)
    return firsts.groupBy("user_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("first_ts", "cell"))), lambda e: e["cell"]).alias("cells")
    )


def baskets(pings: DataFrame, factor: int = DEFAULT_FACTOR, by: Sequence[str] = ()) -> DataFrame:
    """One basket per user: its distinct packed cells, sorted."""
    return baskets_of(cell_points(pings, factor), by)


def baskets_of(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One basket per ``(by..., user_id)`` of cell points: distinct cells.

    ``collect_set`` is combined map-side, so a user with very many pings
    contributes only its distinct cells to the shuffle."""
    return points.groupBy(*by, "user_id").agg(F.array_sort(F.collect_set("cell")).alias("items"))


def moves(pings: DataFrame, factor: int = DEFAULT_FACTOR, bucket_seconds: int = 300) -> DataFrame:
    """Consecutive pings of a user (in time order) that lie in different
    cells: ``(user_id, ts, prev_cell, cell)``, ``ts`` being the arrival ping.

    Finding each ping's predecessor with a window over the whole user would
    put every ping of a very active user into one task.  Instead the window
    runs per ``(user, time bucket)`` -- at most one ping per second after
    cleaning, so a bucket is small; the first ping of a bucket takes its
    predecessor from the last ping of the user's previous non-empty bucket,
    found with a window over the per-bucket summary (one row per bucket).
    """
    pts = cell_points(pings, factor).select(
        "user_id", "ts", "cell", F.floor(ntz_seconds("ts") / bucket_seconds).alias("bucket")
    )
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("ts")
    with_prev = pts.withColumn("prev_cell", F.lag("cell").over(in_bucket))
    summary = pts.groupBy("user_id", "bucket").agg(F.max_by("cell", "ts").alias("last_cell"))
    per_user = Window.partitionBy("user_id").orderBy("bucket")
    carried = summary.select("user_id", "bucket", F.lag("last_cell").over(per_user).alias("carry_cell"))
    firsts = with_prev.where(F.col("prev_cell").isNull()).drop("prev_cell").join(carried, ["user_id", "bucket"])
    linked = with_prev.where(F.col("prev_cell").isNotNull()).unionByName(
        firsts.select("user_id", "ts", "cell", "bucket", F.col("carry_cell").alias("prev_cell"))
    )
    return linked.where(F.col("prev_cell").isNotNull() & (F.col("prev_cell") != F.col("cell"))).select(
        "user_id", "ts", "prev_cell", "cell"
    )


def transitions(pings: DataFrame, factor: int = DEFAULT_FACTOR, bucket_seconds: int = 300) -> DataFrame:
    """Movement flows: :func:`moves` counted per ``(from, to)`` cell pair,
    with the distinct users making them."""
    flows = moves(pings, factor, bucket_seconds).groupBy("prev_cell", "cell").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("users")
    )
    return flows.select(
        cell_degrees(unpack_y("prev_cell"), factor).alias("from_lat"),
        cell_degrees(unpack_x("prev_cell"), factor).alias("from_lon"),
        cell_degrees(unpack_y("cell"), factor).alias("to_lat"),
        cell_degrees(unpack_x("cell"), factor).alias("to_lon"),
        "n",
        "users",
    )


__all__ = [
    "baskets",
    "baskets_of",
    "cell_points",
    "cell_sequences",
    "coords_of",
    "first_visits",
    "moves",
    "trajectories",
    "transitions",
    "visited_cells",
]


def stays(
    pings: DataFrame, factor: int = DEFAULT_FACTOR, max_gap_s: int = 300, bucket_seconds: int = 300
) -> DataFrame:
    """Stays: maximal runs of a user's consecutive clean pings (in time order)
    in one cell, with no gap longer than ``max_gap_s`` between neighbours.

    Returns ``(user_id, cell, start_ts, end_ts, pings)``.  A ping starts a
    stay when it is the user's first, its cell differs from the previous
    ping's, or the previous ping is more than ``max_gap_s`` earlier.  Every
    ping then belongs to the stay of the latest start at or before it.

    Both steps look back along a user's pings, which a window over the whole
    user would do in one task.  Here windows run per ``(user, time bucket)``
    (at most one ping per second, so a bucket is small), and what a bucket
    needs from before it -- the previous ping, the latest start -- comes from
    a window over one summary row per user and bucket.  The final count per
    stay is combined map-side, so one very long stay does not skew it.
    """
    # Read by four branches below: computed once (dedupe included) and
    # stored in the shared checkpoint folder.
    pts = scratch_table(
        cell_points(pings, factor).select(
            "user_id", "ts", "cell", F.floor(ntz_seconds("ts") / bucket_seconds).alias("bucket")
        ),
        "points-of-stays",
    )
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("ts")
    per_user = Window.partitionBy("user_id").orderBy("bucket")
    last = pts.groupBy("user_id", "bucket").agg(F.max_by(F.struct("ts", "cell"), "ts").alias("_last"))
    carry = last.select("user_id", "bucket", F.lag("_last").over(per_user).alias("_carry"))
    prev = F.coalesce(F.lag(F.struct("ts", "cell")).over(in_bucket), F.col("_carry"))
    linked = pts.join(carry, ["user_id", "bucket"]).withColumn("_prev", prev)
    gap = ntz_seconds("ts") - ntz_seconds(F.col("_prev.ts"))
    starts = linked.withColumn(
        "_start",
        F.when(
            F.col("_prev").isNull() | (F.col("_prev.cell") != F.col("cell")) | (gap > F.lit(int(max_gap_s))),
            F.col("ts"),
        ),
    ).select("user_id", "ts", "cell", "bucket", "_start")
    up_to_here = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_bucket = per_user.rowsBetween(Window.unboundedPreceding, -1)
    bucket_starts = starts.groupBy("user_id", "bucket").agg(F.max("_start").alias("_bstart"))
    carried = bucket_starts.select("user_id", "bucket", F.max("_bstart").over(before_bucket).alias("_cstart"))
    owned = starts.join(carried, ["user_id", "bucket"]).select(
        "user_id", "ts", "cell", F.coalesce(F.max("_start").over(up_to_here), F.col("_cstart")).alias("start_ts")
    )
    return owned.groupBy("user_id", "start_ts").agg(
        F.min("cell").alias("cell"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("pings")
    ).select("user_id", "cell", "start_ts", "end_ts", "pings")
