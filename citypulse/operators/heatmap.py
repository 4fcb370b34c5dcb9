"""Heatmaps: ping counts per grid cell per tumbling time window.

Windows of step ``s`` seconds are anchored at the first ping ``t0`` of the
input (or of each group, such as a clock hour), not at the epoch: window ``k``
covers ``[t0 + k*s, t0 + (k+1)*s)`` and exists while ``k*s < limit``.  The
limit is the whole seconds ``d`` from the first to the last ping (so pings at
the very last instant may fall in no window, and a single instant gives none)
or a fixed horizon.

The pings are shuffled once, by blocks of time that hold whole windows of every
step.  Within its block a ping is freed of repeats and counted by the shortest time that
makes up every step, and these counts are summed by ``(step, window, cell)``.  A group such as
an hour has only as many blocks as its pings need, so a result stored by hour has few
files.  The per-group bounds are a tiny table (one row per group) that is broadcast;
whole-input bounds are scalar subqueries, so neither needs a shuffle of the pings.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from math import gcd, lcm

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.grid import DEFAULT_FACTOR, cell_degrees, unpack_x, unpack_y
from citypulse.functions.text import time_key
from citypulse.operators.cleaning import clean_points, hour_of, usable_pings, with_cell

#: Window steps in seconds of every heatmap.
DEFAULT_STEPS = (5, 10, 15)
#: Horizon of the standalone heatmap: four hours from the first ping.
DEFAULT_HORIZON = 4 * 3600
#: Windows generated per task when the windows of a long input are listed.
_WINDOW_BLOCK = 4096
#: About how many pings of a group make one block of time.
_BLOCK_PINGS = 250_000


def _steps_col(steps: Sequence[int]) -> Column:
    return F.explode(F.array(*[F.lit(int(s)).cast("long") for s in steps]))


def time_bounds(pings: DataFrame, by: Sequence[str] = (), *others: Column) -> DataFrame:
    """First and last ping time per group and the whole seconds between, with ``others`` found beside them."""
    grouped = pings.groupBy(*by) if by else pings.groupBy()
    return grouped.agg(F.min("ts").alias("t0"), F.max("ts").alias("t1"), *others).withColumn(
        "duration", F.timestamp_diff("SECOND", F.col("t0"), F.col("t1"))
    )


def hourly_time_bounds(pings: DataFrame) -> DataFrame:
    """:func:`time_bounds` per clock hour of the usable pings (dedupe does
    not change bounds, so none is needed)."""
    return time_bounds(usable_pings(pings).select(hour_of("ts").alias("hour"), "ts"), ["hour"])


def _attach_bounds(
    points: DataFrame, pings_for_bounds: DataFrame, by: Sequence[str], horizon: int | None, unit: int
) -> DataFrame:
    """Attach ``t0``, ``limit`` and the ``length`` of a block, a multiple of ``unit`` seconds, to every point."""
    if by:
        bounds = time_bounds(pings_for_bounds, by, F.count("*").alias("pings"))
        limit = F.lit(int(horizon)).cast("long") if horizon is not None else F.col("duration")
        units = F.floor(F.col("duration") / unit) + 1
        length = F.greatest(F.floor(units * _BLOCK_PINGS / F.col("pings")), F.lit(1)) * unit
        # One row per group (a clock hour or a request): small and bounded by
        # the time span, so it is broadcast instead of shuffling the pings.
        bounds = bounds.select(*by, "t0", limit.alias("limit"), length.alias("length"))
        return points.join(F.broadcast(bounds), list(by))
    t0 = pings_for_bounds.select(F.min("ts")).scalar()
    if horizon is not None:
        limit = F.lit(int(horizon)).cast("long")
    else:
        limit = pings_for_bounds.select(
            F.timestamp_diff("SECOND", F.min("ts"), F.max("ts"))
        ).scalar()
    return points.withColumn("t0", t0).withColumn("limit", limit).withColumn("length", F.lit(unit))


#: Columns that :func:`_in_blocks` adds.
_PLACE = ("block", "t0", "limit")


def _in_blocks(
    pings: DataFrame, bounds_source: DataFrame, steps: Sequence[int], by: Sequence[str], horizon: int | None
) -> DataFrame:
    """Deal rows with ``by..., ts`` by blocks of time that no window crosses."""
    placed = _attach_bounds(pings, bounds_source, by, horizon, lcm(*steps))
    block = F.floor(F.timestamp_diff("SECOND", F.col("t0"), F.col("ts")) / F.col("length"))
    return placed.withColumn("block", block).drop("length").repartition(*by, "block")


def _block_counts(cells: DataFrame, steps: Sequence[int], by: Sequence[str], factor: int) -> DataFrame:
    """Count rows dealt by :func:`_in_blocks`, which need no further shuffle: ``(by..., block, step, window_start, lat, lon, n)``."""
    offset = F.timestamp_diff("SECOND", F.col("t0"), F.col("ts"))
    weight = F.col("n") if "n" in cells.columns else F.lit(1).cast("long")
    # Windows of every step are made up of whole units.
    unit = gcd(*steps)
    units = cells.select(*by, *_PLACE, "cell", weight.alias("n"), F.floor(offset / unit).alias("unit")).where(F.col("unit") >= 0)
    units = units.groupBy(*by, *_PLACE, "unit", "cell").agg(F.sum("n").alias("n"))
    k = F.floor(F.col("unit") * unit / F.col("step")).cast("long")
    bucketed = units.withColumn("step", _steps_col(steps)).withColumn("k", k).where(F.col("k") * F.col("step") < F.col("limit"))
    counted = bucketed.groupBy(*by, "block", "step", "k", "cell", "t0").agg(F.sum("n").alias("n"))
    return counted.select(
        *by,
        "block",
        "step",
        F.timestamp_add("SECOND", F.col("k") * F.col("step"), F.col("t0")).alias("window_start"),
        cell_degrees(unpack_y("cell"), factor).alias("lat"),
        cell_degrees(unpack_x("cell"), factor).alias("lon"),
        "n",
    )


def window_counts(
    cells: DataFrame,
    bounds_source: DataFrame,
    steps: Sequence[int] = DEFAULT_STEPS,
    by: Sequence[str] = (),
    horizon: int | None = None,
    factor: int = DEFAULT_FACTOR,
) -> DataFrame:
    """Count pings per ``(by..., step, window_start, cell)``.

    ``cells`` holds ``by..., ts, cell``, and ``n`` where a row stands for several
    pings; ``bounds_source`` holds ``by..., ts`` and defines ``t0`` and ``d`` of each group.
    """
    return _block_counts(_in_blocks(cells, bounds_source, steps, by, horizon), steps, by, factor).drop("block")


def heatmap(
    pings: DataFrame,
    steps: Sequence[int] = DEFAULT_STEPS,
    factor: int = DEFAULT_FACTOR,
    by_hour: bool = False,
    horizon: int | None = None,
    span: tuple[datetime | None, datetime | None] = (None, None),
) -> DataFrame:
    """Heatmap of the ping feed: ``(step, window_start, lat, lon, n)``, with a
    leading ``hour`` column when ``by_hour`` (windows then anchor at each clock
    hour's first ping).  ``horizon`` replaces the data's extent with a fixed
    number of seconds from the first ping.  Empty windows give no rows.

    Only pings from the first to before the second time of ``span`` are counted, but
    windows stay anchored at the first ping of all."""
    return _heatmap_blocks(pings, steps, factor, by_hour, horizon, span).drop("block")


def _heatmap_blocks(
    pings: DataFrame,
    steps: Sequence[int],
    factor: int,
    by_hour: bool,
    horizon: int | None,
    span: tuple[datetime | None, datetime | None] = (None, None),
    clean: bool = False,
) -> DataFrame:
    """:func:`heatmap` with the ``block`` by which its rows are partitioned.  ``clean`` pings have no repeats."""
    bounds_source = usable_pings(pings).select("ts")
    start, end = span
    if start is not None:
        pings = pings.where(F.col("ts") >= F.lit(start))
    if end is not None:
        pings = pings.where(F.col("ts") < F.lit(end))
    if horizon is not None and not by_hour:
        end = bounds_source.select(F.timestamp_add("SECOND", F.lit(int(horizon)), F.min("ts"))).scalar()
        pings = pings.where(F.col("ts") < end)
    points = usable_pings(pings)
    by: list[str] = []
    if by_hour:
        points = points.withColumn("hour", hour_of("ts"))
        bounds_source = bounds_source.withColumn("hour", hour_of("ts"))
        by = ["hour"]
    if clean:
        cells = _in_blocks(with_cell(points, factor).select(*by, "ts", "cell"), bounds_source, steps, by, horizon)
    else:
        points = points.select(*by, "user_id", "ts", "lat", "lon", "ingest_ts")
        dealt = _in_blocks(points, bounds_source, steps, by, horizon)
        cells = with_cell(clean_points(dealt, [*by, *_PLACE]), factor)
    return _block_counts(cells, steps, by, factor)


def window_grid(bounds: DataFrame, steps: Sequence[int] = DEFAULT_STEPS, by: Sequence[str] = ()) -> DataFrame:
    """Every window ``k`` with ``k*step < duration`` of each bounds row, as
    ``(by..., step, window_start)``.

    Windows are listed in blocks: a first explode makes one row per block of
    windows, which are spread over tasks before each block is expanded, so a
    long input's windows are not generated by one task.
    """
    per_step = bounds.where(F.col("duration") > 0).select(*by, "t0", "duration", _steps_col(steps).alias("step"))
    n_windows = F.floor((F.col("duration") + F.col("step") - 1) / F.col("step")).cast("long")
    blocks = per_step.withColumn("nw", n_windows).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("nw") - 1) / _WINDOW_BLOCK).cast("long")))
    )
    if not by:
        blocks = blocks.repartition("step", "block")
    first = F.col("block") * _WINDOW_BLOCK
    last = F.least(F.col("nw") - 1, first + (_WINDOW_BLOCK - 1))
    windows = blocks.withColumn("k", F.explode(F.sequence(first, last)))
    return windows.select(
        *by, "step", F.timestamp_add("SECOND", F.col("k") * F.col("step"), F.col("t0")).alias("window_start")
    )


def _bounds(pings: DataFrame, by_hour: bool, horizon: int | None = None) -> tuple[DataFrame, list[str]]:
    src = usable_pings(pings).select("ts")
    by = ["hour"] if by_hour else []
    bounds = time_bounds(src.withColumn("hour", hour_of("ts")) if by_hour else src, by)
    if horizon is not None:
        bounds = bounds.where("t0 is not null").withColumn("duration", F.lit(int(horizon)).cast("long"))
    return bounds, by


def dense_windows(
    pings: DataFrame, steps: Sequence[int] = DEFAULT_STEPS, factor: int = DEFAULT_FACTOR, by_hour: bool = False
) -> DataFrame:
    """Every window, empty ones included: ``(step, window_start, cells, n)``."""
    bounds, by = _bounds(pings, by_hour)
    counts = heatmap(pings, steps, factor, by_hour=by_hour)
    per_window = counts.groupBy(*by, "step", "window_start").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("n").alias("n")
    )
    grid = window_grid(bounds, steps, by)
    return grid.join(per_window, [*by, "step", "window_start"], "left").select(
        *by,
        "step",
        "window_start",
        F.coalesce("cells", F.lit(0)).cast("long").alias("cells"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


FRAME_CELL = "array<struct<a:double,c:long,o:double>>"


def frame_id(step: Column | str, window_start: Column | str) -> Column:
    """``<step>s<window start>``, seconds omitted when zero."""
    s = F.col(step) if isinstance(step, str) else step
    return F.concat(s.cast("string"), F.lit("s"), time_key(window_start))


def frame_cells(
    pings: DataFrame,
    steps: Sequence[int] = DEFAULT_STEPS,
    factor: int = DEFAULT_FACTOR,
    by_hour: bool = False,
    horizon: int | None = None,
    counts: DataFrame | None = None,
    clean: bool = False,
) -> DataFrame:
    """One row per window, empty ones included: ``(by..., step, window_start,
    data)`` where ``data`` lists the window's cells as ``struct(a, c, o)``
    (latitude, count, longitude) sorted by ``(a, o)``.  ``counts`` may hold what
    :func:`heatmap` has already found for the same pings.  ``clean`` pings have no repeats."""
    bounds, by = _bounds(pings, by_hour, horizon)
    if counts is None:
        counts = _heatmap_blocks(pings, steps, factor, by_hour, horizon, clean=clean)
    # A window lies in one block, so grouping by both moves no rows.
    block = [c for c in counts.columns if c == "block"]
    packed = counts.groupBy(*by, *block, "step", "window_start").agg(
        F.sort_array(F.collect_list(F.struct(F.col("lat").alias("a"), F.col("lon").alias("o"), F.col("n").alias("c")))).alias(
            "_cells"
        )
    )
    grid = window_grid(bounds, steps, by)
    framed = grid.join(packed.drop(*block), [*by, "step", "window_start"], "left")
    data = F.transform(
        F.coalesce(F.col("_cells"), F.array().cast("array<struct<a:double,o:double,c:long>>")),
        lambda e: F.struct(e["a"].alias("a"), e["c"].alias("c"), e["o"].alias("o")),
    )
    return framed.select(*by, "step", "window_start", data.alias("data"))


def heatmap_frames(
    pings: DataFrame,
    steps: Sequence[int] = DEFAULT_STEPS,
    factor: int = DEFAULT_FACTOR,
    by_hour: bool = False,
    horizon: int | None = None,
    counts: DataFrame | None = None,
    clean: bool = False,
) -> DataFrame:
    """One JSON frame per window: ``id = <step>s<window start>`` and
    ``data = {"data":[{"a":lat,"c":n,"o":lon},...]}`` (``{"data":[]}`` when
    the window is empty).  ``counts`` and ``clean`` as in :func:`frame_cells`."""
    frames = frame_cells(pings, steps, factor, by_hour, horizon, counts, clean)
    by = ["hour"] if by_hour else []
    return frames.select(
        *by, frame_id("step", "window_start").alias("id"), F.to_json(F.struct(F.col("data").alias("data"))).alias("data")
    )


def frame_documents(
    pings: DataFrame, steps: Sequence[int] = DEFAULT_STEPS, factor: int = DEFAULT_FACTOR, by_hour: bool = True
) -> DataFrame:
    """Frames as documents for a document store: ``(_id, data)`` with
    ``data`` the array of ``struct(a, c, o)``."""
    frames = frame_cells(pings, steps, factor, by_hour)
    return frames.select(frame_id("step", "window_start").alias("_id"), "data")


def unpack_frames(frames: DataFrame) -> DataFrame:
    """Stored JSON frames ``(id, data)`` back to ``(id, lat, lon, n)``; a frame
    with no cells gives one row of nulls."""
    parsed = frames.select("id", F.from_json("data", f"struct<data:{FRAME_CELL}>")["data"].alias("cells"))
    return parsed.select("id", F.explode_outer("cells").alias("cell")).select(
        "id", F.col("cell.a").alias("lat"), F.col("cell.o").alias("lon"), F.col("cell.c").alias("n")
    )


def span_of_ids(lo: str, hi: str, step: int) -> tuple[datetime | None, datetime | None] | None:
    """Times that hold the windows of ``step`` with ``lo <= id <= hi``, to the minute: the start, and the
    end of the last window.  None stands for no bound, and for the whole if no id fits.

    Within a step, ids sort as their times do."""
    prefix = f"{step}s"
    if not (lo <= prefix or lo.startswith(prefix)) or hi < prefix:
        return None
    first, last = (_minute_of(bound[len(prefix) :]) if bound.startswith(prefix) else None for bound in (lo, hi))
    return first, last and last + timedelta(seconds=60 + step)


def _minute_of(time_text: str) -> datetime | None:
    """The minute that a whole time starts with; None for part of a time and other text."""
    try:
        minute = datetime.fromisoformat(time_text[:16])
    except ValueError:
        return None
    return minute if minute.isoformat(timespec="minutes") == time_text[:16] else None


def frames_of_ids(pings: DataFrame, lo: str, hi: str, steps: Sequence[int] = DEFAULT_STEPS) -> DataFrame:
    """:func:`frame_documents` of the whole input whose id lies in the closed range ``[lo, hi]``.

    Only pings of windows that can lie in the range are counted."""
    spans = {step: span for step in steps if (span := span_of_ids(lo, hi, step)) is not None}
    # Without any fitting step, one is built over and then filtered to nothing.
    parts = [
        frame_cells(pings, [step], counts=heatmap(pings, [step], span=span)) for step, span in (spans or {steps[0]: (None, None)}).items()
    ]
    documents = reduce(DataFrame.unionByName, parts).select(frame_id("step", "window_start").alias("_id"), "data")
    return documents_in_id_range(documents, lo, hi)


def documents_in_id_range(documents: DataFrame, lo: str, hi: str, column: str = "_id") -> DataFrame:
    """Documents whose id lies in the closed range ``[lo, hi]`` (string order)."""
    return documents.where(F.col(column).between(F.lit(lo), F.lit(hi)))
