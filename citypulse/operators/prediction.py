"""Next-cell prediction from a user's last two cells.

The model holds, for each pair of last cells and for each last cell alone,
where users most often went next.  A pair has to be seen a few times to be
trusted; otherwise the last cell decides, and for a cell never left before, the
guess is that the user returns to the cell before it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.grid import DEFAULT_FACTOR
from citypulse.functions.text import ntz_seconds
from citypulse.operators.trajectory import moves
from citypulse.session import reliable_checkpoint

#: Moves a pair of cells needs before it decides.
TRUSTED = 5
#: Share of the observed time that trains the model.
TRAINING_SHARE = 0.8


def with_cell_before(found: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Add ``before`` to moves: the cell the user was in before ``prev_cell``,
    null for a user's first move.

    It is the ``prev_cell`` of the user's previous move.  Windows run per user
    and day; a day's first move takes it from the last earlier day with moves."""
    rows = found.withColumn("_day", F.floor(ntz_seconds("ts") / bucket_seconds))
    in_day = Window.partitionBy("user_id", "_day").orderBy("ts")
    per_user = Window.partitionBy("user_id").orderBy("_day")
    last = rows.groupBy("user_id", "_day").agg(F.max_by("prev_cell", "ts").alias("_last"))
    carried = last.select("user_id", "_day", F.lag("_last").over(per_user).alias("_carried"))
    before = F.coalesce(F.lag("prev_cell").over(in_day), F.col("_carried"))
    return rows.join(carried, ["user_id", "_day"]).withColumn("before", before).select(*found.columns, "before")


def fit_next_cell(train_moves: DataFrame, *last_cells: str) -> DataFrame:
    """``(<last_cells>, predicted, total)``: the most frequent next cell after
    ``last_cells`` (ties to the least) and the moves seen."""
    counts = train_moves.groupBy(*last_cells, "cell").agg(F.count(F.lit(1)).alias("n"))
    best = F.max_by("cell", F.struct("n", -F.col("cell")))
    return counts.groupBy(*last_cells).agg(best.alias("predicted"), F.sum("n").alias("total"))


def predict(found: DataFrame, train_moves: DataFrame) -> DataFrame:
    """Add ``predicted`` to moves, null where nothing is known of the user or the cell."""
    pairs = fit_next_cell(train_moves.where("before is not null"), "before", "prev_cell")
    pairs = pairs.where(F.col("total") >= TRUSTED).select("before", "prev_cell", F.col("predicted").alias("_by_pair"))
    cells = fit_next_cell(train_moves, "prev_cell").select("prev_cell", F.col("predicted").alias("_by_cell"))
    known = found.join(pairs, ["before", "prev_cell"], "left").join(cells, "prev_cell", "left")
    return known.select(*found.columns, F.coalesce("_by_pair", "_by_cell", "before").alias("predicted"))


def next_cell_report(pings: DataFrame, split: datetime | None = None, factor: int = DEFAULT_FACTOR) -> DataFrame:
    """Train on moves before ``split`` and score both periods: ``(period, moves, covered, correct,
    accuracy, return_accuracy)``, the last being what always guessing a return would score.

    By default the first four fifths of the time between the first and last move train."""
    every = reliable_checkpoint(with_cell_before(moves(pings, factor)))
    first, last = every.agg(F.min("ts"), F.max("ts")).first()
    if split is None and first is not None:
        split = first + (last - first) * TRAINING_SHARE
    training = F.col("ts") < F.lit(split).cast("timestamp_ntz")
    scored = predict(every, every.where(training)).withColumn("period", F.when(training, "train").otherwise("test"))
    hit = F.count(F.when(F.col("predicted") == F.col("cell"), 1))
    returned = F.count(F.when(F.col("before") == F.col("cell"), 1))
    return scored.groupBy("period").agg(
        F.count(F.lit(1)).alias("moves"),
        F.count("predicted").alias("covered"),
        hit.alias("correct"),
        (hit / F.count(F.lit(1))).alias("accuracy"),
        (returned / F.count(F.lit(1))).alias("return_accuracy"),
    )
