"""Forecasts of how many people will be in each grid cell, hour by hour.

The mean of the same hour on earlier days is a noisy forecast, since most cells see few people.
The model weighs it against calmer figures: the hours next to it and the cell's whole day.  The
weights are learned by leaving out each day in turn and forecasting it from the others.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.grid import DEFAULT_FACTOR
from citypulse.operators.cleaning import filter_time
from citypulse.operators.reports import cell_visitors
from citypulse.session import scratch_table

#: Days before the forecast that the model learns from.
LEARNING_DAYS = 6
#: Expected people per cell and hour of the day: their plain mean and the forecast.
HOURLY_MODEL = "lat double, lon double, hour_of_day int, usual double, predicted double"
_FIGURES = ["same_hour", "next_hours", "whole_day"]


def _figures(hour: Column, days: int, day: Column | None = None) -> list[Column]:
    """Mean users of a cell in the same hour, the hours beside it and any hour, over all days or all but ``day``."""
    before, after = F.pmod(hour + 23, F.lit(24)), F.pmod(hour + 1, F.lit(24))

    def total(at: Column) -> Column:
        every = F.get("by_hour", at)
        return every if day is None else every - F.get("seen", day * 24 + at)

    whole = F.col("total") if day is None else F.col("total") - F.get("by_day", day)
    rest = days if day is None else days - 1
    means = total(hour) / rest, (total(before) + total(after)) / (2 * rest), whole / (24 * rest)
    return [mean.alias(name) for mean, name in zip(means, _FIGURES, strict=True)]


def users_by_hour(visitors: DataFrame, start: datetime, days: int) -> DataFrame:
    """One row per cell: ``seen`` holds its users in each clock hour from ``start``, zeros included, and ``by_hour``,
    ``by_day`` and ``total`` their sums per hour of the day, per day and over all."""
    slot = F.timestamp_diff("HOUR", F.lit(start).cast("timestamp_ntz"), F.col("hour")).cast("int")
    # At most one entry per hour of the learning days.
    counts = visitors.groupBy("lat", "lon").agg(F.map_from_entries(F.collect_list(F.struct(slot, "users"))).alias("known"))
    slots = F.sequence(F.lit(0), F.lit(24 * days - 1))
    seen = counts.select("lat", "lon", F.transform(slots, lambda at: F.coalesce(F.col("known")[at], F.lit(0)).cast("double")).alias("seen"))

    def added(each: Column) -> Column:
        return F.aggregate(each, F.lit(0.0), lambda total, users: total + users)

    def of_hour(hour: Column) -> Column:
        return added(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda day: F.get("seen", day * 24 + hour)))

    return seen.select(
        "*",
        F.transform(F.sequence(F.lit(0), F.lit(23)), of_hour).alias("by_hour"),
        F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda day: added(F.slice("seen", day * 24 + 1, 24))).alias("by_day"),
        added(F.col("seen")).alias("total"),
    )


def learn_hourly_users(pings: DataFrame, day: datetime, days: int = LEARNING_DAYS, factor: int = DEFAULT_FACTOR) -> DataFrame:
    """The expected users of every cell and hour of ``day``, learned from the ``days`` (two or more) before: :data:`HOURLY_MODEL`.

    Cells without pings in that time have no rows."""
    start = day - timedelta(days=days)
    cells = scratch_table(users_by_hour(cell_visitors(filter_time(pings, start, day), factor), start, days), "users-by-hour")
    at = cells.select("*", F.posexplode("seen").alias("slot", "users"))
    hour, left_out = F.col("slot") % 24, F.floor(F.col("slot") / 24).cast("int")
    vectors = VectorAssembler(inputCols=_FIGURES, outputCol="figures")
    expected = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    expected = expected.select("lat", "lon", "hour_of_day", *_figures(F.col("hour_of_day"), days))
    if cells.isEmpty():
        predicted = F.col("same_hour")
    else:
        learner = LinearRegression(featuresCol="figures", labelCol="users", predictionCol="predicted")
        model = learner.fit(vectors.transform(at.select("users", *_figures(hour, days, left_out))))
        parts = [F.lit(float(weight)) * F.col(name) for weight, name in zip(model.coefficients, _FIGURES, strict=True)]
        predicted = sum(parts, F.lit(float(model.intercept)))
    # Nobody can be in a place less than zero times.
    return expected.select("lat", "lon", "hour_of_day", F.col("same_hour").alias("usual"), F.greatest(predicted, F.lit(0.0)).alias("predicted"))


def forecast_day(model: DataFrame, pings: DataFrame, day: datetime, factor: int = DEFAULT_FACTOR) -> DataFrame:
    """``(hour, lat, lon, users, usual, predicted)`` for every clock hour of ``day`` and cell of ``model``; ``users``
    are those who came, 0 where nobody did."""
    came = cell_visitors(filter_time(pings, day, day + timedelta(days=1)), factor).select("hour", "lat", "lon", "users")
    hour = F.timestamp_add("HOUR", F.col("hour_of_day"), F.lit(day).cast("timestamp_ntz"))
    rows = model.withColumn("hour", hour).join(came, ["hour", "lat", "lon"], "left")
    return rows.select("hour", "lat", "lon", F.coalesce("users", F.lit(0)).cast("long").alias("users"), "usual", "predicted")
