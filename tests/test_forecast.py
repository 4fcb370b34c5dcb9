"""The crowd forecast against plain Python and against what happened."""

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from citypulse.operators.forecast import forecast_day, learn_hourly_users
from citypulse.plans import reports
from citypulse.sources.tables import read_table
from tests.helpers import pings_df

DAY = datetime(2029, 4, 8)


def test_forecast_equals_plain_least_squares(spark, sf0001):
    seen, came = defaultdict(lambda: np.zeros((6, 24))), {}
    for r in reports.cell_visitors(spark, sf0001).collect():
        day = (r["hour"] - DAY).days + 6
        if 0 <= day < 6:
            seen[r["lat"], r["lon"]][day, r["hour"].hour] = r["users"]
        elif day == 6:
            came[r["hour"], r["lat"], r["lon"]] = r["users"]

    def figures(days):
        mean = days.mean(axis=0)
        return np.stack([mean, (np.roll(mean, 1) + np.roll(mean, -1)) / 2, np.full(24, mean.mean())], axis=1)

    rows = [(figures(np.delete(days, d, axis=0)), days[d]) for days in seen.values() for d in range(6)]
    known = np.column_stack([np.concatenate([x for x, _ in rows]), np.ones(24 * len(rows))])
    weights = np.linalg.lstsq(known, np.concatenate([y for _, y in rows]), rcond=None)[0]
    want = {}
    for cell, days in seen.items():
        for hour, each in enumerate(figures(days)):
            key = (DAY + timedelta(hours=hour), *cell)
            want[key] = (came.get(key, 0), each[0], max(0, each @ weights[:3] + weights[3]))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in reports.crowd_forecast(spark, sf0001).collect()}
    assert found.keys() == want.keys()
    assert np.allclose([found[key] for key in want], list(want.values()), atol=1e-6)


def test_forecast_beats_the_usual_crowd(spark, sf001):
    def error(column):
        return F.sqrt(F.avg((F.col(column) - F.col("users")) ** 2))

    learned, usual = reports.crowd_forecast(spark, sf001).agg(error("predicted"), error("usual")).first()
    assert learned < 0.98 * usual


def test_later_run_forecasts_from_the_stored_model(spark, sf0001, scratch):
    pings = read_table(spark, sf0001, "pings")
    first = sorted(reports.crowd_forecast(spark, sf0001, out=scratch).collect())
    # Only the forecast day is left, so nothing could be learned again.
    pings.where(F.col("ts") >= DAY).write.parquet(f"{scratch}/later/pings.parquet")
    assert sorted(reports.crowd_forecast(spark, f"{scratch}/later", out=scratch).collect()) == first


def test_forecast_needs_earlier_pings(spark):
    later = pings_df(spark, [("a", DAY + timedelta(hours=1), 44.8, 0.001)])
    assert forecast_day(learn_hourly_users(later, DAY), later, DAY).count() == 0
    one = pings_df(spark, [("a", DAY - timedelta(hours=1), 44.8, 0.001), ("a", DAY, 45.0, 0.001)])
    rows = forecast_day(learn_hourly_users(one, DAY), one, DAY).collect()
    assert len(rows) == 24 and all(r["users"] == 0 and r["lat"] == 44.8 and r["predicted"] >= 0 for r in rows)
