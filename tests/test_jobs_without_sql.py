"""Jobs whose result no SQL statement states: graph groupings and frequent
routes against brute force on small built rows, estimates against exact
counts, and the next-cell model on held-out moves."""

from __future__ import annotations

import itertools
import math
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from citypulse.operators import mining as mn
from citypulse.plans import reports as report_jobs
from citypulse.sources.tables import SCHEMAS

T0 = datetime(2029, 4, 3, 8, 0, 0)


def _pings(spark, rows):
    """Rows of ``(user_id, seconds after T0, lat, lon)``; ingest one second later."""
    full = [
        (u, None if s is None else T0 + timedelta(seconds=s), lat, lon, 5.0, T0 + timedelta(seconds=(s or 0) + 1))
        for u, s, lat, lon in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["pings"])


def _index(v, f=1000):
    s = v * f
    lo = math.floor(s)
    return lo + (1 if s - lo >= 0.5 else 0)


class _Groups:
    def __init__(self):
        self.parent = {}

    def find(self, a):
        self.parent.setdefault(a, a)
        while self.parent[a] != a:
            self.parent[a] = self.parent[self.parent[a]]
            a = self.parent[a]
        return a

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            lo, hi = sorted([ra, rb])
            self.parent[hi] = lo


def _clean(rows):
    """Brute-force cleaning: usable rows, one per (user, second), last wins
    (all built rows share the ingest delay, so greatest lat, then lon)."""
    best = {}
    for u, s, lat, lon in rows:
        if s is None or lat is None or lon is None or not (math.isfinite(lat) and math.isfinite(lon)):
            continue
        key = (u, s)
        if key not in best or (lat, lon) > best[key]:
            best[key] = (lat, lon)
    return [(u, s, lat, lon) for (u, s), (lat, lon) in best.items()]


# Odd rows on purpose: a trailing-space id, a NaN latitude, a missing time, a
# repeated second with other coordinates and a user who is alone.
COVISIT_ROWS = [
    ("00000001", 10, 44.8001, 0.0001),
    ("00000002", 20, 44.8001, 0.0002),  # same cell, same hour as 00000001
    ("00000002", 3700, 44.9001, 0.1001),
    ("00000003", 3800, 44.9002, 0.1002),  # same cell as 00000002 an hour later
    ("00000003", 7300, 44.8001, 0.0001),  # 00000001's cell, but another hour
    ("00000001 ", 15, 44.8001, 0.0001),  # another user: the id has a space
    ("00000004", 30, float("nan"), 0.0001),
    ("00000004", None, 44.8001, 0.0001),
    ("00000005", 40, 44.8001, 0.0001),
    ("00000005", 40, 44.7001, -0.0001),  # repeat of the second: greater lat wins
    ("00000006", 50, 45.5, 1.5),
]


def _hotspot_rows():
    rows = []
    # Busy cells (3+ pings) forming two regions that touch diagonally inside
    # each, plus a cell just below the threshold, across longitude 0.
    layout = {
        (44800, -1): 3,
        (44801, 0): 4,
        (44802, 1): 3,
        (44810, 5): 5,
        (44810, 6): 3,
        (44812, 6): 3,  # two rows up: not touching the pair
        (44805, 3): 2,  # below the threshold
    }
    user = 0
    for (y, x), n in layout.items():
        for i in range(n):
            user += 1
            rows.append((f"{user:08d}", i, y / 1000, x / 1000))
    rows.append(("99999999", 1, None, None))
    return rows


def _subsequences(seq, max_len):
    found = set()
    for n in range(1, max_len + 1):
        for idx in itertools.combinations(range(len(seq)), n):
            found.add(tuple(seq[i] for i in idx))
    return found


@pytest.mark.parametrize("support,max_len", [(0.5, 3), (0.3, 4), (1.0, 2)])
def test_frequent_sequences_match_brute_force(spark, support, max_len):
    sequences = [
        [1, 2, 3, 4],
        [2, 1, 3, 4],
        [1, 3, 4],
        [4, 3, 2, 1],
        [1],
        [],
        [5, 1, 2, 4, 3],
    ]
    df = spark.createDataFrame([(s,) for s in sequences], "cells array<long>")
    got = {tuple(r["sequence"]): r["freq"] for r in mn.frequent_sequences(df, support, max_len).collect()}
    need = math.ceil(support * len(sequences))
    counts = {}
    for s in sequences:
        for sub in _subsequences(s, max_len):
            counts[sub] = counts.get(sub, 0) + 1
    want = {k: v for k, v in counts.items() if v >= need}
    assert got == want


@pytest.fixture(scope="module")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_visitors_have_exact_rows_and_bounded_error(spark, medium):
    exact = report_jobs.cell_visitors(spark, medium).select("hour", "lat", "lon", "users")
    approx = report_jobs.approx_cell_visitors(spark, medium)
    joined = exact.join(approx, ["hour", "lat", "lon"], "full_outer")
    assert joined.where(F.col("users").isNull() | F.col("users_est").isNull()).count() == 0
    err = F.abs(F.col("users_est") - F.col("users"))
    bad = joined.where(
        F.when(F.col("users") < 10, err > 1).otherwise(err > F.col("users") * F.lit(0.1))
    )
    assert bad.count() == 0


def test_next_cell_model_scores_held_out_moves(spark, medium):
    report = {r["period"]: r for r in report_jobs.next_cell_predictor(spark, medium).collect()}
    assert set(report) == {"train", "test"}
    for r in report.values():
        assert r["moves"] > 0
        assert 0 <= r["correct"] <= r["covered"] <= r["moves"]
    # Most moves return to the cell before the last, so the model must beat guessing just that.
    assert report["test"]["accuracy"] > report["test"]["return_accuracy"] + 0.05


# Odd rows on purpose: a gap just over five minutes, a stay crossing bucket
# edges, a return to an earlier cell, a repeated second, a NaN latitude and a
# trailing-space id.
STAY_ROWS = [
    ("00000001", 0, 44.8001, 0.0001),
    ("00000001", 100, 44.8002, 0.0002),
    ("00000001", 290, 44.8001, 0.0001),
    ("00000001", 310, 44.8003, 0.0001),  # crosses into the next 5-minute bucket
    ("00000001", 611, 44.8001, 0.0001),  # 301 s after the previous ping: a new stay
    ("00000001", 700, 44.8101, 0.0101),  # another cell
    ("00000001", 701, 44.8101, 0.0101),
    ("00000001", 701, 44.8001, 0.0001),  # same second: the greater latitude wins
    ("00000001", 900, 44.8001, 0.0001),  # back to the first cell
    ("00000001", 950, float("nan"), 0.0001),
    ("00000001 ", 5, 44.8001, 0.0001),
    ("00000002", 3000, 44.9, 0.1),
]


def _brute_stays(rows, max_gap=300):
    clean = sorted(_clean(rows))
    out = []
    for (user, s, lat, lon) in clean:
        cell = (_index(lat), _index(lon))
        last = out[-1] if out else None
        if last and last[0] == user and last[1] == cell and s - last[3] <= max_gap:
            last[3] = s
            last[4] += 1
        else:
            out.append([user, cell, s, s, 1])
    return {(u, c, a, b, n) for u, c, a, b, n in out}


def test_stays_match_brute_force(spark):
    from citypulse.operators.trajectory import stays

    got = {
        (r["user_id"], (r["cell"] >> 32, (r["cell"] & 0xFFFFFFFF) - 2**31),
         int((r["start_ts"] - T0).total_seconds()), int((r["end_ts"] - T0).total_seconds()), r["pings"])
        for r in stays(_pings(spark, STAY_ROWS)).collect()
    }
    want = _brute_stays(STAY_ROWS)
    assert got == want
    assert ("00000001", (44800, 0), 0, 310, 4) in got
    assert len([s for s in got if s[0] == "00000001"]) == 4


def test_dwell_times_cover_every_clean_ping(spark, medium):
    from citypulse.operators.cleaning import dedupe_pings
    from citypulse.sources.tables import read_table

    dwell = report_jobs.cell_dwell_times(spark, medium)
    clean = dedupe_pings(read_table(spark, medium, "pings")).count()
    assert dwell.agg(F.sum("pings")).first()[0] == clean
    assert dwell.where((F.col("seconds") < 0) | (F.col("end_ts") < F.col("start_ts"))).count() == 0
    assert dwell.groupBy("user_id", "start_ts").count().where(F.col("count") > 1).count() == 0
