"""Small in-memory ping tables for exact cases."""

from __future__ import annotations

from datetime import datetime, timedelta

from citypulse.sources.tables import SCHEMAS

BASE = datetime(2029, 4, 3, 8, 0, 0)


def pings_df(spark, rows):
    """``rows`` of (user_id, seconds after BASE or datetime, lat, lon[, ingest offset s])."""
    out = []
    for r in rows:
        user, t, lat, lon = r[:4]
        ts = t if isinstance(t, datetime) or t is None else BASE + timedelta(seconds=t)
        ingest = (ts or BASE) + timedelta(seconds=r[4] if len(r) > 4 else 1)
        out.append((user, ts, lat, lon, 5.0, ingest))
    return spark.createDataFrame(out, SCHEMAS["pings"])
