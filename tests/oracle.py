"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    if hasattr(v, "asDict"):
        return {k: _norm(x, places) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _norm(x, places) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x, places) for x in v]
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def canonical_rows(rows, columns, json_columns=(), unordered_columns=()):
    out = []
    for r in rows:
        rec = []
        for c, v in zip(columns, r):
            if c in json_columns and isinstance(v, str):
                v = json.loads(v)
            v = _norm(v)
            if c in unordered_columns and isinstance(v, list):
                v = sorted(v, key=lambda e: json.dumps(e, sort_keys=True))
            rec.append(json.dumps(v, sort_keys=True, default=str))
        out.append(tuple(rec))
    return sorted(out)


def spark_rows(df):
    return [tuple(r) for r in df.collect()], df.columns


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.fetchall(), rel.columns


def assert_same(df, con, sql, json_columns=(), unordered_columns=()):
    srows, scols = spark_rows(df)
    drows, dcols = duck_rows(con, sql)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    a = canonical_rows(srows, scols, json_columns, unordered_columns)
    b = canonical_rows(drows, dcols, json_columns, unordered_columns)
    if a != b:
        sa, sb = set(a), set(b)
        only_s = sorted(sa - sb)[:5]
        only_d = sorted(sb - sa)[:5]
        raise AssertionError(
            f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_s}; only duckdb: {only_d}"
        )
    return len(a)
