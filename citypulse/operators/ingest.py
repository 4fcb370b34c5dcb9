"""Loading raw trajectory lines into keyed and typed pings.

Raw lines are ``;``-separated with latitude, longitude, time and user at
positions 0, 1, 4 and 7; the stored form keys a ping by time plus user and
keeps ``lat;lon;time;user`` as payload.  A quoted comma-separated variant
exists too.  Every step is a column expression over a line table
``(path, line_no, line)``, so it runs inside whole-stage code generation and
splits across tasks by line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.text import decimal_or_null, parse_time, strip_cr

#: Substring that marks a header line (case-sensitive; it also drops every
#: line of a device whose name contains it).
DEFAULT_MARKERS = ("lat",)
#: Positions of latitude, longitude, time and user in a raw line.
RAW_POSITIONS = (0, 1, 4, 7)
#: Fields a raw line must have.
RAW_FIELDS = 8

#: Stands for a comma inside quotes; a code point that no text uses.
_QUOTED_COMMA = "\uffff"


def has_marker(line: Column, markers: Sequence[str] = DEFAULT_MARKERS) -> Column:
    cond = F.lit(False)
    for m in markers:
        cond = cond | line.contains(m)
    return cond


def drop_headers(lines: DataFrame, markers: Sequence[str] = DEFAULT_MARKERS) -> DataFrame:
    """Keep lines that contain none of ``markers``; kept rows are unchanged."""
    return lines.where(~has_marker(F.col("line"), markers))


def csv_paths(lines: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Lines of files whose path ends in ``suffix``."""
    return lines.where(F.col("path").endswith(suffix))


def raw_fields(line: Column) -> Column:
    """Fields of a raw line: trailing carriage return removed, split on ``;``."""
    return F.split(strip_cr(line), ";", -1)


def _key_and_payload(fields: Column, ok: Column) -> tuple[Column, Column]:
    lat, lon, t, user = (F.get(fields, p) for p in RAW_POSITIONS)
    key = F.when(ok, F.concat(t, user))
    payload = F.when(ok, F.concat(lat, F.lit(";"), lon, F.lit(";"), t, F.lit(";"), user))
    return key, payload


def key_raw_pings(lines: DataFrame, markers: Sequence[str] = DEFAULT_MARKERS) -> DataFrame:
    """Key raw ``.csv`` lines by time plus user, with the stored payload
    ``lat;lon;time;user``; fields are used as written.  Lines with fewer than
    eight fields get null key and payload.  One row per input line."""
    src = drop_headers(csv_paths(lines), markers).withColumn("_f", raw_fields(F.col("line")))
    key, payload = _key_and_payload(F.col("_f"), F.size("_f") >= RAW_FIELDS)
    return src.select("path", "line_no", key.alias("row_key"), payload.alias("payload"))


def _computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` computed once per row.

    A filter on a derived column is rewritten by the optimizer in terms of
    the column's expression, so filtering on parsed fields would split a line
    (which can hold kilobytes of junk) again for every field the condition
    reads.  A generator's output cannot be pushed through, so producing the
    value from a one-element ``explode`` evaluates it exactly once.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def raw_line_checks(lines: DataFrame) -> DataFrame:
    """Parse raw lines: adds ``_f`` (fields), typed ``lat``, ``lon``, ``ts``,
    ``user_id``, ``row_key`` and ``reject_reason`` (``missing_fields``,
    ``bad_number``, ``bad_time`` or null)."""
    f = F.col("_f")
    split = _computed_once(lines, "_f", raw_fields(F.col("line")))
    typed = F.struct(
        decimal_or_null(F.get(f, 0)).alias("lat"),
        decimal_or_null(F.get(f, 1)).alias("lon"),
        parse_time(F.get(f, 4)).alias("ts"),
    )
    parsed = _computed_once(split, "_t", typed).select(
        *lines.columns, "_f", "_t.lat", "_t.lon", "_t.ts", F.get(f, 7).alias("user_id")
    )
    reason = (
        F.when(F.size(f) < RAW_FIELDS, F.lit("missing_fields"))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("bad_number"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
    )
    return parsed.withColumn("reject_reason", reason).withColumn(
        "row_key", F.when(F.col("reject_reason").isNull(), F.concat(F.get(f, 4), F.get(f, 7)))
    )


def load_track_lines(lines: DataFrame, markers: Sequence[str] = DEFAULT_MARKERS) -> DataFrame:
    """Typed pings from raw ``.csv`` lines: ``(row_key, user_id, ts, lat,
    lon)``, one per row key (time plus user); among valid lines of one key the
    last by ``(path, line_no)`` wins, so repeated lines give one row."""
    valid = raw_line_checks(drop_headers(csv_paths(lines), markers)).where(F.col("reject_reason").isNull())
    best = valid.groupBy("row_key").agg(
        F.max(F.struct("path", "line_no", "user_id", "ts", "lat", "lon")).alias("_w")
    )
    return best.select("row_key", "_w.user_id", "_w.ts", "_w.lat", "_w.lon")


def bad_lines(lines: DataFrame, markers: Sequence[str] = DEFAULT_MARKERS) -> DataFrame:
    """Lines that cannot be loaded: ``(line_number, reason, line)``, without a final carriage return.
    The reason is the first of ``missing_fields``, ``bad_number`` and ``bad_time``."""
    text = lines.select(F.col("line_no").alias("line_number"), strip_cr("line").alias("line"))
    checked = raw_line_checks(drop_headers(text, markers)).where(F.col("reject_reason").isNotNull())
    return checked.select("line_number", F.col("reject_reason").alias("reason"), "line")


def line_outcomes(lines: DataFrame, markers: Sequence[str] = DEFAULT_MARKERS) -> DataFrame:
    """Lines of ``.csv`` files per load outcome: ``header``,
    ``missing_fields``, ``bad_number``, ``bad_time``, ``superseded`` (a later
    valid line has the same time and user) or ``loaded``; ``(reason, n)``.

    Superseded lines are counted per row key rather than marked one by one:
    of ``k`` valid lines with one key, one is loaded and ``k - 1`` superseded.
    """
    src = csv_paths(lines).withColumn("_hdr", has_marker(strip_cr(F.col("line")), markers))
    checked = raw_line_checks(src)
    reason = F.when(F.col("_hdr"), F.lit("header")).otherwise(F.col("reject_reason"))
    rejected = checked.select(reason.alias("reason")).where(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_key = checked.where(~F.col("_hdr") & F.col("reject_reason").isNull()).groupBy("row_key").agg(
        F.count(F.lit(1)).alias("k")
    )
    kept = per_key.agg(
        F.count(F.lit(1)).alias("loaded"), (F.sum("k") - F.count(F.lit(1))).alias("superseded")
    ).select(F.explode(F.array(
        F.struct(F.lit("loaded").alias("reason"), F.col("loaded").cast("long").alias("n")),
        F.struct(F.lit("superseded").alias("reason"), F.col("superseded").cast("long").alias("n")),
    )).alias("r")).select("r.reason", "r.n")
    return rejected.unionByName(kept).where(F.col("n") > 0)


def csv_fields(line: Column) -> Column:
    """Fields of a quoted CSV line (quotes removed, ``""`` unescaped), or
    null when a quote is not closed.  Quotes inside a bare field stay.

    Every second piece between quotes is quoted text; its commas are set
    aside while the line is split, so the time is linear in its length."""
    pieces = F.split(strip_cr(line), '"')
    guarded = F.transform(
        pieces, lambda p, i: F.when(i % 2 == 1, F.translate(p, ",", _QUOTED_COMMA)).otherwise(p)
    )
    fields = F.transform(
        F.split(F.array_join(guarded, '"'), ","),
        lambda f: F.translate(
            F.when(
                f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
                F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
            ).otherwise(f),
            _QUOTED_COMMA,
            ",",
        ),
    )
    return F.when(F.size(pieces) % 2 == 1, fields)


def key_csv_pings(csv_lines: DataFrame, markers: Sequence[str] = DEFAULT_MARKERS) -> DataFrame:
    """Parse quoted CSV lines into ``(path, line_no, row_key, payload,
    reject_reason)``; the reason is the first of ``parse_error``,
    ``missing_fields`` (fewer than eight fields) and ``empty_latitude``."""
    src = drop_headers(csv_lines, markers).withColumn("_f", csv_fields(F.col("line")))
    f = F.col("_f")
    reason = (
        F.when(f.isNull(), F.lit("parse_error"))
        .when(F.size(f) < RAW_FIELDS, F.lit("missing_fields"))
        .when(F.get(f, 0) == F.lit(""), F.lit("empty_latitude"))
    )
    src = src.withColumn("reject_reason", reason)
    key, payload = _key_and_payload(f, F.col("reject_reason").isNull())
    return src.select("path", "line_no", key.alias("row_key"), payload.alias("payload"), "reject_reason")


def load_csv_lines(csv_lines: DataFrame, markers: Sequence[str] = DEFAULT_MARKERS) -> DataFrame:
    """The keyed ping store from quoted CSV lines: ``(row_key, payload)``,
    one per key, the last line by ``(path, line_no)`` winning."""
    keyed = key_csv_pings(csv_lines, markers).where(F.col("reject_reason").isNull())
    best = keyed.groupBy("row_key").agg(F.max(F.struct("path", "line_no", "payload")).alias("_w"))
    return best.select("row_key", F.col("_w.payload").alias("payload"))


def csv_reject_counts(csv_lines: DataFrame, markers: Sequence[str] = DEFAULT_MARKERS) -> DataFrame:
    """Side output of the CSV loader: lines per reject reason."""
    return (
        key_csv_pings(csv_lines, markers)
        .where(F.col("reject_reason").isNotNull())
        .groupBy("reject_reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def decode_payloads(cells: DataFrame) -> DataFrame:
    """Typed pings from stored payloads ``(row_key, value)``: fields
    ``lat;lon;time;user`` at positions 0 to 3, with ``reject_reason``
    ``missing_field``, ``bad_number`` or ``bad_time`` instead of failing.
    Rejected rows keep their key with null typed columns."""
    f = F.split(F.col("value"), ";", -1)
    parsed = cells.select(
        "row_key",
        F.col("value"),
        f.alias("_f"),
    ).select(
        "row_key",
        "value",
        "_f",
        decimal_or_null(F.get(F.col("_f"), 0)).alias("_lat"),
        decimal_or_null(F.get(F.col("_f"), 1)).alias("_lon"),
        parse_time(F.get(F.col("_f"), 2)).alias("_ts"),
    )
    reason = (
        F.when(F.col("value").isNull() | (F.col("value") == "") | (F.size("_f") < 4), F.lit("missing_field"))
        .when(F.col("_lat").isNull() | F.col("_lon").isNull(), F.lit("bad_number"))
        .when(F.col("_ts").isNull(), F.lit("bad_time"))
    )
    ok = reason.isNull()
    return parsed.select(
        "row_key",
        F.when(ok, F.get(F.col("_f"), 3)).alias("user_id"),
        F.when(ok, F.col("_ts")).alias("ts"),
        F.when(ok, F.col("_lat")).alias("lat"),
        F.when(ok, F.col("_lon")).alias("lon"),
        reason.alias("reject_reason"),
    )
