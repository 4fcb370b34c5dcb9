"""Text helpers for raw trajectory lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A decimal number as the loaders accept it: optional sign, digits with a
#: decimal point (never a comma), optional exponent, surrounding spaces allowed.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

#: The stored time format of pings and row keys.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: The time format of mining-request bounds.
REQUEST_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: Column | str) -> Column:
    """Remove one trailing carriage return (CRLF files)."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def split_keep_leading(line: Column | str, sep: str) -> Column:
    """Split like Java's ``String.split``: trailing empty tokens are dropped,
    leading and inner ones kept; a line of only separators gives ``[]`` and an
    empty line gives ``['']``."""
    c = _col(line)
    quoted = re.escape(sep)
    trimmed = F.regexp_replace(c, rf"(?:{quoted})++\z", "")
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, quoted, -1))
    )


def decimal_or_null(text: Column | str) -> Column:
    """The finite double value of a strict decimal string, else null."""
    c = _col(text)
    value = F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))
    return F.when(is_finite(value), value)


def is_finite(value: Column | str) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def parse_time(text: Column | str, fmt: str = TIME_FORMAT) -> Column:
    """A real calendar time in ``fmt`` as ``timestamp_ntz``, else null.

    Impossible dates (31 April) and hour 24 give null.  The session time zone
    must be UTC (see :mod:`citypulse.session`) so the wall clock is kept.
    """
    return F.try_to_timestamp(_col(text), F.lit(fmt)).cast("timestamp_ntz")


def time_key(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` with a trailing ``:00`` second dropped, the way
    result keys spell a window start (``10s2029-04-03T08:15``)."""
    return F.regexp_replace(F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss"), ":00$", "")


_EPOCH = "1970-01-01 00:00:00"


def ntz_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less time (zone independent)."""
    return F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(ts))


def ntz_from_seconds(seconds: Column | str) -> Column:
    """Inverse of :func:`ntz_seconds`."""
    return F.timestamp_add("SECOND", _col(seconds), F.lit(_EPOCH).cast("timestamp_ntz"))
