"""Time expressions.  Every time in the pipeline is processing time stored as
``timestamp_ntz`` in UTC; differences are taken on the wall clock, so results
do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A feed file is named data_<epoch seconds>.json by the poller.
FEED_FILE_SUFFIX = r"data_([0-9]+)\.json\z"
FEED_FILE_NAME = r"^data_([0-9]+)\.json\z"
EPOCH = dt.datetime(1970, 1, 1)


def ntz_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal.  It is built from ISO text, so neither
    the Python process's nor the session's time zone shifts it."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def coerce_timestamp(value: Column) -> Column:
    """A processing time as ``timestamp_ntz``; text that does not parse
    becomes NULL instead of failing the query."""
    return value.try_cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole microseconds."""
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, fraction kept."""
    return micros_between(start, end).cast("double") / F.lit(1_000_000.0)


def hours_between(start: Column, end: Column) -> Column:
    return micros_between(start, end).cast("double") / F.lit(3_600_000_000.0)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end``, as the run log
    counts a run's duration."""
    return (F.timestamp_diff("SECOND", ntz_literal(EPOCH), end)
            - F.timestamp_diff("SECOND", ntz_literal(EPOCH), start))


def plus_micros(ts: Column, micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, ts)


def name_epoch_seconds(path: Column, whole_name: bool = False) -> Column:
    """The N of a path ending in ``data_N.json`` (or, with ``whole_name``, of
    a name that is exactly ``data_N.json``); NULL otherwise."""
    digits = F.regexp_extract(path, FEED_FILE_NAME if whole_name else FEED_FILE_SUFFIX, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def name_time(path: Column, whole_name: bool = False) -> Column:
    """UTC time encoded in a feed file name, NULL for other names."""
    micros = F.try_multiply(name_epoch_seconds(path, whole_name), F.lit(1_000_000))
    return plus_micros(ntz_literal(EPOCH), micros)


def batch_file_name(ts: Column) -> Column:
    """``data_<epoch seconds>.json`` for a batch taken at ``ts``."""
    seconds = F.timestamp_diff("SECOND", ntz_literal(EPOCH), ts)
    return F.format_string("data_%d.json", seconds)


def equal_width_bin(ts: Column, lo: Column, hi: Column, n: int,
                    bin_col: Column | None = None) -> tuple[Column, Column]:
    """Bin of ``ts`` among ``n`` equal-width bins spanning ``[lo, hi]``.

    Returns ``(bin, bin_start)``; the maximum falls in the last bin and all
    rows share bin 0 when ``lo == hi``.  ``bin_start`` is computed from
    ``bin_col`` when given (for rows that already carry their bin).
    """
    span = micros_between(lo, hi)
    offset = micros_between(lo, ts)
    bin_ = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.lit(n - 1), _div(offset * F.lit(n), span))).cast("int")
    which = bin_ if bin_col is None else bin_col
    start = plus_micros(lo, _div(which.cast("bigint") * span, F.lit(n)))
    return bin_, start


def _div(a: Column, b: Column) -> Column:
    """Integral division of non-negative longs, exact at any magnitude."""
    return F.call_function("div", a, b)
