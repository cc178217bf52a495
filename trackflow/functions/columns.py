"""Column expressions shared by the operators. All are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_floor(ts: str | Column, width_s: int) -> Column:
    """Epoch seconds of a timestamp, floored to a multiple of ``width_s``.

    Uses integer micros, so the result is exact for any timestamp.
    """
    micros = F.unix_micros(col_of(ts))
    step = width_s * 1_000_000
    return ((micros - F.pmod(micros, F.lit(step))) / F.lit(step)).cast("long") * F.lit(width_s)


def batch_time(ts: str | Column, width_s: int) -> Column:
    """The micro-batch a record belongs to: floor(epoch seconds / width) * width."""
    return epoch_floor(ts, width_s)


def epoch_to_timestamp(seconds: str | Column) -> Column:
    return F.timestamp_seconds(col_of(seconds))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference of two timestamps in (fractional) seconds."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(1_000_000.0)


def uuid_from(*parts: str | Column) -> Column:
    """A UUID-formatted id that is a pure function of ``parts``.

    A replay of the same input gives the same id, so rewriting a row never
    creates a second one.
    """
    text = F.concat_ws("\u001f", *[col_of(p).cast("string") for p in parts])
    h = F.md5(F.coalesce(text, F.lit("")))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def utc_floor(ts: str | Column, unit_s: int) -> Column:
    """A timestamp truncated to a whole number of ``unit_s`` seconds since the epoch.

    Computed on epoch micros, so the result is the same instant in every
    session time zone (``date_trunc`` follows the session's zone).
    """
    return F.timestamp_seconds(epoch_floor(ts, unit_s))


def utc_hour(ts: str | Column) -> Column:
    """The UTC hour of a timestamp."""
    return utc_floor(ts, 3600)


def utc_minute(ts: str | Column) -> Column:
    """The UTC minute of a timestamp."""
    return utc_floor(ts, 60)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(col_of(ts))
    day = F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))
