"""Zone-less UTC time helpers.

``date_trunc`` returns a zoned timestamp and casting ``timestamp_seconds`` to zone-less shifts
with the session time zone; the forms below avoid both, so results do not depend on the
session's zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_to_timestamp(col: Column | str) -> Column:
    """Epoch seconds to a zone-less UTC wall-clock timestamp."""
    return F.timestamp_add("SECOND", _c(col).cast("long"), F.expr(_EPOCH))


def utc_date(col: Column | str) -> Column:
    """The calendar date of a zone-less timestamp."""
    return _c(col).cast("date")


def truncate_to_day(col: Column | str) -> Column:
    """Midnight of the same day, as a zone-less timestamp."""
    return _c(col).cast("date").cast("timestamp_ntz")


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or zone-less timestamp, as a date."""
    return F.trunc(_c(col).cast("date"), "month")


def hour_of(col: Column | str) -> Column:
    return F.hour(_c(col))


def day_epoch_bounds(day: Column | str) -> tuple[Column, Column]:
    """Inclusive request bounds of a UTC day: its midnight and the next midnight minus 1 s."""
    start = F.unix_date(_c(day).cast("date")).cast("long") * F.lit(86400)
    return start, start + F.lit(86399)


def format_timestamp(col: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, the text form used in keys and hashes."""
    return F.date_format(_c(col), "yyyy-MM-dd HH:mm:ss")


def _epoch_minutes(c: Column) -> Column:
    return (F.unix_date(c.cast("date")).cast("long") * F.lit(1440) + F.hour(c).cast("long") * F.lit(60)
            + F.minute(c).cast("long"))


def epoch_seconds(col: Column | str) -> Column:
    """Whole epoch seconds of a zone-less timestamp, from its date and clock fields.

    Computed by arithmetic on the fields because ``timestamp_diff`` on zone-less values passes
    through the session zone and shifts wall-clock times inside a daylight-saving gap.
    """
    c = _c(col)
    return _epoch_minutes(c) * F.lit(60) + F.second(c).cast("long")


def epoch_micros(col: Column | str) -> Column:
    """Epoch microseconds of a zone-less timestamp, from its date and clock fields."""
    c = _c(col)
    return _epoch_minutes(c) * F.lit(60_000_000) + (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")


def from_epoch_seconds(col: Column | str) -> Column:
    """Inverse of :func:`epoch_seconds`."""
    return F.timestamp_add("SECOND", _c(col).cast("long"), F.expr(_EPOCH))


def is_on_the_hour(col: Column | str) -> Column:
    """Minute, second and fraction all zero."""
    return (epoch_micros(col) % F.lit(3_600_000_000)) == 0


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a ``datetime`` or ``'yyyy-MM-dd HH:mm:ss'`` text."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def truncate_to_hour(col: Column | str) -> Column:
    """Start of the clock hour of a zone-less timestamp, independent of the session zone."""
    return from_epoch_seconds(F.floor(epoch_seconds(col) / F.lit(3600)) * F.lit(3600))


def stamp_ingest_time(as_of=None) -> Column:
    """Load-time stamp: the given ``as_of`` (reproducible re-runs), else the query's local
    wall-clock time, one value per query."""
    return ntz_literal(as_of) if as_of is not None else F.localtimestamp().cast("timestamp_ntz")
