"""Clock-time expressions.

Punch times are wall-clock ``timestamp_ntz`` values.  ``hour``, ``minute`` and
a cast to ``date`` read them without any time-zone shift; ``date_format`` and
``date_trunc`` would pass through the session zone, so they are avoided on
timestamps.  Times of day travel as integer minutes and are formatted only
for output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def work_date(ts: ColumnOrName = "punch_time") -> Column:
    """Calendar date of a wall-clock timestamp."""
    return _col(ts).cast(T.DateType())


def minute_of_day(ts: ColumnOrName = "punch_time") -> Column:
    """Minutes after midnight, seconds cut (08:00:59 gives 480)."""
    ts = _col(ts)
    return (F.hour(ts) * 60 + F.minute(ts)).cast(T.IntegerType())


def hhmm(minutes: ColumnOrName) -> Column:
    """Format minutes after midnight as ``HH:mm``; NULL stays NULL."""
    m = _col(minutes)
    return F.concat(
        F.lpad(F.floor(m / 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((m % 60).cast("string"), 2, "0"),
    )


def truncate_to_minute(ts: ColumnOrName = "punch_time") -> Column:
    """The timestamp with seconds and fractions set to zero, still wall clock."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0)
    )


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal; a date means its midnight."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    elif isinstance(value, str):
        text = value
    else:
        raise TypeError(f"not a date or timestamp: {value!r}")
    return F.lit(text).cast(T.TimestampNTZType())


def date_literal(value: dt.date | str) -> Column:
    """A ``date`` literal."""
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    if not isinstance(value, dt.date):
        raise TypeError(f"not a date: {value!r}")
    return F.lit(value)


def as_date(value: dt.date | str | None, what: str) -> dt.date:
    """Validate a date parameter; a missing bound is an error."""
    if value is None or value == "":
        raise ValueError(f"{what} is required")
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    raise TypeError(f"{what} must be a date, got {value!r}")


def as_timestamp(value: dt.datetime | dt.date | str | None, what: str) -> dt.datetime:
    """Validate a timestamp parameter; a date means its midnight."""
    if value is None or value == "":
        raise ValueError(f"{what} is required")
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    raise TypeError(f"{what} must be a timestamp, got {value!r}")


def day_label(d: ColumnOrName = "work_date") -> Column:
    """``dd-MM-yyyy`` text of a date."""
    return F.date_format(_col(d), "dd-MM-yyyy")


def iso_date_text(d: ColumnOrName = "work_date") -> Column:
    """``yyyy-MM-dd`` text of a date."""
    return F.date_format(_col(d), "yyyy-MM-dd")
