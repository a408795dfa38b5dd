"""Day rules: worked minutes and the schedule verdict.

The verdict is an ordered rule list; the first match wins:

1. ``weekend``       Saturday or Sunday, punched or not
2. ``no_punch``      no employee-day for the cell
3. ``extended``      full hours and the last punch after the shift end
4. ``short_hours``   exactly on schedule but fewer than the required minutes
5. ``off_schedule``  first or last punch differs from the schedule
6. ``on_schedule``   otherwise

The rules keep the dashboard's sharp edges: 07:55-17:00 is ``off_schedule``
despite 485 minutes, and 10:00-19:00 is ``extended`` despite the late start.
With the default policy rule 4 cannot fire, since 08:00-17:00 is exactly the
required 480 minutes; a policy that requires more minutes reaches it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from timeclock.functions.labels import is_weekend
from timeclock.functions.time import ColumnOrName, _col
from timeclock.policy import DEFAULT_POLICY, ShiftPolicy

STATUSES = ["weekend", "no_punch", "extended", "short_hours", "off_schedule", "on_schedule"]


def worked_minutes(
    in_min: ColumnOrName = "in_min",
    out_min: ColumnOrName = "out_min",
    policy: ShiftPolicy = DEFAULT_POLICY,
) -> Column:
    """Out minus in, less the lunch deduction when the day spans lunch."""
    i, o = _col(in_min), _col(out_min)
    lunch = F.when(
        (i <= policy.lunch_start_min) & (o >= policy.lunch_end_min), F.lit(policy.lunch_deduction)
    ).otherwise(F.lit(0))
    return (o - i - lunch).cast("int")


def exact_schedule(
    in_min: ColumnOrName = "in_min",
    out_min: ColumnOrName = "out_min",
    policy: ShiftPolicy = DEFAULT_POLICY,
) -> Column:
    """First punch at the shift start and last punch at the shift end."""
    return (_col(in_min) == policy.start_min) & (_col(out_min) == policy.end_min)


def meets_hours(worked: ColumnOrName = "worked_minutes", policy: ShiftPolicy = DEFAULT_POLICY) -> Column:
    """At least the required minutes."""
    return _col(worked) >= policy.required_minutes


def day_status(
    work_date: ColumnOrName = "work_date",
    in_min: ColumnOrName = "in_min",
    out_min: ColumnOrName = "out_min",
    policy: ShiftPolicy = DEFAULT_POLICY,
) -> Column:
    """The verdict of one grid cell; ``in_min`` is NULL for an unpunched cell."""
    i, o = _col(in_min), _col(out_min)
    worked = worked_minutes(i, o, policy)
    exact = exact_schedule(i, o, policy)
    full = meets_hours(worked, policy)
    return (
        F.when(is_weekend(work_date), F.lit("weekend"))
        .when(i.isNull(), F.lit("no_punch"))
        .when(full & (o > policy.end_min), F.lit("extended"))
        .when(exact & ~full, F.lit("short_hours"))
        .when(~exact, F.lit("off_schedule"))
        .otherwise(F.lit("on_schedule"))
    )
