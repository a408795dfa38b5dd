"""Punch-level steps: cleaning, periods, normalisation and the daily aggregate.

Scale notes.  Period filters compare ``punch_time`` with ``timestamp_ntz``
literals, so they reach the Parquet scan as pushed filters and skip row
groups.  Rows that repeat a ``punch_id`` are whole copies (same employee, same
time), so a MIN/MAX per employee-day is unchanged by them: the daily
aggregate drops copies without a separate shuffle, and partial aggregation
collapses a hot key (a shared badge punching all day) on the map side.
Counting steps, where copies would inflate totals, drop them explicitly with
``distinct_punches`` after the period filter, so only in-period punch ids are
shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.functions.time import (
    as_date,
    as_timestamp,
    minute_of_day,
    truncate_to_minute,
    ts_literal,
    work_date,
)

PERIODS = ("today", "last_7_days", "last_30_days", "this_month", "custom")
REPORT_PRESETS = ("today", "last_7_days", "month_to_date")

#: About how many punches a task takes on where many columns or rows come of each.
PUNCHES_PER_TASK = 250_000


def tasks_for(punches: DataFrame) -> int:
    """Number of tasks to deal ``punches`` over, so that what one holds in memory does
    not grow with the table.  Counts the rows, which Parquet files answer at once."""
    return max(punches.sparkSession.sparkContext.defaultParallelism, -(-punches.count() // PUNCHES_PER_TASK))


def distinct_punches(punches: DataFrame) -> DataFrame:
    """One row per ``punch_id``: replayed upload rows are copies and are dropped."""
    return punches.dropDuplicates(["punch_id"])


def timed_punches(punches: DataFrame) -> DataFrame:
    """Punches with a time; a punch without one belongs to no day or period."""
    return punches.where(F.col("punch_time").isNotNull())


def attributed_punches(punches: DataFrame) -> DataFrame:
    """Punches with both an employee and a time: the input of every day report."""
    return punches.where(F.col("emp_id").isNotNull() & F.col("punch_time").isNotNull())


def punches_on_dates(punches: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Punches whose calendar date lies in ``[start, end]``, whole days.

    Written as a half-open timestamp range so the bounds reach the scan.  A
    reversed range keeps nothing; a missing bound is an error.
    """
    start_d, end_d = as_date(start, "start"), as_date(end, "end")
    return punches.where(
        (F.col("punch_time") >= ts_literal(start_d))
        & (F.col("punch_time") < ts_literal(end_d + dt.timedelta(days=1)))
    )


def punches_today(punches: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Punches dated ``as_of``."""
    d = as_date(as_of, "as_of")
    return punches_on_dates(punches, d, d)


def punches_last_7_days(punches: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Punches from midnight six days before ``as_of`` on, with no upper bound:
    later and future-dated punches count, as on the dashboard chart."""
    d = as_date(as_of, "as_of")
    return punches.where(F.col("punch_time") >= ts_literal(d - dt.timedelta(days=6)))


def punches_last_30_days(punches: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Punches from midnight 29 days before ``as_of`` on, with no upper bound."""
    d = as_date(as_of, "as_of")
    return punches.where(F.col("punch_time") >= ts_literal(d - dt.timedelta(days=29)))


def month_bounds(as_of: dt.date | str) -> tuple[dt.date, dt.date]:
    """First day of ``as_of``'s month and first day of the next month."""
    d = as_date(as_of, "as_of")
    first = d.replace(day=1)
    following = (first + dt.timedelta(days=32)).replace(day=1)
    return first, following


def punches_this_month(punches: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Punches in the whole calendar month of ``as_of``, later days included.

    A half-open range rather than MONTH()/YEAR() tests, so it pushes down.
    """
    first, following = month_bounds(as_of)
    return punches.where(
        (F.col("punch_time") >= ts_literal(first)) & (F.col("punch_time") < ts_literal(following))
    )


def punches_between(
    punches: DataFrame,
    start: dt.datetime | dt.date | str,
    end: dt.datetime | dt.date | str,
) -> DataFrame:
    """Punches in the closed timestamp range ``[start, end]``.

    A date bound means its midnight, so a date-only end admits only the
    instant 00:00:00 of that day.
    """
    s, e = as_timestamp(start, "start"), as_timestamp(end, "end")
    return punches.where(F.col("punch_time").between(ts_literal(s), ts_literal(e)))


def punches_in_period(
    punches: DataFrame,
    period: str,
    as_of: dt.date | str | None = None,
    start: dt.datetime | dt.date | str | None = None,
    end: dt.datetime | dt.date | str | None = None,
) -> DataFrame:
    """Punches of one named counting period.

    ``today``, ``last_7_days``, ``last_30_days`` and ``this_month`` are taken
    relative to ``as_of`` (never the machine clock); ``custom`` uses the
    closed timestamp range ``[start, end]``.  Any other period name selects
    nothing, so its report is empty with the usual columns; a missing
    ``as_of`` or bound is an error.
    """
    if period == "today":
        return punches_today(punches, as_of)
    if period == "last_7_days":
        return punches_last_7_days(punches, as_of)
    if period == "last_30_days":
        return punches_last_30_days(punches, as_of)
    if period == "this_month":
        return punches_this_month(punches, as_of)
    if period == "custom":
        return punches_between(punches, start, end)
    return punches.where(F.lit(False))


def report_period_dates(preset: str, as_of: dt.date | str) -> tuple[dt.date, dt.date]:
    """Date range of a report preset: ``today``, ``last_7_days`` (the default:
    ``as_of`` and the six days before) or ``month_to_date``."""
    d = as_date(as_of, "as_of")
    if preset == "today":
        return d, d
    if preset == "last_7_days":
        return d - dt.timedelta(days=6), d
    if preset == "month_to_date":
        return d.replace(day=1), d
    raise ValueError(f"unknown report preset {preset!r}; expected one of {REPORT_PRESETS}")


def normalize_punches(punches: DataFrame) -> DataFrame:
    """Each distinct punch split into calendar date and minute of day.

    Columns: ``punch_id, emp_id, work_date, minute_of_day``; both derived
    columns are NULL when the time is missing.
    """
    return distinct_punches(
        punches.select(
            "punch_id",
            "emp_id",
            work_date("punch_time").alias("work_date"),
            minute_of_day("punch_time").alias("minute_of_day"),
        )
    )


def daily_first_last(punches: DataFrame) -> DataFrame:
    """Earliest and latest minute per employee and calendar day.

    Columns: ``emp_id, work_date, in_min, out_min``.  One punch gives
    ``in_min == out_min``; a night shift splits into two days; middle punches
    are ignored.  Copies of a punch cannot change a MIN or MAX, so no
    de-duplication shuffle is needed.
    """
    return (
        attributed_punches(punches)
        .select(
            "emp_id",
            work_date("punch_time").alias("work_date"),
            minute_of_day("punch_time").alias("minute"),
        )
        .groupBy("emp_id", "work_date")
        .agg(F.min("minute").alias("in_min"), F.max("minute").alias("out_min"))
    )


def daily_first_last_counted(punches: DataFrame) -> DataFrame:
    """``daily_first_last`` plus ``punches``, the number of distinct punch ids
    of the employee-day (copies counted once, double taps twice)."""
    return (
        attributed_punches(punches)
        .select(
            "emp_id",
            "punch_id",
            work_date("punch_time").alias("work_date"),
            minute_of_day("punch_time").alias("minute"),
        )
        .repartition(tasks_for(punches), "emp_id", "work_date")
        .groupBy("emp_id", "work_date")
        .agg(
            F.min("minute").alias("in_min"),
            F.max("minute").alias("out_min"),
            F.count_distinct("punch_id").alias("punches"),
        )
    )


def employee_days(punches: DataFrame) -> DataFrame:
    """Distinct ``(emp_id, work_date)`` pairs with at least one punch."""
    return (
        attributed_punches(punches)
        .select("emp_id", work_date("punch_time").alias("work_date"))
        .distinct()
    )


def latest_punches(punches: DataFrame) -> DataFrame:
    """Each employee's latest punch by the time it was made; ties take the largest id.

    Applied to its own results it gives the latest of all, in any order of arrival.
    """
    columns = ["punch_time", "punch_id", "terminal_sn", "terminal_alias"]
    latest = attributed_punches(punches).groupBy("emp_id").agg(F.max(F.struct(*columns)).alias("latest"))
    return latest.select("emp_id", "latest.*")


def punch_minutes(punches: DataFrame) -> DataFrame:
    """Distinct punches with ``punch_minute``, the time with seconds set to zero."""
    return distinct_punches(
        attributed_punches(punches).select("punch_id", "emp_id", "punch_time")
    ).withColumn("punch_minute", truncate_to_minute("punch_time"))
