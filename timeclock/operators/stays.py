"""Stays: runs of an employee's punches without a long gap, past midnight too.

Seconds are cut and equal minutes of an employee count once, so even a badge that is
used all day brings at most one row per minute of the calendar into its sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeclock.functions.time import truncate_to_minute
from timeclock.operators.punches import attributed_punches, tasks_for

def employee_minutes(punches: DataFrame) -> DataFrame:
    """``emp_id, minute``: the different minutes in which each employee punched, dealt by employee."""
    n, minutes = tasks_for(punches), attributed_punches(punches).select("emp_id", truncate_to_minute().alias("minute"))
    return minutes.repartition(n, "emp_id", "minute").distinct().repartition(n, "emp_id")


def minutes_between(earlier: Column, later: Column) -> Column:
    """Whole minutes between two wall-clock times, whatever the session's time zone."""
    return (later - earlier).cast("interval minute").cast("bigint")


def since_last() -> Column:
    """Minutes since the same employee's row before; NULL for the first one."""
    before = F.lag("minute").over(Window.partitionBy("emp_id").orderBy("minute"))
    return minutes_between(before, F.col("minute"))


def with_stays(minutes: DataFrame, gap_hours: int) -> DataFrame:
    """Add ``stay``, the number of the employee's stay, which ends before a longer gap."""
    begins = minutes.withColumn("begins", F.coalesce(since_last() > gap_hours * 60, F.lit(True)).cast("int"))
    in_order = Window.partitionBy("emp_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return begins.withColumn("stay", F.sum("begins").over(in_order)).drop("begins")
