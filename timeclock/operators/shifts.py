"""Employees' own shifts: which one is in force on a day, and the days it makes.

A shift's day begins at its ``day_start_min``; earlier punches belong to the day
before, so a night shift stays whole.  Which shift counts is known only after the
join to the schedule, yet punches are aggregated before it: they are grouped per
employee, date and the stretch between two neighbouring day starts of all shifts.
All minutes of a stretch fall on the same side of every shift's day start, so its
first and last minute are enough.  A date gives at most one row per shift and one
more, however often a shared badge is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeclock.functions.labels import is_weekend
from timeclock.functions.time import minute_of_day, work_date
from timeclock.operators.punches import attributed_punches, tasks_for

DAY_MINUTES = 24 * 60


def assignment_periods(schedule: DataFrame) -> DataFrame:
    """``schedule_id, emp_id, shift_id, valid_from, valid_to``: each assignment and
    the first day on which it no longer holds (NULL: still in force).

    Of several assignments from the same day the one with the largest id counts.
    """
    entered = schedule.groupBy("emp_id", "valid_from").agg(F.max(F.struct("id", "shift_id")).alias("last"))
    following = F.lead("valid_from").over(Window.partitionBy("emp_id").orderBy("valid_from"))
    return entered.select(
        F.col("last.id").alias("schedule_id"), "emp_id", F.col("last.shift_id").alias("shift_id"), "valid_from", following.alias("valid_to")
    )


def in_force(date: Column) -> Column:
    """Whether the assignment period holds on ``date``."""
    return (F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (date < F.col("valid_to")))


def punch_stretches(punches: DataFrame, shifts: DataFrame) -> DataFrame:
    """``emp_id, work_date, first_min, last_min`` per stretch between day starts.

    The rows lie by employee over as many tasks as the punches need: joining and
    grouping them by employee keeps to these small tasks.
    """
    tasks = tasks_for(punches)
    starts = shifts.agg(F.collect_set("day_start_min")).scalar()
    minutes = attributed_punches(punches).select("emp_id", work_date().alias("work_date"), minute_of_day().alias("minute"), starts.alias("starts"))
    stretch = F.size(F.filter("starts", lambda s: s <= F.col("minute")))
    return (
        minutes.repartition(tasks, "emp_id", "work_date")
        .groupBy("emp_id", "work_date", stretch.alias("stretch"))
        .agg(F.min("minute").alias("first_min"), F.max("minute").alias("last_min"))
        .drop("stretch")
        .repartition(tasks, "emp_id")
    )


def with_assignment(stretches: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add the assignment in force on ``work_date``; rows without one drop out."""
    periods = assignment_periods(schedule).withColumnRenamed("emp_id", "_emp_id")
    matching = (F.col("emp_id") == F.col("_emp_id")) & in_force(F.col("work_date"))
    return stretches.join(periods, matching).drop("_emp_id", "valid_from", "valid_to")


def on_shift_days(stretches: DataFrame) -> DataFrame:
    """Replace ``work_date`` by ``shift_date``, the day of the shift whose
    ``day_start_min`` the row holds, and count minutes from that day's midnight."""
    before = F.col("first_min") < F.col("day_start_min")
    shifted = F.when(before, F.lit(DAY_MINUTES)).otherwise(F.lit(0))
    return stretches.withColumns(
        {
            "shift_date": F.when(before, F.date_sub("work_date", 1)).otherwise(F.col("work_date")),
            "first_min": F.col("first_min") + shifted,
            "last_min": F.col("last_min") + shifted,
        }
    ).drop("work_date")


def shift_days(punches: DataFrame, schedule: DataFrame, shifts: DataFrame) -> DataFrame:
    """First and last minute of each employee's shift days, with the shift's columns.

    Columns: ``emp_id, shift_id, shift_date, in_min, out_min, shift`` (a struct).
    Punches without an assignment, or assigned to an unknown shift, are left out.
    """
    known = shifts.dropDuplicates(["id"])
    starts = known.select(F.col("id").alias("shift_id"), "day_start_min")
    rules = known.select(F.col("id").alias("shift_id"), F.struct(*shifts.columns).alias("shift"))
    assigned = with_assignment(punch_stretches(punches, shifts), schedule).join(F.broadcast(starts), "shift_id")
    days = (
        on_shift_days(assigned)
        .groupBy("emp_id", "shift_id", "shift_date")
        .agg(F.min("first_min").alias("in_min"), F.max("last_min").alias("out_min"))
    )
    # Numbers alone are grouped in place; with the shift's texts among them the rows would be sorted.
    return days.join(F.broadcast(rules), "shift_id").select("emp_id", "shift_id", "shift_date", "in_min", "out_min", "shift")


def shift_worked_minutes() -> Column:
    """Last minus first minute, less the lunch window when the day spans it."""
    lunch = F.when(
        (F.col("in_min") <= F.col("shift.lunch_start_min")) & (F.col("out_min") >= F.col("shift.lunch_end_min")),
        F.col("shift.lunch_end_min") - F.col("shift.lunch_start_min"),
    ).otherwise(F.lit(0))
    return (F.col("out_min") - F.col("in_min") - lunch).cast("int")


def shift_status() -> Column:
    """The verdict of ``functions.rules`` with the shift's own times; needs ``worked_minutes``."""
    exact = (F.col("in_min") == F.col("shift.start_min")) & (F.col("out_min") == F.col("shift.end_min"))
    full = F.col("worked_minutes") >= F.col("shift.required_min")
    return (
        F.when(is_weekend("shift_date"), F.lit("weekend"))
        .when(full & (F.col("out_min") > F.col("shift.end_min")), F.lit("extended"))
        .when(exact & ~full, F.lit("short_hours"))
        .when(~exact, F.lit("off_schedule"))
        .otherwise(F.lit("on_schedule"))
    )
