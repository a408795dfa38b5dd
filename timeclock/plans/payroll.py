"""Monthly figures for payroll: corrections, lateness and overtime."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeclock.functions.labels import is_weekend
from timeclock.functions.rules import meets_hours, worked_minutes
from timeclock.functions.time import minute_of_day, work_date
from timeclock.operators.punches import attributed_punches, daily_first_last
from timeclock.operators.staff import only_kept
from timeclock.policy import DEFAULT_POLICY, ShiftPolicy
from timeclock.sources.tables import Tables


def closed_month_changes(tables: Tables) -> DataFrame:
    """Employee-days whose first or last minute changed after their month closed.

    A month closes at the first instant of the next one.  Both states of a day, as
    known at the close and as known now, come from one aggregate; a punch without
    an upload time counts as known at the close.
    """
    minute, day = minute_of_day(), work_date()
    close = F.add_months(F.trunc(day, "month"), 1).cast("timestamp_ntz")
    in_time = F.when(F.col("upload_time").isNull() | (F.col("upload_time") < close), minute)
    states = (
        attributed_punches(tables.punches)
        .select("emp_id", day.alias("work_date"), minute.alias("minute"), in_time.alias("in_time"))
        .groupBy("emp_id", "work_date")
        .agg(
            F.min("in_time").alias("closed_in_min"),
            F.max("in_time").alias("closed_out_min"),
            F.min("minute").alias("in_min"),
            F.max("minute").alias("out_min"),
        )
    )
    same = F.col("closed_in_min").eqNullSafe(F.col("in_min")) & F.col("closed_out_min").eqNullSafe(F.col("out_min"))
    return only_kept(states.where(~same), tables.employees, tables.departments)


def _weekdays_per_month(tables: Tables, wanted: Column, *figures: Column) -> DataFrame:
    """``figures`` over the kept Monday-to-Friday days that are ``wanted``, per employee and month."""
    days = daily_first_last(tables.punches).where(~is_weekend("work_date") & wanted)
    kept = only_kept(days, tables.employees, tables.departments)
    return kept.groupBy("emp_id", F.trunc("work_date", "month").alias("month")).agg(*figures)


def late_arrivals(tables: Tables, grace: int = 10, policy: ShiftPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per employee and month, the days begun more than ``grace`` minutes after the shift's start."""
    return _weekdays_per_month(tables, F.col("in_min") > policy.start_min + grace, F.count("*").alias("late_days"))


def overtime_minutes(tables: Tables, policy: ShiftPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per employee and month, the extended days and the minutes stayed past the shift's end on them."""
    extended = meets_hours(worked_minutes(policy=policy), policy) & (F.col("out_min") > policy.end_min)
    overtime = F.sum(F.col("out_min") - policy.end_min).alias("overtime_minutes")
    return _weekdays_per_month(tables, extended, F.count("*").alias("extended_days"), overtime)


# ---------------------------------------------------------------------------
# DuckDB reference SQL.

_KEPT_DAYS_SQL = """
WITH p AS (
  SELECT DISTINCT emp_id, CAST(punch_time AS DATE) AS work_date, upload_time,
         CAST(hour(punch_time) * 60 + minute(punch_time) AS INTEGER) AS m
  FROM att_punches WHERE emp_id IS NOT NULL AND punch_time IS NOT NULL
), kept AS (
  SELECT p.* FROM p JOIN hr_employee e ON e.id = p.emp_id JOIN hr_department d ON d.id = e.emp_dept
), days AS (
  SELECT emp_id, work_date, MIN(m) AS in_min, MAX(m) AS out_min,
         MIN(m) FILTER (upload_time IS NULL OR upload_time < date_trunc('month', work_date) + INTERVAL 1 MONTH) AS closed_in_min,
         MAX(m) FILTER (upload_time IS NULL OR upload_time < date_trunc('month', work_date) + INTERVAL 1 MONTH) AS closed_out_min
  FROM kept GROUP BY 1, 2
)
"""

CLOSED_MONTH_CHANGES_SQL = _KEPT_DAYS_SQL + """
SELECT emp_id, work_date, closed_in_min, closed_out_min, in_min, out_min FROM days
WHERE closed_in_min IS DISTINCT FROM in_min OR closed_out_min IS DISTINCT FROM out_min
"""

LATE_ARRIVALS_SQL = _KEPT_DAYS_SQL + """
SELECT emp_id, CAST(date_trunc('month', work_date) AS DATE) AS month, COUNT(*) AS late_days
FROM days WHERE isodow(work_date) < 6 AND in_min > 490 GROUP BY 1, 2
"""

OVERTIME_MINUTES_SQL = _KEPT_DAYS_SQL + """
SELECT emp_id, CAST(date_trunc('month', work_date) AS DATE) AS month, COUNT(*) AS extended_days,
       CAST(SUM(out_min - 1020) AS BIGINT) AS overtime_minutes
FROM days
WHERE isodow(work_date) < 6 AND out_min > 1020
  AND out_min - in_min - CASE WHEN in_min <= 780 AND out_min >= 840 THEN 60 ELSE 0 END >= 480
GROUP BY 1, 2
"""
