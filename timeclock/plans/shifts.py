"""Reports that judge employees against the shift assigned to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.functions.labels import is_weekend
from timeclock.functions.time import work_date
from timeclock.operators import shifts as S
from timeclock.operators.punches import attributed_punches, distinct_punches
from timeclock.sources import sinks


def shift_attendance(punches: DataFrame, schedule: DataFrame, shifts: DataFrame) -> DataFrame:
    """Worked minutes and verdict of every shift day of every employee.

    One row per employee, shift and day on which the shift began; a day on which
    the assignment changes can have two.  Minutes count from the midnight before
    the shift and pass 1440 when it ends on the next day.
    """
    days = S.shift_days(punches, schedule, shifts).withColumn("worked_minutes", S.shift_worked_minutes())
    return days.select("emp_id", "shift_id", "shift_date", "in_min", "out_min", "worked_minutes", S.shift_status().alias("status"))


def schedule_mismatch(punches: DataFrame, schedule: DataFrame, shifts: DataFrame) -> DataFrame:
    """Assignments whose punches fit another shift better than the assigned one.

    Every shift is tried on the punches of an assignment; its misfit is the mean
    distance of a day's first and last punch from the shift's start and end, days of
    one minute left out.  Assignments to no shift or an unknown one count as well.
    """
    rules = F.collect_list(F.struct(F.col("id").alias("fitting_shift_id"), "day_start_min", "start_min", "end_min"))
    assigned = S.with_assignment(S.punch_stretches(punches, shifts), schedule)
    tried = S.on_shift_days(assigned.select("*", F.inline(shifts.agg(rules).scalar())))
    assignment, shift = ["schedule_id", "emp_id", "shift_id"], ["fitting_shift_id", "start_min", "end_min"]
    days = tried.groupBy(*assignment, *shift, "shift_date").agg(F.min("first_min").alias("in_min"), F.max("last_min").alias("out_min"))
    apart = F.abs(F.col("in_min") - F.col("start_min")) + F.abs(F.col("out_min") - F.col("end_min"))
    fits = days.where("in_min < out_min").groupBy(*assignment, "fitting_shift_id").agg(F.count("*").alias("days"), F.avg(apart).alias("misfit_minutes"))
    best = fits.groupBy(*assignment).agg(F.min(F.struct("misfit_minutes", "fitting_shift_id", "days")).alias("best"))
    other = best.where(~F.col("shift_id").eqNullSafe(F.col("best.fitting_shift_id")))
    return other.select(*assignment, "best.fitting_shift_id", "best.days", "best.misfit_minutes")


def monthly_time_balance(punches: DataFrame, schedule: DataFrame, shifts: DataFrame) -> DataFrame:
    """Minutes owed under the assigned shifts against minutes worked, per month.

    Workdays are the Monday-to-Friday dates on which anyone's shift began.  An
    employee owes each workday of the month on which a known shift is assigned to
    them, present or not; minutes worked at weekends count as worked.
    """
    days = S.shift_days(punches, schedule, shifts).withColumn("worked_minutes", S.shift_worked_minutes())
    month = F.trunc("shift_date", "month").alias("month")
    worked = days.groupBy("emp_id", month).agg(
        F.sum("worked_minutes").alias("worked_minutes"), F.collect_set("shift_date").alias("present")
    )
    workdays = days.where(~is_weekend("shift_date")).groupBy(month).agg(F.collect_set("shift_date").alias("workdays"))
    required = shifts.select(F.col("id").alias("shift_id"), "required_min")
    periods = S.assignment_periods(schedule).join(required, "shift_id")
    # One row per month and assignment that reaches into it: arrays hold at most a month's dates.
    months = worked.join(workdays, "month", "left").join(periods, "emp_id")
    due = F.filter(F.coalesce("workdays", F.array().cast("array<date>")), S.in_force)
    owed = months.withColumn("due", due).groupBy("emp_id", "month").agg(
        F.sum(F.size("due")).alias("due_days"),
        F.sum(F.size(F.array_except("due", "present"))).alias("absent_days"),
        F.sum(F.size("due") * F.col("required_min")).alias("required_minutes"),
        F.any_value("worked_minutes").alias("worked_minutes"),
    )
    return owed.withColumn("balance_minutes", F.col("worked_minutes") - F.col("required_minutes"))


def punches_without_shift(punches: DataFrame, schedule: DataFrame, shifts: DataFrame) -> DataFrame:
    """Distinct punches of employees to whom no known shift is assigned on that day."""
    periods = S.assignment_periods(schedule).join(shifts.select(F.col("id").alias("shift_id")), "shift_id", "left_semi")
    periods = periods.withColumnRenamed("emp_id", "_emp_id")
    made = attributed_punches(punches).select("punch_id", "emp_id", "punch_time")
    days = made.select("emp_id", work_date().alias("work_date")).distinct()
    matching = (F.col("emp_id") == F.col("_emp_id")) & S.in_force(F.col("work_date"))
    missing = days.join(periods, matching, "left_anti")
    on_day = [made["emp_id"] == missing["emp_id"], work_date() == missing["work_date"]]
    return distinct_punches(made.join(missing, on_day, "left_semi"))


def write_time_balance(punches: DataFrame, schedule: DataFrame, shifts: DataFrame, path: str) -> DataFrame:
    """Write the balances under ``<path>/balances``, one partition per month, and the
    punches left out for want of a shift under ``<path>/without_shift``.

    Running it again for fewer punches replaces only the months they give.
    """
    balances = monthly_time_balance(punches, schedule, shifts)
    sinks.write_date_partitions(balances, f"{path}/balances", "month", "emp_id")
    left_out = punches_without_shift(punches, schedule, shifts)
    left_out.write.mode("overwrite").parquet(f"{path}/without_shift")
    return punches.sparkSession.read.schema(balances.schema).parquet(f"{path}/balances").select(*balances.columns)


# ---------------------------------------------------------------------------
# DuckDB reference SQL.

_ASSIGNED_SQL = """
WITH p AS (
  SELECT DISTINCT punch_id, emp_id, CAST(punch_time AS DATE) AS d, CAST(hour(punch_time) * 60 + minute(punch_time) AS INTEGER) AS m
  FROM att_punches WHERE emp_id IS NOT NULL AND punch_time IS NOT NULL
), ranked AS (
  SELECT p.*, s.id AS schedule_id, s.shift_id,
         row_number() OVER (PARTITION BY p.punch_id ORDER BY s.valid_from DESC, s.id DESC) AS n
  FROM p JOIN att_schedule s ON s.emp_id = p.emp_id AND s.valid_from <= p.d
), a AS (SELECT * FROM ranked WHERE n = 1)
"""

_SHIFT_DAYS_SQL = _ASSIGNED_SQL + """, days AS (
  SELECT a.emp_id, a.shift_id, CAST(CASE WHEN m < f.day_start_min THEN d - 1 ELSE d END AS DATE) AS shift_date,
         MIN(CASE WHEN m < f.day_start_min THEN m + 1440 ELSE m END) AS in_min,
         MAX(CASE WHEN m < f.day_start_min THEN m + 1440 ELSE m END) AS out_min
  FROM a JOIN att_shift f ON f.id = a.shift_id GROUP BY 1, 2, 3
), w AS (
  SELECT days.*, f.start_min, f.end_min, f.required_min,
         CAST(out_min - in_min - CASE WHEN in_min <= lunch_start_min AND out_min >= lunch_end_min
                                      THEN lunch_end_min - lunch_start_min ELSE 0 END AS INTEGER) AS worked_minutes
  FROM days JOIN att_shift f ON f.id = days.shift_id
)
"""

SHIFT_ATTENDANCE_SQL = _SHIFT_DAYS_SQL + """
SELECT emp_id, shift_id, shift_date, in_min, out_min, worked_minutes,
       CASE WHEN isodow(shift_date) >= 6 THEN 'weekend'
            WHEN worked_minutes >= required_min AND out_min > end_min THEN 'extended'
            WHEN in_min = start_min AND out_min = end_min AND worked_minutes < required_min THEN 'short_hours'
            WHEN NOT (in_min = start_min AND out_min = end_min) THEN 'off_schedule'
            ELSE 'on_schedule' END AS status
FROM w
"""

SCHEDULE_MISMATCH_SQL = _ASSIGNED_SQL + """, tried AS (
  SELECT a.schedule_id, a.emp_id, a.shift_id, f.id AS fit, f.start_min, f.end_min,
         CASE WHEN m < f.day_start_min THEN d - 1 ELSE d END AS day,
         MIN(CASE WHEN m < f.day_start_min THEN m + 1440 ELSE m END) AS i,
         MAX(CASE WHEN m < f.day_start_min THEN m + 1440 ELSE m END) AS o
  FROM a CROSS JOIN att_shift f GROUP BY 1, 2, 3, 4, 5, 6, 7
), fits AS (
  SELECT schedule_id, emp_id, shift_id, fit, COUNT(*) AS days, AVG(abs(i - start_min) + abs(o - end_min)) AS misfit
  FROM tried WHERE i < o GROUP BY 1, 2, 3, 4
), best AS (
  SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY misfit, fit) AS n FROM fits
)
SELECT schedule_id, emp_id, shift_id, fit AS fitting_shift_id, days, misfit AS misfit_minutes
FROM best WHERE n = 1 AND shift_id IS DISTINCT FROM fit
"""

MONTHLY_TIME_BALANCE_SQL = _SHIFT_DAYS_SQL + """, months AS (
  SELECT emp_id, CAST(date_trunc('month', shift_date) AS DATE) AS month, SUM(worked_minutes) AS worked FROM w GROUP BY 1, 2
), workdays AS (
  SELECT DISTINCT shift_date AS day FROM w WHERE isodow(shift_date) < 6
), in_force AS (
  SELECT m.emp_id, m.month, k.day, s.shift_id, row_number() OVER (PARTITION BY m.emp_id, k.day ORDER BY s.valid_from DESC, s.id DESC) AS n
  FROM months m JOIN workdays k ON date_trunc('month', k.day) = m.month
  JOIN att_schedule s ON s.emp_id = m.emp_id AND s.valid_from <= k.day
), due AS (
  SELECT i.emp_id, i.month, COUNT(*) AS due_days, SUM(f.required_min) AS required,
         COUNT(*) FILTER (NOT EXISTS (SELECT 1 FROM w WHERE w.emp_id = i.emp_id AND w.shift_date = i.day)) AS absent
  FROM in_force i JOIN att_shift f ON f.id = i.shift_id WHERE n = 1 GROUP BY 1, 2
)
SELECT m.emp_id, m.month, COALESCE(due_days, 0) AS due_days, COALESCE(absent, 0) AS absent_days,
       CAST(COALESCE(required, 0) AS BIGINT) AS required_minutes, CAST(worked AS BIGINT) AS worked_minutes,
       CAST(worked - COALESCE(required, 0) AS BIGINT) AS balance_minutes
FROM months m LEFT JOIN due ON due.emp_id = m.emp_id AND due.month = m.month
"""
