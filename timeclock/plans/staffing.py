"""Presence of whole branches of the organisation, and people who stay away."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.functions.labels import is_weekend
from timeclock.functions.time import as_date, ts_literal, work_date
from timeclock.operators.organisation import department_branches
from timeclock.operators.punches import attributed_punches, employee_days
from timeclock.operators.staff import active_employees, join_staff
from timeclock.plans.attendance import attendance_days
from timeclock.sources.tables import Tables


def department_rollup(tables: Tables) -> DataFrame:
    """Active headcount and daily presence of every department with all below it.

    One row per department and date on which anybody of a known department
    punched.  Employees are first counted per own department, so the join to the
    branches sees one row per department and date.
    """
    branches = department_branches(tables.departments)
    own = active_employees(tables.employees).groupBy(F.col("emp_dept").alias("member_id")).agg(F.count("*").alias("active"))
    headcount = branches.join(own, "member_id").groupBy("dept_id").agg(F.sum("active").alias("headcount"))
    days = join_staff(employee_days(tables.punches), tables.employees, tables.departments)
    present_own = days.groupBy(F.col("dept_id").alias("member_id"), "work_date").agg(F.count("*").alias("present"))
    present = branches.join(present_own, "member_id").groupBy("dept_id", "work_date").agg(F.sum("present").alias("present"))
    dates = present_own.agg(F.collect_set("work_date")).scalar()
    rows = tables.departments.select(F.col("id").alias("dept_id"), "dept_name", F.explode(dates).alias("work_date"))
    counted = rows.join(headcount, "dept_id", "left").join(present, ["dept_id", "work_date"], "left")
    return counted.select("dept_id", "dept_name", "work_date", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("headcount", "present")))


def absence_streaks(tables: Tables, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Longest runs of workdays on which a report employee never punched.

    Workdays are the Monday-to-Friday dates of the range on which anybody punched,
    numbered in order.  An employee's streaks are the gaps between the numbers of
    the workdays they were present, before the first and after the last included; no
    row per absent day is made.
    """
    days = attendance_days(tables, start, end).select("emp_id", "work_date")
    own = days.groupBy("emp_id").agg(F.array_sort(F.collect_set(F.when(~is_weekend("work_date"), F.col("work_date")))).alias("present"))
    workdays = own.select(F.explode("present").alias("day")).agg(F.array_sort(F.collect_set("day"))).scalar()
    rows = own.select("emp_id", "present", workdays.alias("workdays"))
    numbers = F.transform("present", lambda day: F.array_position("workdays", day).cast("int"))
    edges = rows.select("emp_id", "workdays", F.concat(F.array(F.lit(0)), numbers, F.array(F.size("workdays") + 1)).alias("edges"))
    gaps = F.arrays_zip(F.expr("slice(edges, 1, size(edges) - 1)").alias("before"), F.expr("slice(edges, 2, size(edges) - 1)").alias("after"))
    streaks = edges.select("emp_id", "workdays", F.inline(gaps)).where("after - before > 1")
    return streaks.select(
        "emp_id",
        F.element_at("workdays", F.col("before") + 1).alias("first_day"),
        F.element_at("workdays", F.col("after") - 1).alias("last_day"),
        (F.col("after") - F.col("before") - 1).cast("bigint").alias("workdays"),
    )

def presence_forecast(tables: Tables, as_of: dt.date | str, horizon: int = 14, weeks: int = 8) -> DataFrame:
    """People expected per department on each of the ``horizon`` days after ``as_of``.

    Expected is the mean presence on the same weekday of the last ``weeks`` weeks, or
    of as many as passed since the department's first presence among them.  Several
    weeks even out single absences, which last week's figures alone would repeat.
    Departments that nobody attended in that time are expected to stay empty.
    """
    today = as_date(as_of, "as_of")
    day = work_date("punch_time")
    known = attributed_punches(tables.punches).where(F.col("punch_time") < ts_literal(today + dt.timedelta(days=1)))
    # Older days only tell that a department exists, so one row per employee stands for them all.
    recent = F.when(day > F.lit(today - dt.timedelta(weeks=weeks)), day)
    days = join_staff(known.select("emp_id", recent.alias("work_date")).distinct(), tables.employees, tables.departments)
    ago = F.datediff(F.lit(today), "work_date")
    present = days.groupBy("dept_id", "dept_name", (ago % 7).alias("weekday")).agg(F.count("work_date").alias("present"), F.max(ago).alias("first"))
    by_weekday = F.map_from_entries(F.collect_list(F.when(F.col("weekday").isNotNull(), F.struct("weekday", "present"))))
    past = present.groupBy("dept_id", "dept_name").agg(by_weekday.alias("present"), (F.floor(F.max("first") / 7) + 1).alias("weeks"))
    ahead = past.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"))
    expected = F.try_element_at("present", F.pmod(-F.col("ahead"), F.lit(7))) / F.col("weeks")
    return ahead.select("dept_id", "dept_name", F.date_add(F.lit(today), F.col("ahead")).alias("work_date"), F.coalesce(expected, F.lit(0.0)).alias("expected"))


# ---------------------------------------------------------------------------
# DuckDB reference SQL.

_PRESENT_SQL = """
present AS (
  SELECT DISTINCT p.emp_id, e.emp_dept, CAST(p.punch_time AS DATE) AS work_date
  FROM att_punches p JOIN hr_employee e ON e.id = p.emp_id JOIN hr_department d ON d.id = e.emp_dept
  WHERE p.punch_time IS NOT NULL
)
"""

DEPARTMENT_ROLLUP_SQL = "WITH RECURSIVE branch(dept_id, member_id) AS (" + """
  SELECT id, id FROM hr_department
  UNION
  SELECT p.id, b.member_id FROM branch b JOIN hr_department c ON c.id = b.dept_id JOIN hr_department p ON p.id = c.parent_dept
), """ + _PRESENT_SQL + """
SELECT d.id AS dept_id, d.dept_name, t.work_date,
       (SELECT COUNT(*) FROM branch b JOIN hr_employee e ON e.emp_dept = b.member_id
        WHERE b.dept_id = d.id AND e.emp_active = 1) AS headcount,
       COUNT(p.emp_id) AS present
FROM hr_department d CROSS JOIN (SELECT DISTINCT work_date FROM present) t
JOIN branch b ON b.dept_id = d.id
LEFT JOIN present p ON p.emp_dept = b.member_id AND p.work_date = t.work_date
GROUP BY 1, 2, 3
"""

ABSENCE_STREAKS_SQL = "WITH" + _PRESENT_SQL + """, k AS (
  SELECT * FROM present WHERE work_date BETWEEN DATE '2026-03-02' AND DATE '2026-05-31'
), axis AS (
  SELECT work_date, row_number() OVER (ORDER BY work_date) AS n
  FROM (SELECT DISTINCT work_date FROM k WHERE isodow(work_date) < 6)
), absent AS (
  SELECT e.emp_id, a.work_date, a.n - row_number() OVER (PARTITION BY e.emp_id ORDER BY a.n) AS island
  FROM (SELECT DISTINCT emp_id FROM k) e CROSS JOIN axis a
  WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.emp_id = e.emp_id AND k.work_date = a.work_date)
)
SELECT emp_id, MIN(work_date) AS first_day, MAX(work_date) AS last_day, COUNT(*) AS workdays
FROM absent GROUP BY emp_id, island
"""

PRESENCE_FORECAST_SQL = "WITH" + _PRESENT_SQL + """, known AS (
  SELECT *, DATE '2026-05-17' - work_date AS ago FROM present WHERE work_date <= DATE '2026-05-17'
), department AS (
  SELECT emp_dept, MAX(ago) FILTER (ago < 56) // 7 + 1 AS weeks FROM known GROUP BY emp_dept
), ahead AS (
  SELECT CAST(unnest(generate_series(DATE '2026-05-18', DATE '2026-05-31', INTERVAL 1 DAY)) AS DATE) AS work_date
)
SELECT d.id AS dept_id, d.dept_name, a.work_date,
       COALESCE((SELECT COUNT(*) FROM known k
                 WHERE k.emp_dept = d.id AND k.ago < 56 AND isodow(k.work_date) = isodow(a.work_date)) / t.weeks, 0) AS expected
FROM department t JOIN hr_department d ON d.id = t.emp_dept CROSS JOIN ahead a
"""
