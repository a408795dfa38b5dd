"""Attendance detail: first and last punch per employee and calendar day.

Plan: period filter on the punch scan (pushed into Parquet) -> MIN/MAX per
(emp_id, work_date) with map-side partial aggregation -> join of the
aggregated employee-days to the staff dimension -> ``HH:mm`` formatting ->
sort.  Punches are never joined one by one; only employee-days cross the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.functions.time import as_date, hhmm
from timeclock.operators.punches import daily_first_last, punches_on_dates, report_period_dates
from timeclock.operators.staff import join_staff
from timeclock.sources.tables import Tables

DETAIL_COLUMNS = [
    "emp_id",
    "emp_pin",
    "emp_firstname",
    "emp_lastname",
    "dept_name",
    "work_date",
    "first_in",
    "last_out",
]


def attendance_days(
    tables: Tables,
    start: dt.date | str | None,
    end: dt.date | str | None,
    emp_id: int | None = None,
) -> DataFrame:
    """Kept employee-days of ``[start, end]`` with staff columns and minutes.

    Columns: ``emp_id, work_date, in_min, out_min, emp_pin, emp_firstname,
    emp_lastname, dept_id, dept_name``.  ``emp_id`` restricts the report to
    one employee (id 0 is a valid id; ``None`` means everyone).
    """
    start_d, end_d = as_date(start, "start"), as_date(end, "end")
    punches = punches_on_dates(tables.punches, start_d, end_d)
    if emp_id is not None:
        punches = punches.where(F.col("emp_id") == F.lit(emp_id).cast("bigint"))
    daily = daily_first_last(punches)
    return join_staff(daily, tables.employees, tables.departments)


def with_clock_times(days: DataFrame) -> DataFrame:
    """Add ``first_in`` and ``last_out`` as ``HH:mm`` text."""
    return days.withColumns({"first_in": hhmm("in_min"), "last_out": hhmm("out_min")})


def attendance_detail(
    tables: Tables,
    start: dt.date | str | None,
    end: dt.date | str | None,
    emp_id: int | None = None,
) -> DataFrame:
    """The attendance detail of ``[start, end]``, both days included.

    One row per employee-day whose employee and department exist, ordered by
    ``emp_id`` then ``work_date``.  A missing bound raises ``ValueError``; a
    reversed range gives no rows.
    """
    days = attendance_days(tables, start, end, emp_id)
    return with_clock_times(days).select(*DETAIL_COLUMNS).orderBy("emp_id", "work_date")


def attendance_detail_preset(
    tables: Tables, preset: str, as_of: dt.date | str, emp_id: int | None = None
) -> DataFrame:
    """The detail for a dashboard preset: ``today``, ``last_7_days`` (the
    default view) or ``month_to_date``, relative to ``as_of``."""
    start, end = report_period_dates(preset, as_of)
    return attendance_detail(tables, start, end, emp_id)


# DuckDB reference of the detail for 2026-04-06 .. 2026-04-12; the preset
# variants differ only in the date bounds (see ``detail_sql_for_range``).
_DETAIL_SQL_TEMPLATE = """
WITH p AS (
  SELECT DISTINCT punch_id, emp_id, punch_time FROM att_punches
  WHERE emp_id IS NOT NULL AND punch_time IS NOT NULL
), d AS (
  SELECT emp_id, CAST(punch_time AS DATE) AS work_date,
         MIN(CAST(hour(punch_time) * 60 + minute(punch_time) AS INTEGER)) AS in_min,
         MAX(CAST(hour(punch_time) * 60 + minute(punch_time) AS INTEGER)) AS out_min
  FROM p GROUP BY 1, 2
)
SELECT d.emp_id, e.emp_pin, e.emp_firstname, e.emp_lastname, dp.dept_name, d.work_date,
       lpad(CAST(d.in_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(d.in_min % 60 AS VARCHAR), 2, '0') AS first_in,
       lpad(CAST(d.out_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(d.out_min % 60 AS VARCHAR), 2, '0') AS last_out
FROM d
JOIN hr_employee e ON e.id = d.emp_id
JOIN hr_department dp ON dp.id = e.emp_dept
WHERE d.work_date BETWEEN DATE '{start}' AND DATE '{end}'
ORDER BY d.emp_id, d.work_date
"""


def detail_sql_for_range(start: str, end: str) -> str:
    """DuckDB reference SQL of the attendance detail over ``[start, end]``."""
    return _DETAIL_SQL_TEMPLATE.format(start=start, end=end)


ATTENDANCE_DETAIL_SQL = detail_sql_for_range("2026-04-06", "2026-04-12")
ATTENDANCE_DETAIL_TODAY_SQL = detail_sql_for_range("2026-04-15", "2026-04-15")
ATTENDANCE_DETAIL_LAST_7_DAYS_SQL = detail_sql_for_range("2026-04-09", "2026-04-15")
ATTENDANCE_DETAIL_MONTH_TO_DATE_SQL = detail_sql_for_range("2026-04-01", "2026-04-15")
