"""The attendance report: grid, status, labels, paging, timesheets and the
summaries built on them.

A report covers the kept employee-days of a date range (optionally of one
employee).  Its employees and dates are those with such a day; the grid is
their product, built as described in ``operators.grid``.  Everything here is
lazy; only ``attendance_matrix`` reads its date axis (at most one value per
day of the range) to name the pivot columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeclock.functions import labels as L
from timeclock.functions.rules import day_status as day_status_rule
from timeclock.functions.time import as_date, date_literal, day_label, hhmm
from timeclock.operators import grid as G
from timeclock.operators import paging as P
from timeclock.operators.punches import attributed_punches, punches_on_dates
from timeclock.operators.staff import active_employees, staff_with_department
from timeclock.plans.attendance import attendance_days
from timeclock.policy import DEFAULT_POLICY, ShiftPolicy
from timeclock.sources.tables import Tables


def day_status(
    tables: Tables, start: dt.date | str, end: dt.date | str, policy: ShiftPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Worked minutes and verdict of every kept employee-day of the range."""
    days = attendance_days(tables, start, end)
    return G.with_day_rules(days, policy).select(
        "emp_id",
        "work_date",
        "in_min",
        "out_min",
        "worked_minutes",
        "exact_schedule",
        "meets_hours",
        "status",
    )


def report_grid(
    tables: Tables,
    start: dt.date | str,
    end: dt.date | str,
    emp_id: int | None = None,
    policy: ShiftPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """The full grid with staff columns (see ``operators.grid``)."""
    return G.attendance_grid(attendance_days(tables, start, end, emp_id), policy)


def attendance_grid(
    tables: Tables, start: dt.date | str, end: dt.date | str, policy: ShiftPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Every report employee on every report date, with cell text and status."""
    return report_grid(tables, start, end, policy=policy).select(
        "emp_id", "work_date", "first_in", "last_out", "cell_text", "weekday_num", "status"
    )


def employee_day_map(tables: Tables, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per report employee: a map from punched date to ``in - out``
    text; unpunched dates are absent.  A map holds at most one entry per day
    of the range."""
    days = attendance_days(tables, start, end)
    cell = F.concat(hhmm("in_min"), F.lit(" - "), hhmm("out_min"))
    return days.groupBy("emp_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("work_date"), cell))).alias("days")
    )


def report_dates(tables: Tables, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """The date axis: dates with a kept employee-day, ascending."""
    return G.report_dates(attendance_days(tables, start, end)).orderBy("work_date")


def date_axis_labels(tables: Tables, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Matrix column headers: each axis date with weekday and label."""
    dates = G.report_dates(attendance_days(tables, start, end))
    return G.with_calendar(dates).select(
        "work_date", "weekday_num", "weekday_name", "is_weekend", "date_label"
    ).orderBy("work_date")


def employee_picker(tables: Tables, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """The employee chooser: id, name, document and ``name  |  document``."""
    emps = G.report_employees(attendance_days(tables, start, end))
    return (
        G.with_employee_labels(emps)
        .select("emp_id", "full_name", "document", "picker_label")
        .orderBy("emp_id")
    )


def sheet_names(tables: Tables, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Workbook sheet name of each report employee (not made unique)."""
    emps = G.report_employees(attendance_days(tables, start, end))
    return emps.select("emp_id", L.sheet_name().alias("sheet_name"))


def attendance_matrix(
    tables: Tables,
    start: dt.date | str,
    end: dt.date | str,
    value: str = "cell_text",
    emp_id: int | None = None,
    page: int | None = None,
    page_size: int = 15,
    policy: ShiftPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """One row per report employee, one column per axis date (``yyyy-MM-dd``)
    holding ``cell_text`` or ``status``.

    ``emp_id`` filters the report to one employee before the axis is taken,
    so that employee's own dates become the columns.  ``page`` keeps one
    clamped page of employees.  The axis is read to name the columns; it has
    at most one value per day of the range.
    """
    return matrix_of_days(attendance_days(tables, start, end, emp_id), value, page, page_size, policy)


def matrix_of_days(
    days: DataFrame,
    value: str = "cell_text",
    page: int | None = None,
    page_size: int = 15,
    policy: ShiftPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """The matrix of kept employee-days.

    Each employee's days are one row with a map, so a page is chosen among
    employees and its cells are looked up; no row per employee and date is made.
    """
    if value not in ("cell_text", "status"):
        raise ValueError("value must be 'cell_text' or 'status'")
    axis = [r.work_date for r in G.report_dates(days).orderBy("work_date").collect()]
    rows = G.employee_cells(days)
    if page is not None:
        emps = rows.select("emp_id")
        chosen = P.employee_page(P.assign_pages(emps, page_size), page, page_size, emps).select("emp_id")
        rows = rows.join(chosen, "emp_id", "left_semi")

    def cell(date: dt.date) -> Column:
        times = F.try_element_at("cells", F.lit(date))
        if value == "status":
            return day_status_rule(F.lit(date), times["in_min"], times["out_min"], policy)
        return G.cell_text(times["in_min"], times["out_min"])

    columns = [cell(date).alias(date.isoformat()) for date in axis]
    return G.with_employee_labels(rows).select("emp_id", "document", "full_name", "dept_name", *columns).orderBy("emp_id")


def absent_employees(tables: Tables, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Active employees of existing departments with no punch dated in the
    range: people the report never shows."""
    staff = staff_with_department(active_employees(tables.employees), tables.departments)
    present = attributed_punches(punches_on_dates(tables.punches, start, end)).select("emp_id").distinct()
    absent = staff.join(present, "emp_id", "left_anti")
    return G.with_employee_labels(absent).select("emp_id", "document", "full_name", "dept_name")


def _paged_employees(tables: Tables, start, end, page_size: int, emp_id: int | None = None) -> DataFrame:
    emps = G.report_employees(attendance_days(tables, start, end, emp_id))
    return P.assign_pages(emps, page_size)


def page_assignment(
    tables: Tables, start: dt.date | str, end: dt.date | str, page_size: int = 15
) -> DataFrame:
    """Page of every report employee, ``page_size`` per page in id order."""
    return _paged_employees(tables, start, end, page_size).select("emp_id", "page")


def page_count(tables: Tables, start: dt.date | str, end: dt.date | str, page_size: int = 15) -> DataFrame:
    """One row: number of report employees and of pages (at least one)."""
    emps = G.report_employees(attendance_days(tables, start, end))
    return P.page_count(emps.select("emp_id"), page_size)


def employee_page(
    tables: Tables, start: dt.date | str, end: dt.date | str, page: int, page_size: int = 15
) -> DataFrame:
    """Employees on the requested page, clamped to the pages that exist."""
    emps = G.report_employees(attendance_days(tables, start, end))
    chosen = P.employee_page(P.assign_pages(emps, page_size), page, page_size, emps)
    return G.with_employee_labels(chosen).select("emp_id", "page", "document", "full_name", "dept_name")


def report_period(
    tables: Tables,
    start: dt.date | str,
    end: dt.date | str,
    emp_id: int | None = None,
    label_start: dt.date | str | None = None,
    label_end: dt.date | str | None = None,
) -> DataFrame:
    """One row: the period shown on printed reports.

    With both label bounds given they are used; otherwise the first and last
    punched date of the report.  ``label`` is ``Del dd-MM-yyyy al
    dd-MM-yyyy``, or ``''`` when the report is empty and no bounds are given.
    """
    days = attendance_days(tables, start, end, emp_id)
    if label_start is not None and label_end is not None:
        lo = date_literal(as_date(label_start, "label_start"))
        hi = date_literal(as_date(label_end, "label_end"))
        span = days.agg(F.min("work_date")).select(lo.alias("period_start"), hi.alias("period_end"))
    else:
        span = days.agg(F.min("work_date").alias("period_start"), F.max("work_date").alias("period_end"))
    label = F.concat(
        F.lit("Del "), day_label("period_start"), F.lit(" al "), day_label("period_end")
    )
    return span.select("period_start", "period_end", F.coalesce(label, F.lit("")).alias("label"))


def page_titles(
    tables: Tables,
    start: dt.date | str,
    end: dt.date | str,
    page_size: int = 15,
    company_tag: str = "GM",
) -> DataFrame:
    """Title of each page: the group title when the page holds two or more
    distinct documents, else the personal title."""
    paged = _paged_employees(tables, start, end, page_size)
    return P.page_titles(paged).select(
        "page", "title_kind", L.page_title("title_kind", company_tag).alias("title")
    )


def employee_status_summary(
    tables: Tables, start: dt.date | str, end: dt.date | str, policy: ShiftPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Per report employee: grid cells in each status, and minutes worked on
    punched Monday-to-Friday days (0 when there are none)."""
    grid = report_grid(tables, start, end, policy=policy)
    counts = [
        F.count_if(F.col("status") == s).cast("bigint").alias(f"{s}_days")
        for s in ("weekend", "no_punch", "extended", "short_hours", "off_schedule", "on_schedule")
    ]
    weekday_worked = F.when(~F.col("is_weekend") & F.col("punched"), F.col("worked_minutes"))
    # Grouping by all the staff columns (functions of emp_id) keeps the
    # partitioning of the employee-level aggregate the grid came from, so no
    # second shuffle is needed.
    summary = grid.groupBy(*G.EMPLOYEE_COLUMNS).agg(
        *counts, F.coalesce(F.sum(weekday_worked), F.lit(0)).cast("bigint").alias("worked_minutes")
    )
    return summary.select("emp_id", *summary.columns[len(G.EMPLOYEE_COLUMNS):])


def department_status_summary(
    tables: Tables, start: dt.date | str, end: dt.date | str, policy: ShiftPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Grid cells per department and status; same-named departments apart."""
    grid = report_grid(tables, start, end, policy=policy)
    return grid.groupBy("dept_id", "dept_name", "status").agg(F.count("*").alias("cells"))


def department_day_presence(tables: Tables, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Per department and axis date: report employees present, of all the
    department's report employees.  Counted from the grid, which holds every
    report employee on every axis date."""
    grid = report_grid(tables, start, end)
    return grid.groupBy("dept_id", "dept_name", "work_date").agg(
        F.count_if("punched").cast("bigint").alias("present"),
        F.count("*").alias("employees"),
    )


def missing_punch_days(tables: Tables, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Weekday grid cells without a punch: a report employee absent on a date
    someone else punched."""
    grid = report_grid(tables, start, end)
    gaps = grid.where(~F.col("is_weekend") & ~F.col("punched"))
    return G.with_employee_labels(gaps).select("emp_id", "work_date", "document", "full_name", "dept_name")


TIMESHEET_COLUMNS = [
    "emp_id",
    "work_date",
    "document",
    "full_name",
    "dept_name",
    "weekday_name",
    "date_label",
    "first_in",
    "last_out",
]


def timesheet(
    tables: Tables, start: dt.date | str, end: dt.date | str, emp_id: int | None = None
) -> DataFrame:
    """Long-form timesheet: report employees x report dates, without
    unpunched weekend rows; unpunched weekdays print ``''`` times.  With
    ``emp_id`` the report holds that employee only, so its rows are exactly
    the employee's punched days."""
    grid = report_grid(tables, start, end, emp_id)
    return G.timesheet_rows(grid).select(*TIMESHEET_COLUMNS)


def monthly_worked_minutes(tables: Tables, policy: ShiftPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per employee and calendar month over all history: punched days,
    weekday punched days and minutes worked on weekdays (0 when none)."""
    from timeclock.operators.punches import daily_first_last
    from timeclock.operators.staff import only_kept

    days = only_kept(daily_first_last(tables.punches), tables.employees, tables.departments)
    weekday = ~L.is_weekend("work_date")
    worked = G.with_day_rules(days, policy)
    return worked.groupBy("emp_id", F.trunc("work_date", "month").alias("month")).agg(
        F.count("*").alias("days"),
        F.count_if(weekday).cast("bigint").alias("weekday_days"),
        F.coalesce(F.sum(F.when(weekday, F.col("worked_minutes"))), F.lit(0))
        .cast("bigint")
        .alias("worked_minutes"),
    )


def single_punch_days(tables: Tables) -> DataFrame:
    """Kept employee-days whose first and last punch share a minute (a
    forgotten punch), with the number of distinct punches that day."""
    from timeclock.operators.punches import daily_first_last_counted
    from timeclock.operators.staff import only_kept

    days = daily_first_last_counted(tables.punches).where(F.col("in_min") == F.col("out_min"))
    return only_kept(days, tables.employees, tables.departments).select(
        "emp_id", "work_date", F.col("in_min").alias("minute"), "punches"
    )


# ---------------------------------------------------------------------------
# DuckDB reference SQL for the standard report week 2026-04-06 .. 2026-04-12.

KEPT_DAYS_CTE = """
WITH p AS (
  SELECT DISTINCT punch_id, emp_id, punch_time FROM att_punches
  WHERE emp_id IS NOT NULL AND punch_time IS NOT NULL
), d AS (
  SELECT emp_id, CAST(punch_time AS DATE) AS work_date,
         MIN(CAST(hour(punch_time) * 60 + minute(punch_time) AS INTEGER)) AS in_min,
         MAX(CAST(hour(punch_time) * 60 + minute(punch_time) AS INTEGER)) AS out_min,
         COUNT(*) AS punches
  FROM p GROUP BY 1, 2
), kept_all AS (
  SELECT d.*, e.emp_pin, e.emp_firstname, e.emp_lastname, dp.id AS dept_id, dp.dept_name
  FROM d JOIN hr_employee e ON e.id = d.emp_id JOIN hr_department dp ON dp.id = e.emp_dept
)
"""

REPORT_WEEK_CTES = (
    KEPT_DAYS_CTE
    + """, k AS (
  SELECT * FROM kept_all WHERE work_date BETWEEN DATE '2026-04-06' AND DATE '2026-04-12'
), emps AS (
  SELECT DISTINCT emp_id, emp_pin, emp_firstname, emp_lastname, dept_id, dept_name FROM k
), dates AS (
  SELECT DISTINCT work_date FROM k
), cells AS (
  SELECT emps.*, dates.work_date FROM emps, dates
), g0 AS (
  SELECT c.*, k.in_min, k.out_min,
         k.out_min - k.in_min - CASE WHEN k.in_min <= 780 AND k.out_min >= 840 THEN 60 ELSE 0 END AS worked
  FROM cells c LEFT JOIN k ON k.emp_id = c.emp_id AND k.work_date = c.work_date
), g AS (
  SELECT *,
    CAST(dayofweek(work_date) AS INTEGER) AS weekday_num,
    dayofweek(work_date) IN (0, 6) AS is_weekend,
    CASE WHEN dayofweek(work_date) IN (0, 6) THEN 'weekend'
         WHEN in_min IS NULL THEN 'no_punch'
         WHEN worked >= 480 AND out_min > 1020 THEN 'extended'
         WHEN in_min = 480 AND out_min = 1020 AND worked < 480 THEN 'short_hours'
         WHEN NOT (in_min = 480 AND out_min = 1020) THEN 'off_schedule'
         ELSE 'on_schedule' END AS status,
    lpad(CAST(in_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(in_min % 60 AS VARCHAR), 2, '0') AS first_in,
    lpad(CAST(out_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(out_min % 60 AS VARCHAR), 2, '0') AS last_out,
    concat_ws(' ', emp_firstname, emp_lastname) AS full_name,
    COALESCE(emp_pin, '') AS document,
    (['Domingo', 'Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado'])[dayofweek(work_date) + 1] AS weekday_name,
    strftime(work_date, '%d-%m-%Y') AS date_label
  FROM g0
), numbered AS (
  SELECT emps.*, CAST((ROW_NUMBER() OVER (ORDER BY emp_id) - 1) // 15 + 1 AS INTEGER) AS page FROM emps
)
"""
)

DAY_STATUS_SQL = (
    REPORT_WEEK_CTES
    + """SELECT emp_id, work_date, in_min, out_min, CAST(worked AS INTEGER) AS worked_minutes,
       (in_min = 480 AND out_min = 1020) AS exact_schedule, worked >= 480 AS meets_hours, status
FROM g WHERE in_min IS NOT NULL
"""
)

EMPLOYEE_DAY_MAP_SQL = (
    REPORT_WEEK_CTES
    + """SELECT emp_id, map_from_entries(list(struct_pack(k := work_date, v := first_in || ' - ' || last_out))) AS days
FROM g WHERE in_min IS NOT NULL GROUP BY emp_id
"""
)

ATTENDANCE_GRID_SQL = (
    REPORT_WEEK_CTES
    + """SELECT emp_id, work_date, first_in, last_out,
       COALESCE(first_in || ' - ' || last_out, '') AS cell_text, weekday_num, status
FROM g
"""
)

REPORT_DATES_SQL = REPORT_WEEK_CTES + "SELECT work_date FROM dates ORDER BY work_date\n"

DATE_AXIS_LABELS_SQL = (
    REPORT_WEEK_CTES
    + """SELECT work_date, CAST(dayofweek(work_date) AS INTEGER) AS weekday_num,
       (['Domingo', 'Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado'])[dayofweek(work_date) + 1] AS weekday_name,
       dayofweek(work_date) IN (0, 6) AS is_weekend, strftime(work_date, '%d-%m-%Y') AS date_label
FROM dates ORDER BY work_date
"""
)

EMPLOYEE_PICKER_SQL = (
    REPORT_WEEK_CTES
    + """SELECT emp_id, concat_ws(' ', emp_firstname, emp_lastname) AS full_name,
       COALESCE(emp_pin, '') AS document,
       concat_ws(' ', emp_firstname, emp_lastname) || '  |  ' || COALESCE(emp_pin, '') AS picker_label
FROM emps ORDER BY emp_id
"""
)

SHEET_NAMES_SQL = (
    REPORT_WEEK_CTES
    + """SELECT emp_id,
       COALESCE(NULLIF(CASE WHEN length(trim(concat_ws(' ', emp_firstname, emp_lastname), ' ')) > 28 THEN emp_pin
                            ELSE trim(concat_ws(' ', emp_firstname, emp_lastname), ' ') END, ''), 'Empleado') AS sheet_name
FROM emps
"""
)

ABSENT_EMPLOYEES_SQL = """
SELECT e.id AS emp_id, COALESCE(e.emp_pin, '') AS document,
       concat_ws(' ', e.emp_firstname, e.emp_lastname) AS full_name, d.dept_name
FROM hr_employee e JOIN hr_department d ON d.id = e.emp_dept
WHERE e.emp_active = 1 AND NOT EXISTS (
  SELECT 1 FROM att_punches p
  WHERE p.emp_id = e.id AND p.punch_time IS NOT NULL
    AND CAST(p.punch_time AS DATE) BETWEEN DATE '2026-04-06' AND DATE '2026-04-12')
"""

PAGE_ASSIGNMENT_SQL = REPORT_WEEK_CTES + "SELECT emp_id, page FROM numbered\n"

PAGE_COUNT_SQL = (
    REPORT_WEEK_CTES
    + """SELECT COUNT(*) AS employees, CAST(greatest(1, CAST(ceil(COUNT(*) / 15.0) AS BIGINT)) AS INTEGER) AS pages
FROM emps
"""
)

EMPLOYEE_PAGE_SQL = (
    REPORT_WEEK_CTES
    + """, last AS (SELECT greatest(1, CAST(ceil(COUNT(*) / 15.0) AS BIGINT)) AS pages FROM emps)
SELECT n.emp_id, n.page, COALESCE(n.emp_pin, '') AS document,
       concat_ws(' ', n.emp_firstname, n.emp_lastname) AS full_name, n.dept_name
FROM numbered n, last WHERE n.page = least(greatest(2, 1), last.pages)
"""
)

REPORT_PERIOD_SQL = (
    KEPT_DAYS_CTE
    + """SELECT MIN(work_date) AS period_start, MAX(work_date) AS period_end,
       COALESCE('Del ' || strftime(MIN(work_date), '%d-%m-%Y') || ' al ' || strftime(MAX(work_date), '%d-%m-%Y'), '') AS label
FROM kept_all WHERE emp_id = 7 AND work_date BETWEEN DATE '2026-04-06' AND DATE '2026-04-12'
"""
)

PAGE_TITLES_SQL = (
    REPORT_WEEK_CTES
    + """, kinds AS (
  SELECT page, CASE WHEN COUNT(DISTINCT COALESCE(emp_pin, chr(0) || 'null')) >= 2 THEN 'group' ELSE 'personal' END AS title_kind
  FROM numbered GROUP BY page
)
SELECT page, title_kind,
       CASE WHEN title_kind = 'group' THEN 'Lista de asistencia del Personal GM' ELSE 'Lista de asistencia Personal' END AS title
FROM kinds
"""
)

EMPLOYEE_STATUS_SUMMARY_SQL = (
    REPORT_WEEK_CTES
    + """SELECT emp_id,
       COUNT(*) FILTER (WHERE status = 'weekend') AS weekend_days,
       COUNT(*) FILTER (WHERE status = 'no_punch') AS no_punch_days,
       COUNT(*) FILTER (WHERE status = 'extended') AS extended_days,
       COUNT(*) FILTER (WHERE status = 'short_hours') AS short_hours_days,
       COUNT(*) FILTER (WHERE status = 'off_schedule') AS off_schedule_days,
       COUNT(*) FILTER (WHERE status = 'on_schedule') AS on_schedule_days,
       CAST(COALESCE(SUM(worked) FILTER (WHERE NOT is_weekend AND in_min IS NOT NULL), 0) AS BIGINT) AS worked_minutes
FROM g GROUP BY emp_id
"""
)

DEPARTMENT_STATUS_SUMMARY_SQL = (
    REPORT_WEEK_CTES + "SELECT dept_id, dept_name, status, COUNT(*) AS cells FROM g GROUP BY 1, 2, 3\n"
)

DEPARTMENT_DAY_PRESENCE_SQL = (
    REPORT_WEEK_CTES
    + """SELECT dept_id, dept_name, work_date, COUNT(in_min) AS present, COUNT(*) AS employees
FROM g GROUP BY 1, 2, 3
"""
)

MISSING_PUNCH_DAYS_SQL = (
    REPORT_WEEK_CTES
    + """SELECT emp_id, work_date, document, full_name, dept_name FROM g
WHERE NOT is_weekend AND in_min IS NULL
"""
)

TIMESHEET_SQL = (
    REPORT_WEEK_CTES
    + """SELECT emp_id, work_date, document, full_name, dept_name, weekday_name, date_label,
       COALESCE(first_in, '') AS first_in, COALESCE(last_out, '') AS last_out
FROM g WHERE NOT is_weekend OR in_min IS NOT NULL
"""
)

TIMESHEET_EMPLOYEE_SQL = (
    KEPT_DAYS_CTE
    + """SELECT emp_id, work_date, COALESCE(emp_pin, '') AS document,
       concat_ws(' ', emp_firstname, emp_lastname) AS full_name, dept_name,
       (['Domingo', 'Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado'])[dayofweek(work_date) + 1] AS weekday_name,
       strftime(work_date, '%d-%m-%Y') AS date_label,
       lpad(CAST(in_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(in_min % 60 AS VARCHAR), 2, '0') AS first_in,
       lpad(CAST(out_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(out_min % 60 AS VARCHAR), 2, '0') AS last_out
FROM kept_all WHERE emp_id = 7 AND work_date BETWEEN DATE '2026-04-06' AND DATE '2026-04-12'
"""
)

MONTHLY_WORKED_MINUTES_SQL = (
    KEPT_DAYS_CTE
    + """SELECT emp_id, CAST(date_trunc('month', work_date) AS DATE) AS month, COUNT(*) AS days,
       COUNT(*) FILTER (WHERE dayofweek(work_date) NOT IN (0, 6)) AS weekday_days,
       CAST(COALESCE(SUM(out_min - in_min - CASE WHEN in_min <= 780 AND out_min >= 840 THEN 60 ELSE 0 END)
            FILTER (WHERE dayofweek(work_date) NOT IN (0, 6)), 0) AS BIGINT) AS worked_minutes
FROM kept_all GROUP BY 1, 2
"""
)

SINGLE_PUNCH_DAYS_SQL = (
    KEPT_DAYS_CTE
    + """SELECT emp_id, work_date, in_min AS minute, punches FROM kept_all WHERE in_min = out_min
"""
)
