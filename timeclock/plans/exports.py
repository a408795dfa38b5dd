"""Exports: the detail as JSON records, printable timesheets per page, and
one workbook sheet per employee.

The printed and spreadsheet layouts of the dashboard become files that any
tool can lay out: each page or employee gets its own folder of CSV rows with
the header fields (title, period, sheet name, document, name, department)
as columns.  The JSON export returns its records read back; the folder-per-page and
folder-per-employee exports return the rows they wrote (the plan, not a
second listing of what may be millions of folders), and
``read_page_export`` / ``read_sheet_export`` read the files back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeclock.functions import labels as L
from timeclock.functions.time import as_date, day_label, iso_date_text
from timeclock.operators import grid as G
from timeclock.operators import paging as P
from timeclock.operators.punches import report_period_dates
from timeclock.plans.attendance import DETAIL_COLUMNS, attendance_days, detail_sql_for_range, with_clock_times
from timeclock.plans.report import KEPT_DAYS_CTE, REPORT_WEEK_CTES
from timeclock.sources import sinks
from timeclock.sources.tables import Tables

DETAIL_JSON_SCHEMA = T.StructType(
    [
        T.StructField("emp_id", T.LongType()),
        T.StructField("emp_pin", T.StringType()),
        T.StructField("emp_firstname", T.StringType()),
        T.StructField("emp_lastname", T.StringType()),
        T.StructField("dept_name", T.StringType()),
        T.StructField("work_date", T.StringType()),
        T.StructField("first_in", T.StringType()),
        T.StructField("last_out", T.StringType()),
    ]
)

PAGE_EXPORT_COLUMNS = [
    "title",
    "period",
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

PERSONAL_EXPORT_COLUMNS = ["emp_id", "work_date", "title", "period", *PAGE_EXPORT_COLUMNS[4:]]

PAGE_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("emp_id", T.LongType()),
        T.StructField("work_date", T.DateType()),
        T.StructField("document", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("dept_name", T.StringType()),
        T.StructField("weekday_name", T.StringType()),
        T.StructField("date_label", T.StringType()),
        T.StructField("first_in", T.StringType()),
        T.StructField("last_out", T.StringType()),
        T.StructField("page", T.IntegerType()),
    ]
)

SHEET_EXPORT_COLUMNS = [
    "sheet_name",
    "document",
    "full_name",
    "dept_name",
    "work_date",
    "weekday_name",
    "date_label",
    "first_in",
    "last_out",
]

SHEET_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("sheet_name", T.StringType()),
        T.StructField("document", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("dept_name", T.StringType()),
        T.StructField("work_date", T.DateType()),
        T.StructField("weekday_name", T.StringType()),
        T.StructField("date_label", T.StringType()),
        T.StructField("first_in", T.StringType()),
        T.StructField("last_out", T.StringType()),
        T.StructField("emp_id", T.LongType()),
    ]
)


def detail_json_export(tables: Tables, start: dt.date | str, end: dt.date | str, path: str) -> DataFrame:
    """Write the attendance detail of ``[start, end]`` as JSON records to
    ``path`` (NULL fields kept, dates as ``yyyy-MM-dd``) and read them back."""
    days = with_clock_times(attendance_days(tables, start, end))
    records = days.select(*[iso_date_text().alias(c) if c == "work_date" else c for c in DETAIL_COLUMNS])
    sinks.write_json_records(records, path)
    return sinks.read_json_records(tables.punches.sparkSession, path, DETAIL_JSON_SCHEMA).select(
        *DETAIL_COLUMNS
    )


def period_label(start: dt.date, end: dt.date) -> str:
    """``Del dd-MM-yyyy al dd-MM-yyyy`` for given bounds."""
    return f"Del {start:%d-%m-%Y} al {end:%d-%m-%Y}"


def timesheet_page_rows(
    tables: Tables,
    start: dt.date | str,
    end: dt.date | str,
    page_size: int = 15,
    company_tag: str = "GM",
    label_start: dt.date | str | None = None,
    label_end: dt.date | str | None = None,
    emp_id: int | None = None,
) -> DataFrame:
    """Timesheet rows of every page, tagged with ``page``, ``title`` and
    ``period``.  The period uses the label bounds when both are given, else
    the report range."""
    days = attendance_days(tables, start, end, emp_id)
    rows = G.timesheet_rows(G.attendance_grid(days))
    paged = P.assign_pages(G.report_employees(days).select("emp_id", "emp_pin"), page_size)
    titles = P.page_titles(paged).select("page", L.page_title("title_kind", company_tag).alias("title"))
    pages = paged.select("emp_id", "page").join(titles, "page", "inner")
    lo = as_date(label_start if label_start is not None and label_end is not None else start, "start")
    hi = as_date(label_end if label_start is not None and label_end is not None else end, "end")
    return rows.join(pages, "emp_id", "inner").withColumn("period", F.lit(period_label(lo, hi)))


def timesheet_page_export(
    tables: Tables,
    start: dt.date | str,
    end: dt.date | str,
    path: str,
    page_size: int = 15,
    company_tag: str = "GM",
    emp_id: int | None = None,
) -> DataFrame:
    """Write the printable timesheet: one folder per page, rows ordered by
    ``emp_id, work_date``.

    With ``emp_id`` the timesheet is that employee's alone.  The report is
    computed once, into the table ``<path>_rows`` that the folders are made
    from and whose rows are returned."""
    rows = timesheet_page_rows(tables, start, end, page_size, company_tag, emp_id=emp_id).select("page", *PAGE_EXPORT_COLUMNS)
    rows = sinks.write_parquet(rows, f"{path}_rows")
    sinks.write_folder_per_key(rows, path, "page", ["emp_id", "work_date"])
    return rows


def read_page_export(spark, path: str) -> DataFrame:
    """Read back the files written by ``timesheet_page_export``."""
    return sinks.read_folder_per_key(spark, path, PAGE_EXPORT_SCHEMA).select("page", *PAGE_EXPORT_COLUMNS)


def personal_timesheet_rows(
    tables: Tables, start: dt.date | str, end: dt.date | str, emp_id: int | None = None
) -> DataFrame:
    """The timesheet of every employee as if only that one had been chosen.

    An employee's report has no other dates than their own, so no row is blank and
    the period runs from the first to the last of them.  ``emp_id`` keeps one
    employee.
    """
    days = G.with_employee_labels(G.with_calendar(with_clock_times(attendance_days(tables, start, end, emp_id))))
    own = Window.partitionBy("emp_id")
    first, last = F.min("work_date").over(own), F.max("work_date").over(own)
    period = F.concat(F.lit("Del "), day_label(first), F.lit(" al "), day_label(last))
    return days.withColumns({"title": F.lit(L.PERSONAL_TITLE), "period": period}).select(*PERSONAL_EXPORT_COLUMNS)


def personal_timesheet_export(
    tables: Tables, preset: str, as_of: dt.date | str, path: str, emp_id: int | None = None
) -> DataFrame:
    """Write a personal timesheet per employee for a report preset (see
    ``report_period_dates``): one folder each, rows ordered by date.

    The report is computed once, into the table ``<path>_rows`` that the folders are
    made from and whose rows are returned."""
    start, end = report_period_dates(preset, as_of)
    rows = sinks.write_parquet(personal_timesheet_rows(tables, start, end, emp_id), f"{path}_rows")
    sinks.write_folder_per_key(rows, path, "emp_id", ["work_date"])
    return rows


def read_personal_export(spark, path: str) -> DataFrame:
    """Read back the files written by ``personal_timesheet_export``."""
    fields = {f.name: f for f in PAGE_EXPORT_SCHEMA}
    schema = T.StructType([fields[c] for c in (*PERSONAL_EXPORT_COLUMNS[1:], "emp_id")])
    return sinks.read_folder_per_key(spark, path, schema).select(*PERSONAL_EXPORT_COLUMNS)


def employee_sheet_rows(
    tables: Tables,
    start: dt.date | str,
    end: dt.date | str,
    page: int | None = 1,
    page_size: int = 15,
    emp_id: int | None = None,
) -> DataFrame:
    """Sheet rows of the employees on ``page`` (all report employees when
    ``page`` is None): sheet name and header fields as columns, timesheet
    day rows, ``''`` for a missing department."""
    days = attendance_days(tables, start, end, emp_id)
    rows = G.timesheet_rows(G.attendance_grid(days))
    if page is not None:
        paged = P.assign_pages(G.report_employees(days).select("emp_id"), page_size)
        rows = rows.join(paged.where(F.col("page") == int(page)).select("emp_id"), "emp_id", "left_semi")
    return rows.select(
        "emp_id",
        L.sheet_name().alias("sheet_name"),
        "document",
        "full_name",
        F.coalesce("dept_name", F.lit("")).alias("dept_name"),
        "work_date",
        "weekday_name",
        "date_label",
        "first_in",
        "last_out",
    )


def employee_sheet_export(
    tables: Tables,
    start: dt.date | str,
    end: dt.date | str,
    path: str,
    page: int | None = 1,
    page_size: int = 15,
    emp_id: int | None = None,
) -> DataFrame:
    """Write one folder per employee of ``page`` (everyone when None); an
    empty page writes no employee folder.

    With ``emp_id`` only that employee's sheet is written.  The report is
    computed once, into the table ``<path>_rows`` that the folders are made
    from and whose rows are returned."""
    rows = employee_sheet_rows(tables, start, end, page, page_size, emp_id).select("emp_id", *SHEET_EXPORT_COLUMNS)
    rows = sinks.write_parquet(rows, f"{path}_rows")
    sinks.write_folder_per_key(rows, path, "emp_id", ["work_date"])
    return rows


def read_sheet_export(spark, path: str) -> DataFrame:
    """Read back the files written by ``employee_sheet_export``."""
    return sinks.read_folder_per_key(spark, path, SHEET_EXPORT_SCHEMA).select("emp_id", *SHEET_EXPORT_COLUMNS)


# ---------------------------------------------------------------------------
# DuckDB reference SQL for the standard report week 2026-04-06 .. 2026-04-12, and
# for the month to date of 2026-04-15.

PERSONAL_TIMESHEET_EXPORT_SQL = KEPT_DAYS_CTE + """
SELECT emp_id, work_date, 'Lista de asistencia Personal' AS title,
       'Del ' || strftime(MIN(work_date) OVER own, '%d-%m-%Y') || ' al ' || strftime(MAX(work_date) OVER own, '%d-%m-%Y') AS period,
       COALESCE(emp_pin, '') AS document, concat_ws(' ', emp_firstname, emp_lastname) AS full_name, dept_name,
       (['Domingo', 'Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado'])[dayofweek(work_date) + 1] AS weekday_name,
       strftime(work_date, '%d-%m-%Y') AS date_label,
       printf('%02d:%02d', in_min // 60, in_min % 60) AS first_in, printf('%02d:%02d', out_min // 60, out_min % 60) AS last_out
FROM kept_all WHERE work_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-15'
WINDOW own AS (PARTITION BY emp_id)
"""

DETAIL_JSON_EXPORT_SQL = """
SELECT emp_id, emp_pin, emp_firstname, emp_lastname, dept_name,
       strftime(work_date, '%Y-%m-%d') AS work_date, first_in, last_out
FROM ({detail}) AS detail
""".format(detail=detail_sql_for_range("2026-04-06", "2026-04-12"))

_PAGED_TIMESHEET_SQL = (
    REPORT_WEEK_CTES
    + """, titles AS (
  SELECT page, CASE WHEN COUNT(DISTINCT COALESCE(emp_pin, chr(0) || 'null')) >= 2
                    THEN 'Lista de asistencia del Personal GM' ELSE 'Lista de asistencia Personal' END AS title
  FROM numbered GROUP BY page
), sheet AS (
  SELECT g.*, n.page, t.title,
         COALESCE(NULLIF(CASE WHEN length(trim(g.full_name, ' ')) > 28 THEN g.emp_pin
                              ELSE trim(g.full_name, ' ') END, ''), 'Empleado') AS sheet_name
  FROM g JOIN numbered n ON n.emp_id = g.emp_id JOIN titles t ON t.page = n.page
  WHERE NOT g.is_weekend OR g.in_min IS NOT NULL
)
"""
)

TIMESHEET_PAGE_EXPORT_SQL = (
    _PAGED_TIMESHEET_SQL
    + """SELECT page, title, 'Del 06-04-2026 al 12-04-2026' AS period, emp_id, work_date, document, full_name,
       dept_name, weekday_name, date_label, COALESCE(first_in, '') AS first_in, COALESCE(last_out, '') AS last_out
FROM sheet
"""
)

_SHEET_EXPORT_SELECT = """SELECT emp_id, sheet_name, document, full_name, COALESCE(dept_name, '') AS dept_name, work_date,
       weekday_name, date_label, COALESCE(first_in, '') AS first_in, COALESCE(last_out, '') AS last_out
FROM sheet
"""

EMPLOYEE_SHEET_EXPORT_SQL = _PAGED_TIMESHEET_SQL + _SHEET_EXPORT_SELECT + "WHERE page = 1\n"
EMPLOYEE_SHEET_EXPORT_ALL_SQL = _PAGED_TIMESHEET_SQL + _SHEET_EXPORT_SELECT
