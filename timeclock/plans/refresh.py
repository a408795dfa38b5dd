"""The nightly refresh: every report of the attendance page, stored for each period."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.functions.time import as_date, date_literal
from timeclock.operators import grid as G
from timeclock.operators import paging as P
from timeclock.operators.punches import REPORT_PRESETS, report_period_dates
from timeclock.plans.attendance import DETAIL_COLUMNS, attendance_days, with_clock_times
from timeclock.plans.report import TIMESHEET_COLUMNS, matrix_of_days
from timeclock.sources import sinks
from timeclock.sources.tables import Tables


def dashboard_refresh(
    tables: Tables,
    as_of: dt.date | str,
    path: str,
    page_size: int = 15,
    emp_id: int | None = None,
    custom: tuple[dt.date | str, dt.date | str] | None = None,
) -> DataFrame:
    """Write detail, matrix and timesheet of every report preset under
    ``<path>/<preset>/`` and return one row per preset that says what was written.

    ``custom``, a first and a last day, adds a preset of that name; ``emp_id`` limits
    everything to one employee.  Punches are read once: their employee-days over all
    periods are stored, and every report is made from those.
    """
    periods = {preset: report_period_dates(preset, as_of) for preset in REPORT_PRESETS}
    if custom is not None:
        periods["custom"] = (as_date(custom[0], "start"), as_date(custom[1], "end"))
    first, last = min(lo for lo, _ in periods.values()), max(hi for _, hi in periods.values())
    days = sinks.write_parquet(attendance_days(tables, first, last, emp_id), f"{path}/employee_days")
    written = [_refresh_period(days, preset, *bounds, path, page_size) for preset, bounds in periods.items()]
    return reduce(DataFrame.unionAll, written)


def _refresh_period(days: DataFrame, preset: str, start: dt.date, end: dt.date, path: str, page_size: int) -> DataFrame:
    days = days.where(F.col("work_date").between(date_literal(start), date_literal(end)))
    detail = sinks.write_parquet(with_clock_times(days).select(*DETAIL_COLUMNS), f"{path}/{preset}/detail")
    sinks.write_parquet(matrix_of_days(days), f"{path}/{preset}/matrix")
    timesheet = sinks.write_parquet(G.timesheet_rows(G.attendance_grid(days)).select(*TIMESHEET_COLUMNS), f"{path}/{preset}/timesheet")
    pages = P.page_count(G.report_employees(days).select("emp_id"), page_size)
    return pages.select(
        F.lit(preset).alias("preset"),
        date_literal(start).alias("start_date"),
        date_literal(end).alias("end_date"),
        "employees",
        G.report_dates(days).agg(F.count("*")).scalar().alias("dates"),
        detail.agg(F.count("*")).scalar().alias("detail_rows"),
        timesheet.agg(F.count("*")).scalar().alias("timesheet_rows"),
        F.col("pages").cast("bigint").alias("pages"),
    )


# ---------------------------------------------------------------------------
# DuckDB reference SQL for 2026-04-15.

DASHBOARD_REFRESH_SQL = """
WITH kept AS (
  SELECT DISTINCT p.emp_id, CAST(p.punch_time AS DATE) AS d
  FROM att_punches p JOIN hr_employee e ON e.id = p.emp_id JOIN hr_department t ON t.id = e.emp_dept
  WHERE p.punch_time IS NOT NULL
), r(preset, lo, hi) AS (
  VALUES ('today', DATE '2026-04-15', DATE '2026-04-15'), ('last_7_days', DATE '2026-04-09', DATE '2026-04-15'),
         ('month_to_date', DATE '2026-04-01', DATE '2026-04-15')
), k AS (
  SELECT r.preset, kept.* FROM r JOIN kept ON d BETWEEN lo AND hi
), grid AS (
  SELECT e.preset, e.emp_id, a.d, EXISTS (SELECT 1 FROM k WHERE k.preset = e.preset AND k.emp_id = e.emp_id AND k.d = a.d) AS punched
  FROM (SELECT DISTINCT preset, emp_id FROM k) e JOIN (SELECT DISTINCT preset, d FROM k) a ON a.preset = e.preset
)
SELECT preset, lo AS start_date, hi AS end_date,
       (SELECT COUNT(DISTINCT emp_id) FROM k WHERE k.preset = r.preset) AS employees,
       (SELECT COUNT(DISTINCT d) FROM k WHERE k.preset = r.preset) AS dates,
       (SELECT COUNT(*) FROM k WHERE k.preset = r.preset) AS detail_rows,
       (SELECT COUNT(*) FROM grid g WHERE g.preset = r.preset AND (punched OR isodow(g.d) < 6)) AS timesheet_rows,
       (SELECT CAST(greatest(1, ceil(COUNT(DISTINCT emp_id) / 15)) AS BIGINT) FROM k WHERE k.preset = r.preset) AS pages
FROM r
"""
