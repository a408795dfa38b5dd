"""Every batch job at sf0.01 against its DuckDB reference SQL.

Rows are compared as multisets after normalising values (dates and
timestamps as ISO text, maps as sorted pairs); reports whose order is part
of the result are also checked for order.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from timeclock import jobs
from timeclock.plans import attendance, audit, daily_table, dashboard, exports, payroll, presence, refresh, report, shifts, staffing

TABLES = ["att_punches", "hr_employee", "hr_department", "hr_company", "att_shift", "att_schedule"]

CASES = [
    ("attendance_detail", jobs.attendance_detail, attendance.ATTENDANCE_DETAIL_SQL),
    ("attendance_detail_today", jobs.attendance_detail_today, attendance.ATTENDANCE_DETAIL_TODAY_SQL),
    ("attendance_detail_last_7_days", jobs.attendance_detail_last_7_days, attendance.ATTENDANCE_DETAIL_LAST_7_DAYS_SQL),
    ("attendance_detail_month_to_date", jobs.attendance_detail_month_to_date, attendance.ATTENDANCE_DETAIL_MONTH_TO_DATE_SQL),
    ("punch_counts_today", jobs.punch_counts_today, dashboard.PUNCH_COUNTS_TODAY_SQL),
    ("punch_counts_7_days", jobs.punch_counts_7_days, dashboard.PUNCH_COUNTS_7_DAYS_SQL),
    ("punch_counts_30_days", jobs.punch_counts_30_days, dashboard.PUNCH_COUNTS_30_DAYS_SQL),
    ("punch_counts_month", jobs.punch_counts_month, dashboard.PUNCH_COUNTS_MONTH_SQL),
    ("punch_counts_custom", jobs.punch_counts_custom, dashboard.PUNCH_COUNTS_CUSTOM_SQL),
    ("punch_counts_by_name", jobs.punch_counts_by_name, dashboard.PUNCH_COUNTS_BY_NAME_SQL),
    ("top_employees", jobs.top_employees, dashboard.TOP_EMPLOYEES_SQL),
    ("punch_counts_by_department", jobs.punch_counts_by_department, dashboard.PUNCH_COUNTS_BY_DEPARTMENT_SQL),
    ("daily_present_headcount", jobs.daily_present_headcount, dashboard.DAILY_PRESENT_HEADCOUNT_SQL),
    ("active_employees", jobs.active_employees, dashboard.ACTIVE_EMPLOYEES_SQL),
    ("active_headcount", jobs.active_headcount, dashboard.ACTIVE_HEADCOUNT_SQL),
    ("active_without_department", jobs.active_without_department, dashboard.ACTIVE_WITHOUT_DEPARTMENT_SQL),
    ("company_name", jobs.company_name, dashboard.COMPANY_NAME_SQL),
    ("company_summary", jobs.company_summary, dashboard.COMPANY_SUMMARY_SQL),
    ("department_roster", jobs.department_roster, dashboard.DEPARTMENT_ROSTER_SQL),
    ("namesake_groups", jobs.namesake_groups, dashboard.NAMESAKE_GROUPS_SQL),
    ("day_status", jobs.day_status, report.DAY_STATUS_SQL),
    ("attendance_grid", jobs.attendance_grid, report.ATTENDANCE_GRID_SQL),
    ("employee_day_map", jobs.employee_day_map, report.EMPLOYEE_DAY_MAP_SQL),
    ("report_dates", jobs.report_dates, report.REPORT_DATES_SQL),
    ("date_axis_labels", jobs.date_axis_labels, report.DATE_AXIS_LABELS_SQL),
    ("employee_picker", jobs.employee_picker, report.EMPLOYEE_PICKER_SQL),
    ("sheet_names", jobs.sheet_names, report.SHEET_NAMES_SQL),
    ("absent_employees", jobs.absent_employees, report.ABSENT_EMPLOYEES_SQL),
    ("page_assignment", jobs.page_assignment, report.PAGE_ASSIGNMENT_SQL),
    ("page_count", jobs.page_count, report.PAGE_COUNT_SQL),
    ("employee_page", jobs.employee_page, report.EMPLOYEE_PAGE_SQL),
    ("report_period", jobs.report_period, report.REPORT_PERIOD_SQL),
    ("page_titles", jobs.page_titles, report.PAGE_TITLES_SQL),
    ("employee_status_summary", jobs.employee_status_summary, report.EMPLOYEE_STATUS_SUMMARY_SQL),
    ("department_status_summary", jobs.department_status_summary, report.DEPARTMENT_STATUS_SUMMARY_SQL),
    ("department_day_presence", jobs.department_day_presence, report.DEPARTMENT_DAY_PRESENCE_SQL),
    ("missing_punch_days", jobs.missing_punch_days, report.MISSING_PUNCH_DAYS_SQL),
    ("timesheet", jobs.timesheet, report.TIMESHEET_SQL),
    ("timesheet_employee", jobs.timesheet_employee, report.TIMESHEET_EMPLOYEE_SQL),
    ("monthly_worked_minutes", jobs.monthly_worked_minutes, report.MONTHLY_WORKED_MINUTES_SQL),
    ("single_punch_days", jobs.single_punch_days, report.SINGLE_PUNCH_DAYS_SQL),
    ("normalized_punches", jobs.normalized_punches, audit.NORMALIZED_PUNCHES_SQL),
    ("daily_first_last", jobs.daily_first_last, audit.DAILY_FIRST_LAST_SQL),
    ("dropped_punches", jobs.dropped_punches, audit.DROPPED_PUNCHES_SQL),
    ("repeated_punches", jobs.repeated_punches, audit.REPEATED_PUNCHES_SQL),
    ("replayed_punch_rows", jobs.replayed_punch_rows, audit.REPLAYED_PUNCH_ROWS_SQL),
    ("late_uploads", jobs.late_uploads, audit.LATE_UPLOADS_SQL),
    ("detail_json_export", jobs.detail_json_export, exports.DETAIL_JSON_EXPORT_SQL),
    ("timesheet_page_export", jobs.timesheet_page_export, exports.TIMESHEET_PAGE_EXPORT_SQL),
    ("employee_sheet_export", jobs.employee_sheet_export, exports.EMPLOYEE_SHEET_EXPORT_SQL),
    ("employee_sheet_export_all", jobs.employee_sheet_export_all, exports.EMPLOYEE_SHEET_EXPORT_ALL_SQL),
    ("attendance_daily_table", jobs.attendance_daily_table, daily_table.ATTENDANCE_DAILY_TABLE_SQL),
    ("attendance_daily_upsert", jobs.attendance_daily_upsert, daily_table.ATTENDANCE_DAILY_TABLE_SQL),
    ("shared_documents", jobs.shared_documents, audit.SHARED_DOCUMENTS_SQL),
    ("terminal_activity", jobs.terminal_activity, audit.TERMINAL_ACTIVITY_SQL),
    ("shift_attendance", jobs.shift_attendance, shifts.SHIFT_ATTENDANCE_SQL),
    ("schedule_mismatch", jobs.schedule_mismatch, shifts.SCHEDULE_MISMATCH_SQL),
    ("monthly_time_balance", jobs.monthly_time_balance, shifts.MONTHLY_TIME_BALANCE_SQL),
    ("closed_month_changes", jobs.closed_month_changes, payroll.CLOSED_MONTH_CHANGES_SQL),
    ("late_arrivals", jobs.late_arrivals, payroll.LATE_ARRIVALS_SQL),
    ("overtime_minutes", jobs.overtime_minutes, payroll.OVERTIME_MINUTES_SQL),
    ("department_rollup", jobs.department_rollup, staffing.DEPARTMENT_ROLLUP_SQL),
    ("presence_forecast", jobs.presence_forecast, staffing.PRESENCE_FORECAST_SQL),
    ("absence_streaks", jobs.absence_streaks, staffing.ABSENCE_STREAKS_SQL),
    ("personal_timesheet_export", jobs.personal_timesheet_export, exports.PERSONAL_TIMESHEET_EXPORT_SQL),
    ("paired_work_time", jobs.paired_work_time, presence.PAIRED_WORK_TIME_SQL),
    ("site_occupancy", jobs.site_occupancy, presence.SITE_OCCUPANCY_SQL),
    ("companion_punches", jobs.companion_punches, presence.COMPANION_PUNCHES_SQL),
    ("dashboard_refresh", jobs.dashboard_refresh, refresh.DASHBOARD_REFRESH_SQL),
]

# Reports whose row order is part of the result.
ORDERED = {
    "attendance_detail",
    "punch_counts_today",
    "punch_counts_7_days",
    "punch_counts_30_days",
    "punch_counts_month",
    "punch_counts_custom",
    "top_employees",
    "department_roster",
    "report_dates",
    "date_axis_labels",
    "employee_picker",
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _duck(sql: str, folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(_norm(v) for v in r) for r in cur.fetchall()]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    df = job(spark, sf001)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols, want = _duck(sql, sf001)
    assert df.columns == cols
    assert sorted(got, key=_key) == sorted(want, key=_key)
    if name in ORDERED:
        assert got == want


def test_sample_folder_has_the_tables(sf001):
    for t in TABLES:
        assert os.path.exists(os.path.join(sf001, f"{t}.parquet"))
