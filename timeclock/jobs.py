"""Batch jobs: one ``(spark, path)`` entry point per report.

``path`` is the folder holding the four tables (``att_punches``,
``hr_employee``, ``hr_department``, ``hr_company``, each ``<name>.parquet``).
Each job reads the tables with their declared schemas, applies the report's
plan with the settings in ``RunSettings`` and returns a lazy DataFrame; jobs
that write files write under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from timeclock import schema as S
from timeclock.operators.punches import report_period_dates
from timeclock.plans import approx as AP
from timeclock.plans import attendance as A
from timeclock.plans import audit as AU
from timeclock.plans import daily_table as DT
from timeclock.plans import dashboard as D
from timeclock.plans import exports as EX
from timeclock.plans import payroll as PR
from timeclock.plans import presence as PS
from timeclock.plans import refresh as RF
from timeclock.plans import report as R
from timeclock.plans import shifts as SH
from timeclock.plans import staffing as ST
from timeclock.policy import DEFAULT_POLICY, ShiftPolicy
from timeclock.sources import sinks
from timeclock.sources.storage import new_run_dir
from timeclock.sources.tables import Tables, read_table, scan_tables


@dataclass(frozen=True)
class RunSettings:
    """Parameters of the bundled jobs.

    ``start``/``end`` is the report week, ``history_start``/``history_end`` the
    quarter searched for absences, ``late_grace`` the minutes after the shift's start
    that are not late, ``as_of`` the reference date that
    stands in for "today" (jobs never read the machine clock), ``forecast_from`` the
    last day that the presence forecast knows, ``emp_id`` the
    employee of the single-employee reports, ``page`` the requested page,
    ``policy`` the shift the day rules judge against.  ``only_emp`` limits every
    report over a date range to one employee, its dates and pages included.
    """

    start: dt.date = dt.date(2026, 4, 6)
    end: dt.date = dt.date(2026, 4, 12)
    as_of: dt.date = dt.date(2026, 4, 15)
    forecast_from: dt.date = dt.date(2026, 5, 17)
    custom_start: dt.datetime = dt.datetime(2026, 4, 1, 0, 0, 0)
    custom_end: dt.datetime = dt.datetime(2026, 4, 7, 0, 0, 0)
    emp_id: int = 7
    page: int = 2
    page_size: int = 15
    company_tag: str = "GM"
    history_start: dt.date = dt.date(2026, 3, 2)
    history_end: dt.date = dt.date(2026, 5, 31)
    late_grace: int = 10
    upload_cutoff: dt.datetime = dt.datetime(2026, 5, 15, 0, 0, 0)
    policy: ShiftPolicy = DEFAULT_POLICY
    only_emp: int | None = None

    def for_preset(self, preset: str) -> RunSettings:
        """These settings with the report range of a preset relative to ``as_of``."""
        start, end = report_period_dates(preset, self.as_of)
        return replace(self, start=start, end=end)


STANDARD = RunSettings()


def report_tables(spark: SparkSession, path: str, settings: RunSettings) -> Tables:
    """The tables for a report over a date range, of the chosen employee if there is one."""
    tables = scan_tables(spark, path)
    return tables if settings.only_emp is None else tables.only_employee(settings.only_emp)


def attendance_detail(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """First and last punch per employee and day of the report week."""
    return A.attendance_detail(report_tables(spark, path, settings), settings.start, settings.end)


def attendance_detail_today(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """The detail of the single day ``as_of``."""
    return A.attendance_detail_preset(report_tables(spark, path, settings), "today", settings.as_of)


def attendance_detail_last_7_days(
    spark: SparkSession, path: str, settings: RunSettings = STANDARD
) -> DataFrame:
    """The detail of ``as_of`` and the six days before it (the default view)."""
    return A.attendance_detail_preset(report_tables(spark, path, settings), "last_7_days", settings.as_of)


def attendance_detail_month_to_date(
    spark: SparkSession, path: str, settings: RunSettings = STANDARD
) -> DataFrame:
    """The detail from the first of ``as_of``'s month through ``as_of``."""
    return A.attendance_detail_preset(report_tables(spark, path, settings), "month_to_date", settings.as_of)


# --- dashboard summaries -----------------------------------------------------


def punch_counts_today(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Punches per day dated ``as_of``."""
    return D.daily_punch_counts(scan_tables(spark, path), "today", settings.as_of)


def punch_counts_7_days(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Punches per day from midnight six days before ``as_of`` on."""
    return D.daily_punch_counts(scan_tables(spark, path), "last_7_days", settings.as_of)


def punch_counts_30_days(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Punches per day from midnight 29 days before ``as_of`` on."""
    return D.daily_punch_counts(scan_tables(spark, path), "last_30_days", settings.as_of)


def punch_counts_month(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Punches per day of ``as_of``'s calendar month."""
    return D.daily_punch_counts(scan_tables(spark, path), "this_month", settings.as_of)


def punch_counts_custom(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Punches per day in the closed timestamp range of the settings."""
    return D.daily_punch_counts(
        scan_tables(spark, path), "custom", start=settings.custom_start, end=settings.custom_end
    )


def punch_counts_by_name(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Punches of ``as_of``'s month per employee name pair."""
    return D.punch_counts_by_name(scan_tables(spark, path), settings.as_of)


def top_employees(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """The five name pairs with most punches in ``as_of``'s month."""
    return D.top_employees(scan_tables(spark, path), settings.as_of)


def punch_counts_by_department(
    spark: SparkSession, path: str, settings: RunSettings = STANDARD
) -> DataFrame:
    """Punches per department and day of the report week."""
    return D.punch_counts_by_department(report_tables(spark, path, settings), settings.start, settings.end)


def daily_present_headcount(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Employees present per date, over all dates."""
    return D.daily_present_headcount(scan_tables(spark, path))


def active_employees(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Active employees."""
    return D.active_employee_list(scan_tables(spark, path))


def active_headcount(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Number of active employees."""
    return D.active_headcount(scan_tables(spark, path))


def active_without_department(
    spark: SparkSession, path: str, settings: RunSettings = STANDARD
) -> DataFrame:
    """Active employees left out of the roster for lack of a department."""
    return D.active_without_department(scan_tables(spark, path))


def company_name(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """The company name shown on the dashboard."""
    return D.company_name(scan_tables(spark, path))


def company_summary(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Dashboard header: company name and active headcount."""
    return D.company_summary(scan_tables(spark, path))


def department_roster(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Active staff per department name."""
    return D.department_roster(scan_tables(spark, path))


def namesake_groups(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Name pairs shared by two or more employee ids."""
    return D.namesake_groups(scan_tables(spark, path))


# --- the attendance report ---------------------------------------------------


def day_status(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Worked minutes and verdict of every punched day of the report week."""
    return R.day_status(report_tables(spark, path, settings), settings.start, settings.end, settings.policy)


def attendance_grid(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Every report employee on every report date, with status."""
    return R.attendance_grid(report_tables(spark, path, settings), settings.start, settings.end, settings.policy)


def employee_day_map(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Per report employee, a map from punched date to ``in - out`` text."""
    return R.employee_day_map(report_tables(spark, path, settings), settings.start, settings.end)


def report_dates(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """The report's date axis."""
    return R.report_dates(report_tables(spark, path, settings), settings.start, settings.end)


def date_axis_labels(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Column headers of the matrix."""
    return R.date_axis_labels(report_tables(spark, path, settings), settings.start, settings.end)


def employee_picker(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """The report's employee chooser."""
    return R.employee_picker(report_tables(spark, path, settings), settings.start, settings.end)


def sheet_names(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Workbook sheet names of the report employees."""
    return R.sheet_names(report_tables(spark, path, settings), settings.start, settings.end)


def attendance_matrix_employee(
    spark: SparkSession, path: str, settings: RunSettings = STANDARD
) -> DataFrame:
    """The matrix of one employee: one row, one column per punched date."""
    return R.attendance_matrix(
        report_tables(spark, path, settings), settings.start, settings.end, emp_id=settings.emp_id
    )


def attendance_matrix(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """The matrix of all report employees, one column per axis date."""
    return R.attendance_matrix(report_tables(spark, path, settings), settings.start, settings.end)


def attendance_matrix_status(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """The matrix of all report employees holding each cell's day status."""
    return R.attendance_matrix(
        report_tables(spark, path, settings), settings.start, settings.end, value="status", policy=settings.policy
    )


def attendance_matrix_page(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """The matrix of the requested (clamped) page of report employees."""
    return R.attendance_matrix(
        report_tables(spark, path, settings), settings.start, settings.end, page=settings.page, page_size=settings.page_size
    )


def absent_employees(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Active staff without any punch in the report week."""
    return R.absent_employees(report_tables(spark, path, settings), settings.start, settings.end)


def page_assignment(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Page of every report employee."""
    return R.page_assignment(report_tables(spark, path, settings), settings.start, settings.end, settings.page_size)


def page_count(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Number of report employees and pages."""
    return R.page_count(report_tables(spark, path, settings), settings.start, settings.end, settings.page_size)


def employee_page(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Employees of the requested (clamped) page."""
    return R.employee_page(
        report_tables(spark, path, settings), settings.start, settings.end, settings.page, settings.page_size
    )


def report_period(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Period label of the single-employee report without given bounds."""
    return R.report_period(report_tables(spark, path, settings), settings.start, settings.end, emp_id=settings.emp_id)


def page_titles(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Title of each report page."""
    return R.page_titles(
        report_tables(spark, path, settings), settings.start, settings.end, settings.page_size, settings.company_tag
    )


def employee_status_summary(
    spark: SparkSession, path: str, settings: RunSettings = STANDARD
) -> DataFrame:
    """Status counts and weekday minutes per report employee."""
    return R.employee_status_summary(report_tables(spark, path, settings), settings.start, settings.end, settings.policy)


def department_status_summary(
    spark: SparkSession, path: str, settings: RunSettings = STANDARD
) -> DataFrame:
    """Status counts per department."""
    return R.department_status_summary(report_tables(spark, path, settings), settings.start, settings.end, settings.policy)


def department_day_presence(
    spark: SparkSession, path: str, settings: RunSettings = STANDARD
) -> DataFrame:
    """Present versus all report employees per department and date."""
    return R.department_day_presence(report_tables(spark, path, settings), settings.start, settings.end)


def missing_punch_days(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Weekday grid cells without a punch."""
    return R.missing_punch_days(report_tables(spark, path, settings), settings.start, settings.end)


def timesheet(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Long-form timesheet of the report week."""
    return R.timesheet(report_tables(spark, path, settings), settings.start, settings.end)


def timesheet_employee(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Timesheet of one employee."""
    return R.timesheet(report_tables(spark, path, settings), settings.start, settings.end, emp_id=settings.emp_id)


def monthly_worked_minutes(
    spark: SparkSession, path: str, settings: RunSettings = STANDARD
) -> DataFrame:
    """Punched days and weekday minutes per employee and month, all history."""
    return R.monthly_worked_minutes(scan_tables(spark, path), settings.policy)


def single_punch_days(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Kept days whose first and last punch share a minute."""
    return R.single_punch_days(scan_tables(spark, path))


# --- audits --------------------------------------------------------------------


def normalized_punches(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Each distinct punch split into date and minute of day."""
    return AU.normalized_punches(scan_tables(spark, path))


def daily_first_last(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """First and last minute per employee and day over all punches."""
    return AU.daily_first_last(scan_tables(spark, path))


def dropped_punches(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Punches the detail never uses, with the reason, written as a
    quarantine table under the shared folder and read back."""
    out = new_run_dir(spark, "dropped_punches")
    sinks.write_parquet(AU.dropped_punches(scan_tables(spark, path)), out)
    return spark.read.parquet(out).select("punch_id", "emp_id", "punch_time", "reason")


def repeated_punches(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Double taps within one minute."""
    return AU.repeated_punches(scan_tables(spark, path))


def replayed_punch_rows(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Punch ids delivered in more than one row (checked to be copies)."""
    return AU.replayed_punch_rows(scan_tables(spark, path))


def late_uploads(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Punches uploaded more than a day after they were made."""
    return AU.late_uploads(scan_tables(spark, path))


def shared_documents(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Document numbers held by two or more employee records."""
    return AU.shared_documents(scan_tables(spark, path))


def terminal_activity(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Punches per clock and upload date, with the share stamped in the year 2000."""
    return AU.terminal_activity(scan_tables(spark, path))


# --- shifts, payroll and staffing ----------------------------------------------


def _shift_tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Punches, shift assignments and shifts."""
    return tuple(read_table(spark, path, name) for name in (S.PUNCHES, S.SCHEDULE, S.SHIFTS))


def shift_attendance(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Every shift day of every employee, judged by their own shift."""
    return SH.shift_attendance(*_shift_tables(spark, path))


def schedule_mismatch(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Shift assignments that the punches contradict, with the shift that fits."""
    return SH.schedule_mismatch(*_shift_tables(spark, path))


def monthly_time_balance(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Minutes owed and worked per employee and month, written by month and read back."""
    return SH.write_time_balance(*_shift_tables(spark, path), new_run_dir(spark, "monthly_time_balance"))


def closed_month_changes(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Employee-days that late punches changed after their month was closed."""
    return PR.closed_month_changes(scan_tables(spark, path))


def late_arrivals(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Late days per employee and month."""
    return PR.late_arrivals(scan_tables(spark, path), settings.late_grace, settings.policy)


def overtime_minutes(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Extended days and overtime per employee and month."""
    return PR.overtime_minutes(scan_tables(spark, path), settings.policy)


def department_rollup(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Headcount and daily presence of departments with all below them."""
    return ST.department_rollup(scan_tables(spark, path))


def absence_streaks(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Runs of consecutive workdays on which an employee never punched."""
    return ST.absence_streaks(scan_tables(spark, path), settings.history_start, settings.history_end)


def presence_forecast(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """People expected per department on each of the next 14 days."""
    return ST.presence_forecast(scan_tables(spark, path), settings.forecast_from)


def paired_work_time(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Time worked per attendance, from pairs of in and out punches."""
    return PS.paired_work_time(scan_tables(spark, path).punches)


def site_occupancy(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """People on site per hour, and at most at once."""
    return PS.site_occupancy(scan_tables(spark, path).punches)


def companion_punches(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Pairs of employees who repeatedly punch right after one another."""
    return PS.companion_punches(scan_tables(spark, path).punches)


# --- exports and stored tables -----------------------------------------------


def detail_json_export(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """The week's detail written as JSON records, read back."""
    out = new_run_dir(spark, "detail_json_export")
    return EX.detail_json_export(report_tables(spark, path, settings), settings.start, settings.end, out)


def timesheet_page_export(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """The printable timesheet, one folder per page, read back."""
    out = new_run_dir(spark, "timesheet_page_export")
    return EX.timesheet_page_export(
        report_tables(spark, path, settings), settings.start, settings.end, out, settings.page_size, settings.company_tag
    )


def employee_sheet_export(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Workbook sheets of page 1, one folder per employee, read back."""
    out = new_run_dir(spark, "employee_sheet_export")
    return EX.employee_sheet_export(
        report_tables(spark, path, settings), settings.start, settings.end, out, page=1, page_size=settings.page_size
    )


def employee_sheet_export_all(
    spark: SparkSession, path: str, settings: RunSettings = STANDARD
) -> DataFrame:
    """Workbook sheets of every report employee, read back."""
    out = new_run_dir(spark, "employee_sheet_export_all")
    return EX.employee_sheet_export(report_tables(spark, path, settings), settings.start, settings.end, out, page=None)


def personal_timesheet_export(
    spark: SparkSession, path: str, settings: RunSettings = STANDARD
) -> DataFrame:
    """A personal timesheet per employee for the month to date, one folder each."""
    out = new_run_dir(spark, "personal_timesheet_export")
    return EX.personal_timesheet_export(scan_tables(spark, path), "month_to_date", settings.as_of, out, settings.only_emp)


def dashboard_refresh(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Detail, matrix and timesheet of every preset, written; one row per preset."""
    out = new_run_dir(spark, "dashboard_refresh")
    return RF.dashboard_refresh(scan_tables(spark, path), settings.as_of, out, settings.page_size, settings.only_emp)


def attendance_daily_table(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """The full-history daily table, partitioned by date, read back.

    The table is written once in full and then rewritten for the report
    week, the usual daily rerun; the result must be unchanged by it.
    """
    out = new_run_dir(spark, "attendance_daily_table")
    tables = scan_tables(spark, path)
    DT.load_daily_table(tables, out)
    DT.load_daily_table(tables, out, settings.start, settings.end)
    return DT.read_daily_table(spark, out, tables)


def attendance_daily_upsert(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """The daily table loaded from punches uploaded by the cutoff, then
    merged with the punches uploaded after it; read back."""
    out = new_run_dir(spark, "attendance_daily_upsert")
    tables = scan_tables(spark, path)
    early = replace(tables, punches=DT.punches_uploaded_until(tables.punches, settings.upload_cutoff))
    DT.load_daily_table(early, out)
    DT.merge_late_punches(out, DT.punches_uploaded_after(tables.punches, settings.upload_cutoff))
    return DT.read_daily_table(spark, out, tables)


# --- approximate figures -------------------------------------------------------


def approx_present_headcount(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Estimated distinct employees punching per date."""
    return AP.approx_present_headcount(scan_tables(spark, path))


def approx_top_employees(spark: SparkSession, path: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Estimated monthly top five name pairs."""
    return AP.approx_top_employees(scan_tables(spark, path), settings.as_of)
