"""The report grid: every report employee on every report date.

A report's employees and dates are those with a kept employee-day in the
range; no calendar is made up, so a date nobody punched never appears.

The grid is built from one employee-level aggregate and no join: the
employee-days are grouped per employee into a map from date to
``(in_min, out_min)`` (at most one entry per day of the range), the date
axis is the set of the maps' keys (a scalar subquery over the same
aggregate, whose shuffle Spark reuses, holding at most one value per day of
the range), and each employee row is expanded over the axis with the cell
looked up in its map.  Output size is employees x axis dates, which is what
the report shows; no task ever holds more than one employee's days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeclock.functions import labels as L
from timeclock.functions.rules import day_status, exact_schedule, meets_hours, worked_minutes
from timeclock.functions.time import day_label, hhmm
from timeclock.policy import DEFAULT_POLICY, ShiftPolicy

EMPLOYEE_COLUMNS = ["emp_id", "emp_pin", "emp_firstname", "emp_lastname", "dept_id", "dept_name"]


def report_employees(days: DataFrame) -> DataFrame:
    """Distinct employees of a report, with their staff columns.

    Staff columns come from a dimension keyed by ``emp_id``, so every row of
    one employee carries the same values and any of them may be kept.
    """
    return days.select(*EMPLOYEE_COLUMNS).dropDuplicates(["emp_id"])


def report_dates(days: DataFrame) -> DataFrame:
    """Distinct dates with at least one employee-day (the date axis)."""
    return days.select("work_date").distinct()


def with_day_rules(days: DataFrame, policy: ShiftPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``worked_minutes``, ``exact_schedule``, ``meets_hours`` and
    ``status`` to punched employee-days.  Worked minutes are given on
    weekends too; the weekend rule still decides the status."""
    worked = worked_minutes("in_min", "out_min", policy)
    return days.withColumns(
        {
            "worked_minutes": worked,
            "exact_schedule": exact_schedule("in_min", "out_min", policy),
            "meets_hours": meets_hours(worked, policy),
            "status": day_status("work_date", "in_min", "out_min", policy),
        }
    )


def employee_cells(days: DataFrame) -> DataFrame:
    """One row per report employee: staff columns and ``cells``, a map from
    punched date to ``struct(in_min, out_min)``."""
    entry = F.struct(F.col("work_date"), F.struct("in_min", "out_min"))
    return days.groupBy(*EMPLOYEE_COLUMNS).agg(F.map_from_entries(F.collect_list(entry)).alias("cells"))


def cell_text(in_min: Column, out_min: Column) -> Column:
    """``in - out`` as the report shows it, ``''`` for a day without a punch."""
    return F.coalesce(F.concat(hhmm(in_min), F.lit(" - "), hhmm(out_min)), F.lit(""))


def date_axis(cells: DataFrame) -> Column:
    """The report's dates, ascending, as a scalar array column (at most one
    value per day of the range; an empty report gives an empty array)."""
    dates = cells.select(F.explode(F.map_keys("cells")).alias("work_date"))
    return dates.agg(F.array_sort(F.collect_set("work_date"))).scalar()


def attendance_grid(days: DataFrame, policy: ShiftPolicy = DEFAULT_POLICY) -> DataFrame:
    """Report employees x report dates, with times, cell text and status.

    ``days`` are the kept employee-days of the report with staff columns
    (see ``attendance_days``).  Columns: the staff columns, ``work_date,
    in_min, out_min, punched, first_in, last_out, cell_text, weekday_num,
    is_weekend, worked_minutes, status``; times are NULL and ``cell_text``
    is ``''`` where the employee did not punch.
    """
    cells = employee_cells(days)
    expanded = cells.select(*EMPLOYEE_COLUMNS, "cells", F.explode(date_axis(cells)).alias("work_date"))
    cell = F.try_element_at(F.col("cells"), F.col("work_date"))
    grid = expanded.select(
        *EMPLOYEE_COLUMNS,
        "work_date",
        cell.getField("in_min").alias("in_min"),
        cell.getField("out_min").alias("out_min"),
    )
    first_in, last_out = hhmm("in_min"), hhmm("out_min")
    return grid.withColumns(
        {
            "punched": F.col("in_min").isNotNull(),
            "first_in": first_in,
            "last_out": last_out,
            "cell_text": cell_text(F.col("in_min"), F.col("out_min")),
            "weekday_num": L.weekday_num("work_date"),
            "is_weekend": L.is_weekend("work_date"),
            "worked_minutes": worked_minutes("in_min", "out_min", policy),
            "status": day_status("work_date", "in_min", "out_min", policy),
        }
    )


def with_calendar(df: DataFrame) -> DataFrame:
    """Add ``weekday_num`` (Sunday 0), ``weekday_name``, ``is_weekend`` and
    ``date_label`` (``dd-MM-yyyy``) for ``work_date``."""
    return df.withColumns(
        {
            "weekday_num": L.weekday_num("work_date"),
            "weekday_name": L.weekday_name("work_date"),
            "is_weekend": L.is_weekend("work_date"),
            "date_label": day_label("work_date"),
        }
    )


def with_employee_labels(df: DataFrame) -> DataFrame:
    """Add ``full_name`` (NULL parts left out), ``document`` (pin or ``''``)
    and ``picker_label``."""
    name, doc = L.full_name(), L.document()
    return df.withColumns({"full_name": name, "document": doc, "picker_label": L.picker_label(name, doc)})


def timesheet_rows(grid: DataFrame) -> DataFrame:
    """Grid rows as the timesheet prints them: unpunched Saturday and Sunday
    rows are left out, unpunched weekdays keep ``''`` times."""
    rows = grid.where(~F.col("is_weekend") | F.col("punched"))
    return with_employee_labels(with_calendar(rows)).select(
        "emp_id",
        "work_date",
        "document",
        "full_name",
        "dept_name",
        "weekday_name",
        "date_label",
        F.coalesce("first_in", F.lit("")).alias("first_in"),
        F.coalesce("last_out", F.lit("")).alias("last_out"),
        "emp_pin",
        "emp_firstname",
        "emp_lastname",
        "dept_id",
        "is_weekend",
        "punched",
    )
