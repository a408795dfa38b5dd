"""Hand-derived results of the staffing, payroll and paging reports.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from dataclasses import replace

import pytest

from tests.edge_tables import AS_OF, END, START, empty_tables
from timeclock.operators.organisation import department_branches
from timeclock.operators.paging import assign_pages, number_by_id
from timeclock.plans import audit, exports, payroll, refresh, report, staffing
from timeclock.schema import DEPARTMENT_SCHEMA, EMPLOYEE_SCHEMA, PUNCH_SCHEMA
from timeclock.sources.tables import tables_from_frames


def tables(spark, punches=(), employees=(), departments=((1, "A", "A", None),)):
    """``punches`` are (emp_id, time, upload time); ``employees`` (id, pin, department, active)."""
    when = lambda t: dt.datetime.fromisoformat(t) if t else None
    made = [(i, e, when(t), "0", 1, "SN", None, when(u)) for i, (e, t, u) in enumerate(punches)]
    staff = [(i, pin, "N", None, dept, active, None, dt.datetime(2026, 1, 1)) for i, pin, dept, active in employees]
    return tables_from_frames(
        spark, spark.createDataFrame(made, PUNCH_SCHEMA), spark.createDataFrame(staff, EMPLOYEE_SCHEMA), spark.createDataFrame(list(departments), DEPARTMENT_SCHEMA)
    )


def test_branches_of_a_deep_tree_and_of_a_cycle(spark):
    chain = [(i, "", "", i - 1 if i else None) for i in range(40)]
    odd = [(100, "", "", 102), (101, "", "", 100), (102, "", "", 101), (103, "", "", 100), (104, "", "", 999), (105, "", "", 105)]
    got = {tuple(r) for r in department_branches(spark.createDataFrame(chain + odd, DEPARTMENT_SCHEMA)).collect()}
    ring = {100, 101, 102}
    want = {(i, j) for i in range(40) for j in range(i, 40)} | {(i, j) for i in ring for j in ring | {103}}
    assert got == want | {(103, 103), (104, 104), (105, 105)}


def test_rollup_counts_everybody_once(spark):
    # 1 above 2 above 3; 4 and 5 are each other's parent; 6 has an unknown parent.
    departments = [(1, "", "Top", None), (2, "", "Mid", 1), (3, "", None, 2), (4, "", "X", 5), (5, "", "Y", 4), (6, "", "Z", 99)]
    employees = [(1, "", 1, 1), (2, "", 3, 1), (3, "", 3, 0), (4, "", 4, 1), (5, "", 5, None), (6, "", 99, 1), (7, "", None, 1)]
    punches = [(e, f"2026-04-06 0{h}:00:00", None) for e in range(1, 9) for h in (8, 9)]
    got = {(r.dept_id, r.headcount, r.present) for r in staffing.department_rollup(tables(spark, punches, employees, departments)).collect()}
    assert got == {(1, 2, 3), (2, 1, 2), (3, 1, 2), (4, 1, 2), (5, 1, 2), (6, 0, 0)}


def test_streaks_pass_weekends_and_dates_nobody_punched(spark):
    # Workdays are Thu 2, Fri 3, Mon 6, Wed 8 and Thu 9 April; nobody punched on Tue 7.
    everyday = [(1, f"2026-04-{d:02} 08:00:00", None) for d in (2, 3, 6, 8, 9)]
    others = [(2, "2026-04-02 08:00:00", None), (2, "2026-04-09 08:00:00", None), (3, "2026-04-04 08:00:00", None), (4, "2026-04-06 08:00:00", None)]
    people = [(i, "", 1, 1) for i in range(1, 6)]
    got = {tuple(r) for r in staffing.absence_streaks(tables(spark, everyday + others, people), "2026-04-01", "2026-04-30").collect()}
    day = lambda d: dt.date(2026, 4, d)
    assert got == {(2, day(3), day(8), 3), (3, day(2), day(9), 5), (4, day(2), day(3), 2), (4, day(8), day(9), 2)}


def test_only_late_punches_that_change_a_day_are_reported(spark):
    punches = [
        (1, "2026-04-30 08:00:00", "2026-04-30 08:01:00"),
        (1, "2026-04-30 17:00:30", "2026-05-01 00:00:00"),  # arrives as the month closes
        (2, "2026-04-30 08:00:00", None),
        (2, "2026-04-30 17:00:00", "2026-04-30 17:01:00"),
        (2, "2026-04-30 12:00:00", "2026-05-09 00:00:00"),  # late, between the others
        (3, "2026-04-29 09:00:00", "2026-05-02 00:00:00"),  # nothing was known
        (9, "2026-04-29 09:00:00", "2026-05-02 00:00:00"),  # unknown employee
    ]
    got = payroll.closed_month_changes(tables(spark, punches * 2, [(i, "", 1, 1) for i in (1, 2, 3)]))
    assert {tuple(r) for r in got.collect()} == {(1, dt.date(2026, 4, 30), 480, 480, 480, 1020), (3, dt.date(2026, 4, 29), None, None, 540, 540)}


def test_late_and_extended_days(spark):
    days = [("06", "08:10:59", "17:00:00"), ("07", "08:11:00", "18:30:00"), ("08", "08:00:00", "17:01:00"), ("11", "09:00:00", "20:00:00")]
    punches = [(1, f"2026-04-{d} {t}", None) for d, i, o in days for t in (i, o)]
    given, april = tables(spark, punches, [(1, "", 1, 1)]), dt.date(2026, 4, 1)
    assert [tuple(r) for r in payroll.late_arrivals(given).collect()] == [(1, april, 1)]
    assert [tuple(r) for r in payroll.overtime_minutes(given).collect()] == [(1, april, 2, 91)]


def test_spellings_of_one_document_meet(spark):
    pins = [" 01234567\t", "1234567", "01234567 ", "123456789", "123 456", None, "", " 　", "123456789\n", "0000001X", "1x"]
    got = audit.shared_documents(tables(spark, (), [(i, p, 1, 1) for i, p in enumerate(pins)]))
    assert {(r.document, r.employees, tuple(r.ids)) for r in got.collect()} == {("01234567", 3, (0, 1, 2)), ("123456789", 2, (3, 8))}


def test_terminal_activity(spark):
    punches = [(None, "2000-01-02 08:00:00", "2026-04-06 08:00:00"), (1, None, "2026-04-06 09:00:00"), (1, "2026-04-06 08:00:00", None)]
    got = audit.terminal_activity(tables(spark, punches)).collect()
    assert {tuple(r) for r in got} == {("SN", dt.date(2026, 4, 6), 2, 1, 0.5), ("SN", None, 1, 0, 0.0)}


@pytest.mark.parametrize("ranges", [1, 4, 256])
def test_ids_over_the_whole_range_are_numbered_in_order(spark, ranges):
    rng = random.Random(1)
    ids = {rng.randrange(-(1 << 63), 1 << 63) for _ in range(700)} | set(range(300)) | {-(1 << 63), (1 << 63) - 1}
    frame = spark.createDataFrame([(i,) for i in ids], "emp_id long").repartition(5)
    got = {r.emp_id: r.number for r in number_by_id(frame, ranges=ranges).collect()}
    assert got == {x: n for n, x in enumerate(sorted(ids), 1)}
    assert assign_pages(frame.limit(0)).collect() == []


def test_a_page_of_the_matrix_is_not_expanded_over_dates(edge):
    page = report.attendance_matrix(edge, START, END, page=2, page_size=3)
    assert [r.emp_id for r in page.collect()] == [4, 5, 10]
    plan = page._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Expand" not in plan


@pytest.mark.parametrize("preset,first", [("today", 10), ("last_7_days", 4), ("month_to_date", 3)])
def test_personal_timesheets(spark, edge, out_dir, preset, first):
    rows = exports.personal_timesheet_export(edge, preset, AS_OF, f"{out_dir}/all")
    own = {r.emp_id: r for r in rows.collect()}
    days = (first, 10) if first < 10 else (10, 10)
    assert own[10].period == f"Del {days[0]:02}-01-2024 al {days[1]:02}-01-2024" and own[10].title == "Lista de asistencia Personal"
    assert sorted(exports.read_personal_export(spark, f"{out_dir}/all").collect()) == sorted(rows.collect())
    one = exports.personal_timesheet_export(edge, preset, AS_OF, f"{out_dir}/one", emp_id=10)
    assert sorted(one.collect()) == sorted(rows.where("emp_id = 10").collect())


def test_personal_timesheets_have_one_file_each(edge, out_dir):
    rows = exports.personal_timesheet_export(edge, "month_to_date", AS_OF, f"{out_dir}/all")
    files = {f"emp_id={r.emp_id}": ["rows.csv"] for r in rows.collect()}
    assert {f.name: os.listdir(f) for f in os.scandir(f"{out_dir}/all") if f.is_dir()} == files


def test_refresh_writes_every_period(spark, edge, out_dir):
    got = refresh.dashboard_refresh(edge, AS_OF, f"{out_dir}/all", page_size=2, custom=(START, "2024-01-08")).collect()
    figures = {r.preset: (r.employees, r.dates, r.detail_rows, r.timesheet_rows, r.pages) for r in got}
    # Saturday 6 and Monday 8 January: five employees, of whom one also punched on the Saturday.
    assert figures["custom"] == (5, 2, 6, 6, 3) and figures["today"] == (2, 1, 2, 2, 1)
    for preset, (_, _, detail, timesheet, _) in figures.items():
        assert spark.read.parquet(f"{out_dir}/all/{preset}/detail").count() == detail
        assert spark.read.parquet(f"{out_dir}/all/{preset}/timesheet").count() == timesheet
    one = refresh.dashboard_refresh(edge, AS_OF, f"{out_dir}/one", emp_id=7).collect()
    assert {(r.employees, r.dates, r.pages) for r in one} == {(0, 0, 1)}


def test_reports_without_rows(spark, out_dir):
    none = empty_tables(spark)
    assert staffing.department_rollup(none).collect() == staffing.absence_streaks(none, START, END).collect() == []
    assert payroll.closed_month_changes(none).collect() == audit.shared_documents(none).collect() == []
    assert exports.personal_timesheet_export(replace(none), "today", AS_OF, f"{out_dir}/none").collect() == []


def test_forecast_repeats_the_usual_weekday(spark):
    # Department 1: two people on Monday the 4th, one on Monday the 11th.  Department 2 opened on the 11th.
    # Department 3 was last attended long ago, department 4 never.
    days = [(1, "2026-05-04"), (2, "2026-05-04"), (1, "2026-05-11"), (3, "2026-05-11"), (4, "2000-01-01"), (3, "2026-05-18"), (5, "2026-05-18"), (9, "2026-05-11")]
    punches = [(e, f"{d} {hour}:00", None) for e, d in days for hour in ("08", "17")]
    employees = [(1, None, 1, 1), (2, None, 1, 0), (3, None, 2, 1), (4, None, 3, 1), (5, None, 4, 1)]
    departments = [(i, "", name, None) for i, name in enumerate(["A", "A", None, "D"], 1)]
    made = tables(spark, punches, employees, departments)
    rows = staffing.presence_forecast(made, "2026-05-17").collect()
    assert len(rows) == 3 * 14 and {r.dept_name for r in rows if r.dept_id == 3} == {None}
    assert {(r.dept_id, r.work_date.day, r.expected) for r in rows if r.expected} == {(1, 18, 1.5), (1, 25, 1.5), (2, 18, 1.0), (2, 25, 1.0)}
    past = replace(made, punches=made.punches.where("punch_time < '2026-05-18'"))
    assert sorted(staffing.presence_forecast(past, "2026-05-17").collect(), key=str) == sorted(rows, key=str)
    assert staffing.presence_forecast(replace(made, punches=made.punches.limit(0)), "2026-05-17").collect() == []
