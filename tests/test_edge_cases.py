"""Hand-derived results on the edge tables (see ``tests/edge_tables.py``)."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.edge_tables import AS_OF, END, START, empty_tables
from timeclock.plans import attendance as A
from timeclock.plans import audit as AU
from timeclock.plans import dashboard as D
from timeclock.plans import report as R
from timeclock.policy import ShiftPolicy

D6, D8, D9, D10 = (dt.date(2024, 1, d) for d in (6, 8, 9, 10))


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_detail_times_and_order(edge):
    got = rows(A.attendance_detail(edge, START, END), "emp_id", "work_date", "first_in", "last_out")
    assert got == [
        (1, D8, "08:00", "17:00"),
        (1, D9, "07:55", "17:00"),
        (1, D10, "08:00", "17:01"),
        (2, D8, "10:00", "19:00"),
        (2, D9, "10:01", "19:00"),
        (3, D6, "09:00", "12:00"),
        (3, D8, "13:00", "14:00"),
        (3, D9, "13:01", "14:00"),
        (4, D8, "08:00", "08:00"),
        (5, D8, "22:00", "22:00"),
        (5, D9, "06:00", "06:00"),
        (10, D10, "00:00", "00:00"),
    ]


def test_detail_keeps_null_name_parts(edge):
    row = A.attendance_detail(edge, START, END).where("emp_id = 4").first()
    assert row.emp_pin is None and row.emp_lastname is None and row.dept_name == "Legal"


def test_detail_requires_both_bounds(edge):
    with pytest.raises(ValueError):
        A.attendance_detail(edge, None, END)
    with pytest.raises(ValueError):
        A.attendance_detail(edge, START, "")


def test_reversed_range_is_empty(edge):
    assert A.attendance_detail(edge, END, START).count() == 0


def test_day_status(edge):
    got = rows(R.day_status(edge, START, END), "emp_id", "work_date", "worked_minutes", "status")
    assert sorted(got) == [
        (1, D8, 480, "on_schedule"),
        (1, D9, 485, "off_schedule"),
        (1, D10, 481, "extended"),
        (2, D8, 480, "extended"),
        (2, D9, 479, "off_schedule"),
        (3, D6, 180, "weekend"),
        (3, D8, 0, "off_schedule"),
        (3, D9, 59, "off_schedule"),
        (4, D8, 0, "off_schedule"),
        (5, D8, 0, "off_schedule"),
        (5, D9, 0, "off_schedule"),
        (10, D10, 0, "off_schedule"),
    ]


def test_short_hours_needs_stricter_policy(edge):
    strict = ShiftPolicy(required_minutes=510)
    row = R.day_status(edge, START, END, strict).where("emp_id = 1 AND work_date = '2024-01-08'").first()
    assert row.status == "short_hours" and row.exact_schedule and not row.meets_hours


@pytest.mark.parametrize(
    "period,expected",
    [
        ("today", {D10: 3}),
        ("last_7_days", {dt.date(2024, 1, 4): 1, D6: 2, D8: 13, D9: 7, D10: 3, dt.date(2024, 1, 11): 1}),
        (
            "last_30_days",
            {
                dt.date(2023, 12, 12): 1,
                dt.date(2024, 1, 3): 1,
                dt.date(2024, 1, 4): 1,
                D6: 2,
                D8: 13,
                D9: 7,
                D10: 3,
                dt.date(2024, 1, 11): 1,
            },
        ),
        (
            "this_month",
            {dt.date(2024, 1, 3): 1, dt.date(2024, 1, 4): 1, D6: 2, D8: 13, D9: 7, D10: 3, dt.date(2024, 1, 11): 1},
        ),
    ],
)
def test_daily_punch_counts(edge, period, expected):
    df = D.daily_punch_counts(edge, period, AS_OF)
    got = rows(df, "work_date", "punch_count")
    assert got == sorted(expected.items())


def test_custom_counts_admit_only_midnight_of_end_day(edge):
    df = D.daily_punch_counts(edge, "custom", start=D9, end=D10)
    assert rows(df, "work_date", "punch_count") == [(D9, 7), (D10, 1)]


def test_custom_counts_need_bounds(edge):
    with pytest.raises(ValueError):
        D.daily_punch_counts(edge, "custom", start=D9)


def test_unknown_period_gives_an_empty_result(edge):
    df = D.daily_punch_counts(edge, "yesterday", AS_OF)
    assert df.columns == ["work_date", "punch_count"] and df.count() == 0


def test_periods_need_as_of(edge):
    with pytest.raises(ValueError):
        D.daily_punch_counts(edge, "today")


def test_top_employees(edge):
    got = rows(D.top_employees(edge, AS_OF), "employee", "punch_count")
    assert got == [
        ("Ana Paz", 11),
        ("Luis Rey", 6),
        ("Iris Sol", 4),
        (None, 2),
        ("Maximiliano Alberto Fernández", 2),
    ]


def test_department_roster(edge):
    got = rows(D.department_roster(edge), "dept_name", "employees", "headcount")
    assert got == [
        ("Legal", None, 1),
        ("Ops", "Ana Paz, Teo Luz", 2),
        ("Sales", "Ana Paz, Maximiliano Alberto Fernández", 2),
    ]


def test_headcount_roster_gap_is_active_without_department(edge):
    headcount = D.active_headcount(edge).first().headcount
    roster = sum(r.headcount for r in D.department_roster(edge).collect())
    missing = rows(D.active_without_department(edge), "id", "emp_dept")
    assert headcount == 6 and roster == 5 and missing == [(6, 99)]


def test_company(edge):
    assert D.company_name(edge).first().cmp_name == "Acme"
    summary = D.company_summary(edge).first()
    assert (summary.company, summary.headcount) == ("Acme", "6")


def test_grid_shape_and_statuses(edge):
    grid = R.attendance_grid(edge, START, END)
    assert grid.count() == 24
    counts = {r.status: r["count"] for r in grid.groupBy("status").count().collect()}
    assert counts == {"weekend": 6, "no_punch": 7, "off_schedule": 8, "extended": 2, "on_schedule": 1}
    blank = grid.where("emp_id = 10 AND work_date = '2024-01-08'").first()
    assert blank.cell_text == "" and blank.first_in is None and blank.status == "no_punch"


def test_report_axis_and_employees(edge):
    assert [r.work_date for r in R.report_dates(edge, START, END).collect()] == [D6, D8, D9, D10]
    assert [r.emp_id for r in R.employee_picker(edge, START, END).collect()] == [1, 2, 3, 4, 5, 10]


def test_labels(edge):
    picker = {r.emp_id: r.picker_label for r in R.employee_picker(edge, START, END).collect()}
    assert picker[4] == "Eva  |  " and picker[1] == "Ana Paz  |  00000001"
    names = {r.emp_id: r.sheet_name for r in R.sheet_names(edge, START, END).collect()}
    assert names[1] == names[2] == "Ana Paz" and names[4] == "Eva" and names[5] == "00000005"
    axis = {r.work_date: (r.weekday_num, r.weekday_name, r.is_weekend, r.date_label)
            for r in R.date_axis_labels(edge, START, END).collect()}
    assert axis[D6] == (6, "Sábado", True, "06-01-2024")
    assert axis[D10] == (3, "Miércoles", False, "10-01-2024")


def test_timesheet_drops_unpunched_weekends(edge):
    assert R.timesheet(edge, START, END).count() == 19
    own = R.timesheet(edge, START, END, emp_id=2)
    assert sorted(rows(own, "work_date", "first_in", "last_out")) == [(D8, "10:00", "19:00"), (D9, "10:01", "19:00")]


def test_employee_zero_is_a_valid_filter(edge):
    assert R.timesheet(edge, START, END, emp_id=0).count() == 0


def test_paging(edge):
    pages = {r.emp_id: r.page for r in R.page_assignment(edge, START, END, page_size=5).collect()}
    assert pages == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 10: 2}
    count = R.page_count(edge, START, END, page_size=5).first()
    assert (count.employees, count.pages) == (6, 2)
    clamped = R.employee_page(edge, START, END, page=9, page_size=5).collect()
    assert [(r.emp_id, r.page) for r in clamped] == [(10, 2)]
    low = R.employee_page(edge, START, END, page=-3, page_size=5).collect()
    assert sorted(r.emp_id for r in low) == [1, 2, 3, 4, 5]
    titles = {r.page: (r.title_kind, r.title) for r in R.page_titles(edge, START, END, page_size=5).collect()}
    assert titles == {
        1: ("group", "Lista de asistencia del Personal GM"),
        2: ("personal", "Lista de asistencia Personal"),
    }


def test_report_period(edge):
    period = R.report_period(edge, START, END).first()
    assert period.label == "Del 06-01-2024 al 10-01-2024"
    given = R.report_period(edge, START, END, label_start="2024-01-01", label_end="2024-01-31").first()
    assert given.label == "Del 01-01-2024 al 31-01-2024"
    nobody = R.report_period(edge, START, END, emp_id=7).first()
    assert (nobody.period_start, nobody.period_end, nobody.label) == (None, None, "")


def test_status_summaries(edge):
    per_emp = {r.emp_id: r for r in R.employee_status_summary(edge, START, END).collect()}
    assert per_emp[1].on_schedule_days == 1 and per_emp[1].weekend_days == 1
    assert per_emp[1].worked_minutes == 480 + 485 + 481
    assert per_emp[3].worked_minutes == 0 + 59 and per_emp[10].no_punch_days == 2
    presence = {(r.dept_name, r.work_date): (r.present, r.employees)
                for r in R.department_day_presence(edge, START, END).collect()}
    assert presence[("Ops", D8)] == (2, 3)
    missing = rows(R.missing_punch_days(edge, START, END), "emp_id", "work_date")
    assert sorted(missing) == [(2, D10), (3, D10), (4, D9), (4, D10), (5, D10), (10, D8), (10, D9)]


def test_absent_employees(edge):
    got = rows(R.absent_employees(edge, START, END), "emp_id", "document", "full_name")
    assert got == [(7, "00000007", "Teo Luz")]


def test_audit_views(edge):
    dropped = {r.punch_id: r.reason for r in AU.dropped_punches(edge).collect()}
    assert set(dropped.values()) == {"no_time", "no_employee", "no_department"}
    assert dropped[8] == "no_time" and dropped[23] == "no_department" and dropped[24] == "no_employee"
    assert dropped[25] == "no_employee"
    replayed = rows(AU.replayed_punch_rows(edge), "punch_id", "copies")
    assert replayed == [(1, 2)]
    taps = rows(AU.repeated_punches(edge), "emp_id", "punches")
    assert taps == [(4, 2)]
    single = rows(R.single_punch_days(edge), "emp_id", "work_date", "minute", "punches")
    assert sorted(single) == [
        (4, D8, 480, 2),
        (5, D8, 1320, 1),
        (5, D9, 360, 1),
        (10, dt.date(2023, 1, 10), 540, 1),
        (10, dt.date(2023, 12, 11), 1439, 1),
        (10, dt.date(2023, 12, 12), 0, 1),
        (10, dt.date(2024, 1, 3), 1439, 1),
        (10, dt.date(2024, 1, 4), 0, 1),
        (10, D10, 0, 1),
        (10, dt.date(2024, 1, 11), 540, 1),
    ]


def test_empty_tables(spark):
    empty = empty_tables(spark)
    assert D.active_headcount(empty).first().headcount == 0
    assert D.company_name(empty).collect()[0].cmp_name is None
    assert tuple(D.company_summary(empty).first()) == ("---", "---")
    count = R.page_count(empty, START, END).first()
    assert (count.employees, count.pages) == (0, 1)
    assert R.report_period(empty, START, END).first().label == ""
    assert A.attendance_detail(empty, START, END).count() == 0
    assert R.page_titles(empty, START, END).count() == 0
    assert D.department_roster(empty).count() == 0
    assert R.attendance_grid(empty, START, END).count() == 0
    assert R.timesheet(empty, START, END).count() == 0
    assert R.employee_status_summary(empty, START, END).count() == 0
    assert R.attendance_matrix(empty, START, END).columns == ["emp_id", "document", "full_name", "dept_name"]
    assert R.employee_page(empty, START, END, page=3).count() == 0


def test_replayed_rows_that_differ_fail_the_check(spark, edge):
    from pyspark.sql import functions as F

    from timeclock.sources.tables import Tables

    # made up for the test: a second row for punch 2 with another clock serial
    odd = edge.punches.where("punch_id = 2").withColumn("terminal_sn", F.lit("SN-OTHER"))
    broken = Tables(edge.punches.unionByName(odd), edge.employees, edge.departments, edge.companies)
    with pytest.raises(Exception, match="differing rows"):
        AU.replayed_punch_rows(broken).collect()


def _brute_force_matrix(grid_rows, value):
    dates = sorted({r.work_date for r in grid_rows})
    cells: dict = {}
    for r in grid_rows:
        cells.setdefault(r.emp_id, {})[r.work_date] = r[value]
    return dates, {e: [row.get(d) for d in dates] for e, row in cells.items()}


@pytest.mark.parametrize("value", ["cell_text", "status"])
def test_matrix_equals_the_grid_pivoted_by_hand(edge, value):
    grid = R.report_grid(edge, START, END).collect()
    dates, want = _brute_force_matrix(grid, value)
    matrix = R.attendance_matrix(edge, START, END, value=value)
    assert matrix.columns == ["emp_id", "document", "full_name", "dept_name"] + [d.isoformat() for d in dates]
    got = {r.emp_id: [r[d.isoformat()] for d in dates] for r in matrix.collect()}
    assert got == want


def test_matrix_of_one_employee_has_only_their_dates(edge):
    matrix = R.attendance_matrix(edge, START, END, emp_id=5)
    rows = matrix.collect()
    assert len(rows) == 1 and matrix.columns[4:] == ["2024-01-08", "2024-01-09"]
    assert (rows[0]["2024-01-08"], rows[0]["2024-01-09"]) == ("22:00 - 22:00", "06:00 - 06:00")


def test_matrix_of_one_page(edge):
    matrix = R.attendance_matrix(edge, START, END, page=2, page_size=5)
    assert [r.emp_id for r in matrix.collect()] == [10]


def test_tables_from_frames_conform_to_the_declared_schemas(spark, edge):
    from timeclock.schema import EMPLOYEE_SCHEMA, PUNCH_SCHEMA
    from timeclock.sources.tables import tables_from_frames

    # made up for the test: a punch feed with a text id, an extra column and no upload time
    raw = spark.createDataFrame([("1", 1, dt.datetime(2024, 1, 8, 8, 0), "x")], "punch_id string, emp_id int, punch_time timestamp_ntz, extra string")
    tables = tables_from_frames(spark, punches=raw, employees=edge.employees)
    assert tables.punches.schema == PUNCH_SCHEMA
    assert tables.employees.schema == EMPLOYEE_SCHEMA
    assert tables.departments.count() == 0 and tables.companies.count() == 0
    row = tables.punches.first()
    assert row.punch_id == 1 and row.upload_time is None
    assert A.attendance_detail(tables, D8, D8).count() == 0


def test_drop_reasons_are_the_documented_ones(edge):
    reasons = {r.reason for r in AU.dropped_punches(edge).collect()}
    assert reasons == set(AU.DROP_REASONS)


def test_collated_roster_and_ranking(spark, edge):
    from pyspark.sql import functions as F

    from timeclock.sources.tables import Tables

    # made up for the test: a second spelling of "Sales" and of "Ana Paz"
    depts = edge.departments.unionByName(
        spark.createDataFrame([(22, "S3", "SALES ", None)], edge.departments.schema)
    )
    emps = edge.employees.withColumn(
        "emp_dept", F.when(F.col("id") == 5, F.lit(22)).otherwise(F.col("emp_dept"))
    ).withColumn("emp_lastname", F.when(F.col("id") == 2, F.lit("PAZ")).otherwise(F.col("emp_lastname")))
    tables = Tables(edge.punches, emps, depts, edge.companies)
    exact = rows(D.department_roster(tables), "dept_name", "headcount")
    assert ("SALES ", 1) in exact and ("Sales", 1) in exact
    merged = rows(D.department_roster(tables, collation="UTF8_LCASE_RTRIM"), "dept_name", "employees", "headcount")
    assert merged == [
        ("Legal", None, 1),
        ("Ops", "Ana Paz, Teo Luz", 2),
        ("SALES ", "Ana PAZ, Maximiliano Alberto Fernández", 2),
    ]
    top = rows(D.top_employees(tables, AS_OF, collation="UTF8_LCASE_RTRIM"), "employee", "punch_count")
    assert top[0] == ("Ana PAZ", 11)
    assert rows(D.top_employees(tables, AS_OF), "employee", "punch_count")[0] == ("Ana Paz", 7)


def test_replayed_rows_are_checked_by_a_plain_count(spark, edge):
    """A value moved from one NULL column to another makes the copies differ."""
    row, none = edge.punches.where("punch_id = 2").limit(1), F.lit(None).cast("string")
    one = row.withColumns({"punch_state": F.lit("1"), "verify_type": none})
    other = row.withColumns({"punch_state": none, "verify_type": F.lit("1")})
    broken = replace(edge, punches=one.unionByName(other))
    with pytest.raises(Exception, match="differing rows"):
        AU.replayed_punch_rows(broken).count()


def test_upload_lag_across_a_clock_change(spark, edge):
    """25 hours by the clock on the wall, whatever the session's time zone."""
    row = edge.punches.where("punch_id = 2").limit(1).withColumns(
        {
            "punch_time": F.lit("2026-03-07 01:30:00").cast("timestamp_ntz"),
            "upload_time": F.lit("2026-03-08 02:30:00").cast("timestamp_ntz"),
        }
    )
    assert AU.late_uploads(replace(edge, punches=row)).first().lag_seconds == 90000
