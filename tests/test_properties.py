"""Properties that must hold whatever the input: copies and order of punch
rows change nothing, in <= out, worked minutes are bounded, the grid is the
full product of its employees and dates, and pages partition employees
independently of partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.edge_tables import END, START
from timeclock.plans import attendance as A
from timeclock.plans import report as R
from timeclock.schema import PUNCH_SCHEMA
from timeclock.sources.tables import Tables


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_replayed_and_shuffled_punches_change_nothing(edge):
    base = as_set(A.attendance_detail(edge, START, END))
    noisy = edge.punches.unionByName(edge.punches).unionByName(edge.punches.where("punch_id % 2 = 0"))
    shuffled = noisy.repartition(5).orderBy(F.rand(7))
    changed = Tables(shuffled, edge.employees, edge.departments, edge.companies)
    assert as_set(A.attendance_detail(changed, START, END)) == base


def test_in_not_after_out_and_worked_bounded(edge):
    status = R.day_status(edge, dt.date(2000, 1, 1), dt.date(2030, 1, 1)).collect()
    assert status
    for r in status:
        assert r.in_min <= r.out_min
        assert 0 <= r.worked_minutes <= 24 * 60


def test_grid_is_employees_times_dates(edge):
    grid = R.attendance_grid(edge, START, END)
    emps = R.employee_picker(edge, START, END).count()
    dates = R.report_dates(edge, START, END).count()
    assert grid.count() == emps * dates
    assert grid.select("emp_id", "work_date").distinct().count() == emps * dates


def test_pages_partition_employees_whatever_the_partitioning(spark, sf001):
    from timeclock.sources.tables import scan_tables

    tables = scan_tables(spark, sf001)
    week = (dt.date(2026, 4, 6), dt.date(2026, 4, 12))
    a = {r.emp_id: r.page for r in R.page_assignment(tables, *week, page_size=7).collect()}
    spread = Tables(tables.punches.repartition(13), tables.employees.repartition(3), tables.departments, tables.companies)
    b = {r.emp_id: r.page for r in R.page_assignment(spread, *week, page_size=7).collect()}
    assert a == b
    ids = sorted(a)
    assert [a[i] for i in ids] == [n // 7 + 1 for n in range(len(ids))]


def test_page_numbers_span_many_id_buckets(spark):
    from timeclock.operators.paging import assign_pages

    ids = [(i * 9973,) for i in range(500)]
    df = spark.createDataFrame(ids, "emp_id bigint").repartition(4)
    got = {r.emp_id: r.page for r in assign_pages(df, page_size=10).collect()}
    assert got == {i * 9973: i // 10 + 1 for i in range(500)}


minutes = st.integers(min_value=0, max_value=24 * 60 * 60 - 1)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 2), minutes), min_size=1, max_size=25))
def test_first_last_is_min_max_of_minutes(spark, punches):
    base = dt.datetime(2024, 1, 8)
    rows = [
        (i, emp, base + dt.timedelta(days=day, seconds=sec), None, None, "SN", None, None)
        for i, (emp, day, sec) in enumerate(punches)
    ]
    from timeclock.operators.punches import daily_first_last

    got = {(r.emp_id, r.work_date): (r.in_min, r.out_min)
           for r in daily_first_last(spark.createDataFrame(rows, PUNCH_SCHEMA)).collect()}
    want: dict = {}
    for _, emp, t, *_ in rows:
        m = t.hour * 60 + t.minute
        lo, hi = want.get((emp, t.date()), (m, m))
        want[(emp, t.date())] = (min(lo, m), max(hi, m))
    assert got == want


employee_ids = st.sampled_from([1, 2, 3, 4, 9, None])
instants = st.one_of(st.none(), st.integers(min_value=0, max_value=3 * 24 * 3600 - 1))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(employee_ids, instants, st.booleans()), min_size=0, max_size=30),
    st.lists(st.sampled_from([1, 2, 99, None]), min_size=4, max_size=4),
)
def test_detail_and_counts_equal_a_brute_force(spark, punches, depts):
    """Random punches (some replayed, some without employee or time) against
    employees 1-4 whose departments are drawn from two real ones, an unknown
    one and none; all values are made up for the test."""
    import datetime as dt

    from tests.edge_tables import edge_tables
    from timeclock.plans import dashboard as D
    from timeclock.schema import DEPARTMENT_SCHEMA, EMPLOYEE_SCHEMA

    base = dt.datetime(2024, 1, 8)
    rows = []
    for i, (emp, sec, replay) in enumerate(punches):
        t = None if sec is None else base + dt.timedelta(seconds=sec)
        row = (i, emp, t, None, None, "SN", None, None)
        rows.extend([row, row] if replay else [row])
    employees = [(e, f"{e:08d}", f"N{e}", f"L{e}", depts[e - 1], 1, None, dt.datetime(2024, 1, 1)) for e in (1, 2, 3, 4)]
    tables = Tables(
        spark.createDataFrame(rows, PUNCH_SCHEMA),
        spark.createDataFrame(employees, EMPLOYEE_SCHEMA),
        spark.createDataFrame([(1, "A", "One", None), (2, "B", "Two", None)], DEPARTMENT_SCHEMA),
        edge_tables(spark).companies,
    )
    start, end = dt.date(2024, 1, 8), dt.date(2024, 1, 9)
    got = {(r.emp_id, r.work_date): (r.first_in, r.last_out, r.dept_name)
           for r in A.attendance_detail(tables, start, end).collect()}
    dept_names = {1: "One", 2: "Two"}
    days: dict = {}
    for _, emp, t, *_ in rows:
        if emp is None or t is None or emp == 9 or depts[emp - 1] not in dept_names or not start <= t.date() <= end:
            continue
        m = t.hour * 60 + t.minute
        lo, hi = days.get((emp, t.date()), (m, m))
        days[(emp, t.date())] = (min(lo, m), max(hi, m))
    want = {k: (f"{lo // 60:02d}:{lo % 60:02d}", f"{hi // 60:02d}:{hi % 60:02d}", dept_names[depts[k[0] - 1]])
            for k, (lo, hi) in days.items()}
    assert got == want

    counted = {r.work_date: r.punch_count for r in D.daily_punch_counts(tables, "custom", start=base, end=base + dt.timedelta(days=3)).collect()}
    expected: dict = {}
    for pid, (emp, sec, _) in enumerate(punches):
        if sec is not None and sec <= 3 * 24 * 3600:
            d = (base + dt.timedelta(seconds=sec)).date()
            expected[d] = expected.get(d, 0) + 1
    assert counted == expected
