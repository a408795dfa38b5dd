"""Plan shape: filters reach the Parquet scan, only needed columns are read,
the daily aggregate is a hash aggregate, and no plan runs Python code."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from timeclock import jobs
from timeclock.sources.tables import scan_tables


def formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_detail_pushes_the_date_range_into_the_scan(spark, sf001):
    text = formatted(jobs.attendance_detail(spark, sf001))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters") and "punch_time" in line]
    assert pushed
    assert "GreaterThanOrEqual(punch_time,2026-04-06T00:00)" in pushed[0]
    assert "LessThan(punch_time,2026-04-13T00:00)" in pushed[0]
    assert "ReadSchema: struct<emp_id:bigint,punch_time:timestamp_ntz>" in text
    assert "HashAggregate" in text


def test_month_counts_push_a_half_open_range(spark, sf001):
    text = formatted(jobs.punch_counts_month(spark, sf001))
    assert "GreaterThanOrEqual(punch_time,2026-04-01T00:00)" in text
    assert "LessThan(punch_time,2026-05-01T00:00)" in text


def test_small_dimensions_are_broadcast(spark, sf001):
    text = formatted(jobs.attendance_detail(spark, sf001))
    assert "BroadcastHashJoin" in text


@pytest.mark.parametrize(
    "job",
    [
        jobs.attendance_detail,
        jobs.attendance_grid,
        jobs.timesheet,
        jobs.top_employees,
        jobs.department_roster,
        jobs.page_assignment,
        jobs.approx_top_employees,
        jobs.monthly_worked_minutes,
    ],
)
def test_no_python_in_plans(spark, sf001, job):
    text = formatted(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in text


def test_grid_uses_no_cartesian_product(spark, sf001):
    text = formatted(jobs.attendance_grid(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_top_employees_is_a_top_k_sort(spark, sf001):
    text = formatted(jobs.top_employees(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_large_dimensions_are_merged_and_results_stay_equal(spark, sf001):
    from timeclock.plans import audit
    from timeclock.plans.attendance import attendance_detail

    tables = scan_tables(spark, sf001)
    for query in (lambda: attendance_detail(tables, dt.date(2026, 4, 6), dt.date(2026, 4, 12)), lambda: audit.dropped_punches(tables)):
        small = sorted(map(str, query().collect()))
        # No table is small enough under this setting.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            assert "BroadcastHashJoin" not in formatted(query())
            assert sorted(map(str, query().collect())) == small
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_absent_employees_join_each_present_id_once(spark, sf001):
    plan = jobs.absent_employees(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"LeftAnti.*Aggregate \[emp_id", plan, re.S)
