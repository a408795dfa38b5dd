"""Streaming jobs stop and restart from their checkpoint without losing or
double counting punches, and end equal to the batch reports."""

from __future__ import annotations

import datetime as dt
import os

from tests.edge_tables import AS_OF
from timeclock.operators import counts
from timeclock.operators.punches import daily_first_last
from timeclock.plans import dashboard as D
from timeclock.schema import EMPLOYEE_SCHEMA, PUNCH_SCHEMA
from timeclock.streaming import punches as S


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def deliver_in_two_parts(edge, landing, run):
    """Split the edge punches into two upload batches; the replayed copy of
    punch 1 sits in the second batch, far from its original."""
    first = edge.punches.where("punch_id <= 16")
    second = edge.punches.where("punch_id > 16").unionByName(edge.punches.where("punch_id = 1"))
    first.coalesce(1).write.mode("append").parquet(landing)
    yield
    second.coalesce(1).write.mode("append").parquet(landing)
    yield


def run_twice(spark, landing, starter, edge):
    parts = deliver_in_two_parts(edge, landing, None)
    next(parts)
    starter(S.punch_stream(spark, landing, files_per_batch=1)).awaitTermination()
    next(parts)
    starter(S.punch_stream(spark, landing, files_per_batch=1)).awaitTermination()


def test_stream_first_last_equals_batch(spark, edge, out_dir):
    landing, cp, table = (os.path.join(out_dir, n) for n in ("landing", "cp", "table"))
    run_twice(spark, landing, lambda s: S.start_daily_first_last(s, cp, table, available_now=True), edge)
    assert as_set(S.read_daily_first_last(spark, table)) == as_set(daily_first_last(edge.punches))


def test_stream_counts_drop_replays_across_batches(spark, edge, out_dir):
    landing, cp, table = (os.path.join(out_dir, n) for n in ("landing", "cp", "table"))
    run_twice(spark, landing, lambda s: S.start_punch_counts(s, cp, table, available_now=True), edge)
    batch = counts.daily_punch_counts(edge.punches)
    assert as_set(S.read_punch_counts(spark, table)) == as_set(batch)
    assert S.read_punch_counts(spark, table).where("work_date = '2024-01-08'").first().punch_count == 13


def test_stream_upsert_equals_batch_detail(spark, edge, out_dir):
    from timeclock.plans.attendance import attendance_detail

    landing, cp, table = (os.path.join(out_dir, n) for n in ("landing", "cp", "table"))
    run_twice(spark, landing, lambda s: S.start_attendance_upsert(s, cp, table, available_now=True), edge)
    got = S.read_attendance_table(spark, table, edge).select(
        "emp_id", "emp_pin", "emp_firstname", "emp_lastname", "dept_name", "work_date", "first_in", "last_out"
    )
    want = attendance_detail(edge, dt.date(2000, 1, 1), dt.date(2100, 1, 1))
    assert as_set(got) == as_set(want)


def test_stream_top_employees_equals_batch(spark, edge, out_dir):
    landing, cp, result = (os.path.join(out_dir, n) for n in ("landing", "cp", "result"))
    run_twice(
        spark,
        landing,
        lambda s: S.start_top_employees(s, edge.employees, AS_OF, cp, result, available_now=True),
        edge,
    )
    assert as_set(S.read_top_employees(spark, result)) == as_set(D.top_employees(edge, AS_OF))


def test_last_seen_takes_the_time_of_the_punch_not_of_its_arrival(spark, out_dir):
    # Made-up punches: (id, employee, time, clock); the second upload brings an older one and a clock that lost power.
    uploads = [
        [(1, 1, "2026-03-02 08:00", "A"), (2, 1, "2026-03-03 17:00", None), (3, 2, "2026-03-02 09:00", "A"), (4, 2, "2026-03-02 09:00", "B")],
        [(5, 1, "2026-03-02 17:00", "C"), (6, 1, "2000-01-01 00:00", "D"), (3, 2, "2026-03-02 09:00", "A"), (7, 9, "2026-03-04 08:00", "A"), (8, None, "2026-03-09 08:00", "A"), (9, 3, None, "A")],
    ]
    staff = [(1, None, "Ana", None, 1, 1, None, None), (2, None, None, None, 1, 1, None, None), (3, None, "Eva", "Sol", 1, 1, None, None)]
    landing, cp, table = (os.path.join(out_dir, n) for n in ("landing", "cp", "table"))
    for upload in uploads:
        rows = [(i, emp, dt.datetime.fromisoformat(t) if t else None, "0", 1, "SN", place, None) for i, emp, t, place in upload]
        spark.createDataFrame(rows, PUNCH_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        S.start_last_seen(S.punch_stream(spark, landing, files_per_batch=1), cp, table, available_now=True).awaitTermination()
    got = S.read_last_seen(spark, table, spark.createDataFrame(staff, EMPLOYEE_SCHEMA))
    assert as_set(got) == [
        (1, "Ana", dt.datetime(2026, 3, 3, 17), "SN", None),
        (2, "", dt.datetime(2026, 3, 2, 9), "SN", "B"),
        (9, None, dt.datetime(2026, 3, 4, 8), "SN", "A"),
    ]
