"""Hand-derived results of the reports on assigned shifts.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from timeclock.operators.shifts import punch_stretches
from timeclock.plans import shifts as SH
from timeclock.schema import PUNCH_SCHEMA, SCHEDULE_SCHEMA, SHIFT_SCHEMA

DAY, NIGHT = 1, 2
SHIFTS = [
    (DAY, "D", 240, 480, 1020, 780, 840, 480),
    (NIGHT, "N", 720, 1320, 1800, None, None, 480),
]
MON = dt.date(2026, 4, 6)


def punches(spark, rows):
    made = [(i, emp, dt.datetime.fromisoformat(t) if t else None, "0", 1, "SN", None, None) for i, (emp, t) in enumerate(rows)]
    return spark.createDataFrame(made + made[:2], PUNCH_SCHEMA)


@pytest.fixture()
def shifts(spark):
    return spark.createDataFrame(SHIFTS, SHIFT_SCHEMA)


def schedule(spark, rows):
    return spark.createDataFrame([(i, e, dt.date.fromisoformat(d), s) for i, e, d, s in rows], SCHEDULE_SCHEMA)


def test_night_shift_stays_whole_and_the_last_entry_counts(spark, shifts):
    rows = [
        (7, "2026-04-06 22:00:10"),
        (7, "2026-04-07 06:00:59"),  # ends Monday's shift
        (7, "2026-04-07 21:50:00"),
        (7, "2026-04-08 06:05:00"),
        (8, "2026-04-06 08:00:00"),
        (8, "2026-04-06 17:00:00"),
        (8, "2026-04-11 09:00:00"),  # Saturday
        (9, "2026-04-06 08:00:00"),  # assigned to no known shift
        (10, "2026-04-06 08:00:00"),  # assigned from the next day on
        (None, "2026-04-06 08:00:00"),
        (7, None),
    ]
    assigned = schedule(
        spark,
        [(1, 7, "2026-01-01", DAY), (2, 7, "2026-04-06", DAY), (3, 7, "2026-04-06", NIGHT), (4, 8, "2026-04-06", DAY), (5, 9, "2026-01-01", DAY), (6, 9, "2026-02-01", None), (7, 10, "2026-04-07", DAY)],
    )
    got = {tuple(r) for r in SH.shift_attendance(punches(spark, rows), assigned, shifts).collect()}
    assert got == {
        (7, NIGHT, MON, 1320, 1800, 480, "on_schedule"),
        (7, NIGHT, dt.date(2026, 4, 7), 1310, 1805, 495, "extended"),
        (8, DAY, MON, 480, 1020, 480, "on_schedule"),
        (8, DAY, dt.date(2026, 4, 11), 540, 540, 0, "weekend"),
    }
    left_out = SH.punches_without_shift(punches(spark, rows), assigned, shifts)
    assert {(r.emp_id, r.punch_time.day) for r in left_out.collect()} == {(9, 6), (10, 6)}


def test_a_shared_badge_gives_a_few_rows_per_day(spark, shifts):
    busy = [(1, f"2026-04-06 {h:02}:{m:02}:00") for h in range(24) for m in range(0, 60, 5)]
    got = sorted(tuple(r)[2:] for r in punch_stretches(punches(spark, busy), shifts).collect())
    assert got == [(0, 235), (240, 715), (720, 1435)]


def test_mismatch_names_the_shift_really_worked(spark, shifts):
    days = ["2026-04-06", "2026-04-07", "2026-04-08"]
    rows = [(7, f"{d} {t}") for d in days for t in ("08:00:00", "17:10:00")] + [(8, f"{d} {t}") for d in days for t in ("08:00:00", "17:00:00")]
    assigned = schedule(spark, [(1, 7, "2026-04-01", NIGHT), (2, 8, "2026-04-01", DAY)])
    assert [tuple(r) for r in SH.schedule_mismatch(punches(spark, rows), assigned, shifts).collect()] == [(1, 7, NIGHT, DAY, 3, 10.0)]


def test_balance_counts_absences_as_owed(spark, shifts, out_dir):
    rows = [(8, f"2026-04-0{d} {t}:00") for d in (6, 7, 8) for t in ("08:00", "17:00")] + [(7, "2026-04-06 08:00:00"), (7, "2026-04-06 12:00:00")]
    assigned = schedule(spark, [(1, 7, "2026-04-01", DAY), (2, 8, "2026-04-07", DAY), (3, 8, "2026-01-01", DAY), (4, 7, "2026-04-08", 99)])
    april = dt.date(2026, 4, 1)
    want = {(7, april, 2, 1, 960, 240, -720), (8, april, 3, 0, 1440, 1440, 0)}
    got = SH.write_time_balance(punches(spark, rows), assigned, shifts, f"{out_dir}/balance")
    assert {tuple(r) for r in got.collect()} == want
    # A second run with a later month only leaves April as it is.
    SH.write_time_balance(punches(spark, [(8, "2026-05-04 08:00:00")]), assigned, shifts, f"{out_dir}/balance")
    again = {tuple(r) for r in spark.read.parquet(f"{out_dir}/balance/balances").select(*got.columns).collect()}
    assert want < again and len(again) == 3


def test_no_rows(spark, shifts):
    none = spark.createDataFrame([], PUNCH_SCHEMA)
    nobody = spark.createDataFrame([], SCHEDULE_SCHEMA)
    for report in (SH.shift_attendance, SH.schedule_mismatch, SH.monthly_time_balance):
        assert report(none, nobody, shifts).collect() == []
        assert report(punches(spark, [(1, "2026-04-06 08:00:00")]), nobody, shifts.limit(0)).collect() == []
