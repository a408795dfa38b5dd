"""Hand-derived results of the presence reports.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from timeclock.plans import presence
from timeclock.schema import PUNCH_SCHEMA


def punches(spark, rows):
    made = [(i, emp, dt.datetime.fromisoformat(t) if t else None, "0", 1, sn, None, None) for i, (emp, t, sn) in enumerate(rows)]
    return spark.createDataFrame(made + made[:3], PUNCH_SCHEMA)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_pairs_past_midnight_without_double_taps(spark):
    # The night of 8 March 2026 skips an hour in zones with daylight saving; clock times do not.
    times = ["03-07 22:00:10", "03-07 22:01:50", "03-07 22:02:00", "03-08 02:30:00", "03-08 03:30:00", "03-08 06:00:00", "03-08 18:01:00"]
    rows = [(1, f"2026-{t}", "A") for t in times] + [(None, "2026-03-07 09:00:00", "A"), (1, None, "A")]
    got = [tuple(r) for r in presence.paired_work_time(punches(spark, rows)).orderBy("started").collect()]
    assert got == [
        (1, at("2026-03-07 22:00"), at("2026-03-08 06:00"), 4, 270 + 150, True),
        (1, at("2026-03-08 18:01"), at("2026-03-08 18:01"), 1, 0, False),
    ]


def test_occupancy_counts_people_and_the_peak(spark):
    rows = [(1, "2026-04-06 08:10:00", "A"), (1, "2026-04-06 10:05:59", "A"), (2, "2026-04-06 09:59:00", "B"), (3, "2026-04-06 10:06:00", "A"), (4, "2026-04-06 10:05:00", "A")]
    got = {r.hour.hour: (r.people, r.peak) for r in presence.site_occupancy(punches(spark, rows)).collect()}
    assert got == {8: (1, 1), 9: (2, 2), 10: (3, 2)}


def test_companions_need_the_same_clock_and_date(spark):
    rows = []
    for day in range(1, 7):
        rows += [(7, f"2026-04-0{day} 08:00:00", "A"), (5, f"2026-04-0{day} 08:00:{10 if day < 6 else 11}", "A"), (6, f"2026-04-0{day} 08:00:05", "B")]
    rows += [(7, "2026-04-08 23:59:58", "A"), (5, "2026-04-09 00:00:01", "A")]
    got = [tuple(r) for r in presence.companion_punches(punches(spark, rows)).collect()]
    assert got == [(5, 7, 5, 6, dt.date(2026, 4, 1), dt.date(2026, 4, 5))]
    assert presence.companion_punches(punches(spark, rows), min_days=6).collect() == []


def test_no_punches(spark):
    none = spark.createDataFrame([], PUNCH_SCHEMA)
    for report in (presence.paired_work_time, presence.site_occupancy, presence.companion_punches):
        assert report(none).collect() == []
