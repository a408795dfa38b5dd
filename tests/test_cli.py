"""The command-line runner lists the jobs, runs one with overridden
settings and writes its result."""

from __future__ import annotations

import os

from timeclock.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "attendance_detail" in out and len(job_names()) >= 50


def test_runs_a_job_with_settings_and_writes_it(spark, sf001, out_dir):
    target = os.path.join(out_dir, "detail")
    assert main(["attendance_detail", sf001, "--start", "2026-04-13", "--end", "2026-04-13", "--out", target]) == 0
    written = spark.read.parquet(target)
    assert {r.work_date.isoformat() for r in written.select("work_date").distinct().collect()} == {"2026-04-13"}


def test_runs_a_stream_until_caught_up(spark, edge, out_dir):
    landing = os.path.join(out_dir, "landing")
    edge.punches.coalesce(2).write.parquet(landing)
    out = os.path.join(out_dir, "counts")
    args = ["stream", "punch_counts", landing, "--checkpoint", os.path.join(out_dir, "cp"), "--out", out]
    assert main(args + ["--available-now"]) == 0
    from timeclock.streaming.punches import read_punch_counts

    assert read_punch_counts(spark, out).where("work_date = '2024-01-08'").first().punch_count == 13


def test_keeps_the_daily_table_current(spark, edge, out_dir):
    from timeclock.plans.daily_table import stored_days

    landing, out = os.path.join(out_dir, "landing"), os.path.join(out_dir, "daily")
    edge.punches.write.parquet(landing)
    args = ["stream", "attendance_upsert", landing, "--checkpoint", os.path.join(out_dir, "cp"), "--out", out]
    assert main(args + ["--available-now"]) == 0
    assert stored_days(spark, out).where("emp_id = 1 AND work_date = '2024-01-08'").first().out_min == 1020


def test_shift_options_reach_the_day_rules(spark, sf001, out_dir):
    normal = os.path.join(out_dir, "normal")
    strict = os.path.join(out_dir, "strict")
    assert main(["day_status", sf001, "--out", normal]) == 0
    assert main(["day_status", sf001, "--required-minutes", "600", "--out", strict]) == 0
    def full_days(path):
        return spark.read.parquet(path).where("meets_hours").count()

    assert full_days(strict) < full_days(normal)
