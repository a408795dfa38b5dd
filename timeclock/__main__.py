"""Run one job from the command line.

    python -m timeclock list
    python -m timeclock stream <kind> <landing folder> --checkpoint DIR --out DIR
                        [--tables FOLDER] [--as-of D] [--available-now | --every "1 minute"]
    python -m timeclock <job> <table folder> [--show N] [--out PATH --format parquet|csv|json]
                        [--start D --end D | --preset today|last_7_days|month_to_date] [--only-emp N]
                        [--as-of D --emp-id N --page N --page-size N]
                        [--shift-start HH:MM --shift-end HH:MM --required-minutes N]

``<table folder>`` holds ``att_punches``, ``hr_employee``, ``hr_department``
and ``hr_company`` as ``<name>.parquet``.  Without ``--out`` the first rows are
printed; with it the result is written there (the folder must not exist).
Dates are ``yyyy-mm-dd``; options not given keep the values of
``jobs.RunSettings``.

``stream`` keeps one incremental result current from punch files arriving
in the landing folder: ``daily_first_last``, ``punch_counts``,
``attendance_upsert``, ``last_seen`` or ``top_employees`` (needs ``--tables`` for the
employee table; month of ``--as-of``).
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect
import sys

from timeclock import jobs
from timeclock.operators.punches import REPORT_PRESETS

STREAMS = ("daily_first_last", "punch_counts", "attendance_upsert", "last_seen", "top_employees")


def run_stream(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="python -m timeclock stream")
    parser.add_argument("kind", choices=STREAMS)
    parser.add_argument("landing", help="folder the punch files arrive in")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of this stream")
    parser.add_argument("--out", required=True, help="table or result folder kept current")
    parser.add_argument("--tables", help="folder holding hr_employee")
    parser.add_argument("--as-of", dest="as_of", type=dt.date.fromisoformat, default=jobs.STANDARD.as_of)
    parser.add_argument("--files-per-batch", dest="files_per_batch", type=int)
    when = parser.add_mutually_exclusive_group()
    when.add_argument("--available-now", dest="available_now", action="store_true", help="process what is there, then stop")
    when.add_argument("--every", help="processing-time trigger, such as '1 minute'")
    args = parser.parse_args(argv)
    if args.kind == "top_employees" and not args.tables:
        parser.error(f"{args.kind} needs --tables")

    from pyspark.sql import SparkSession

    from timeclock.sources.tables import scan_tables
    from timeclock.streaming import punches as S

    spark = SparkSession.builder.appName(f"timeclock-stream-{args.kind}").getOrCreate()
    stream = S.punch_stream(spark, args.landing, args.files_per_batch)
    trigger = {"available_now": args.available_now, "processing_time": args.every}
    if args.kind == "daily_first_last":
        query = S.start_daily_first_last(stream, args.checkpoint, args.out, **trigger)
    elif args.kind == "punch_counts":
        query = S.start_punch_counts(stream, args.checkpoint, args.out, **trigger)
    elif args.kind == "attendance_upsert":
        query = S.start_attendance_upsert(stream, args.checkpoint, args.out, **trigger)
    elif args.kind == "last_seen":
        query = S.start_last_seen(stream, args.checkpoint, args.out, **trigger)
    else:
        employees = scan_tables(spark, args.tables).employees
        query = S.start_top_employees(stream, employees, args.as_of, args.checkpoint, args.out, **trigger)
    query.awaitTermination()
    return 0



def clock_minutes(text: str) -> int:
    """``HH:MM`` as minutes after midnight."""
    hours, minutes = text.split(":")
    return int(hours) * 60 + int(minutes)


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "path"]
    )


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "stream":
        return run_stream(argv[1:])
    parser = argparse.ArgumentParser(prog="python -m timeclock")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("path", nargs="?", help="folder holding the four tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--out", help="write the result to this new folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--start", type=dt.date.fromisoformat, help="first day of the report range")
    parser.add_argument("--end", type=dt.date.fromisoformat, help="last day of the report range")
    parser.add_argument("--as-of", dest="as_of", type=dt.date.fromisoformat, help="reference date for periods")
    parser.add_argument("--preset", choices=REPORT_PRESETS, help="report range relative to --as-of, instead of --start and --end")
    parser.add_argument("--only-emp", dest="only_emp", type=int, help="limit reports over a date range to this employee")
    parser.add_argument("--emp-id", dest="emp_id", type=int, help="employee of single-employee reports")
    parser.add_argument("--page", type=int, help="requested page")
    parser.add_argument("--page-size", dest="page_size", type=int, help="employees per page")
    parser.add_argument("--shift-start", dest="start_min", type=clock_minutes, help="expected first punch, HH:MM")
    parser.add_argument("--shift-end", dest="end_min", type=clock_minutes, help="expected last punch, HH:MM")
    parser.add_argument("--required-minutes", dest="required_minutes", type=int, help="minutes of a full day")
    args = parser.parse_args(argv)
    overrides = {
        k: getattr(args, k)
        for k in ("start", "end", "as_of", "emp_id", "page", "page_size", "only_emp")
        if getattr(args, k) is not None
    }
    shift = {
        k: getattr(args, k) for k in ("start_min", "end_min", "required_minutes") if getattr(args, k) is not None
    }
    if shift:
        overrides["policy"] = dataclasses.replace(jobs.STANDARD.policy, **shift)
    settings = dataclasses.replace(jobs.STANDARD, **overrides)
    if args.preset:
        settings = settings.for_preset(args.preset)

    if args.job == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.path:
        parser.error("unknown job or missing table folder; try 'python -m timeclock list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"timeclock-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.path, settings)
    if args.out:
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        elif args.format == "json":
            writer = writer.option("ignoreNullFields", "false")
        writer.format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
