"""Audit views of dirty punch input.

These reports explain where punches go: which never reach the detail and
why, which are double taps, which were delivered twice, and which arrived
late enough to force old days to be recomputed.  Filters run before
de-duplication wherever copies would be filtered alike (copies are equal in
every column), so only the rows of interest are shuffled by ``punch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock import schema as S
from timeclock.functions.time import work_date
from timeclock.operators.punches import (
    daily_first_last as daily_first_last_op,
    distinct_punches,
    normalize_punches,
    punch_minutes,
)
from timeclock.sources.tables import Tables

DROP_REASONS = ["no_time", "no_employee", "no_department"]


def normalized_punches(tables: Tables) -> DataFrame:
    """Each distinct punch as ``punch_id, emp_id, work_date, minute_of_day``."""
    return normalize_punches(tables.punches)


def daily_first_last(tables: Tables) -> DataFrame:
    """First and last minute per employee and day over all punches, before
    any join: unknown employees and out-of-span dates included."""
    return daily_first_last_op(tables.punches)


def employee_status(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """``(emp_id, dept_ok)`` for every employee: ``dept_ok`` tells whether the
    employee's department exists."""
    depts = departments.select(F.col("id").alias("emp_dept"), F.lit(True).alias("dept_ok"))
    joined = employees.select(F.col("id").alias("emp_id"), "emp_dept").join(depts, "emp_dept", "left")
    return joined.select("emp_id", F.coalesce("dept_ok", F.lit(False)).alias("dept_ok"))


def dropped_punches(tables: Tables) -> DataFrame:
    """Distinct punches the attendance detail does not use, with the reason:
    ``no_time`` (NULL time), ``no_employee`` (NULL or unknown employee) or
    ``no_department`` (NULL or unknown department), first match wins.

    Copies are dropped last, among the dropped punches only.
    """
    punches = tables.punches.select("punch_id", "emp_id", "punch_time")
    tagged = punches.join(employee_status(tables.employees, tables.departments), "emp_id", "left")
    reason = (
        F.when(F.col("punch_time").isNull(), F.lit("no_time"))
        .when(F.col("dept_ok").isNull(), F.lit("no_employee"))
        .when(~F.col("dept_ok"), F.lit("no_department"))
    )
    dropped = tagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return distinct_punches(dropped.select("punch_id", "emp_id", "punch_time", "reason"))


def repeated_punches(tables: Tables) -> DataFrame:
    """Double taps: ``(emp_id, punch_minute)`` holding two or more distinct
    punches, with their number."""
    return (
        punch_minutes(tables.punches)
        .groupBy("emp_id", "punch_minute")
        .agg(F.count("*").alias("punches"))
        .where(F.col("punches") >= 2)
    )


def replayed_punch_rows(tables: Tables) -> DataFrame:
    """Punch ids delivered in more than one row, with the number of rows.

    Copies must be equal in every column; the query fails if an id carries
    different rows.  Each row is reduced to a 64-bit hash of its columns and
    of which ones are NULL, and the smallest and largest hash of an id must
    coincide, so the shuffle carries two longs per id instead of two copies
    of the row.  The check is part of the filter, so no selection of columns
    skips it.
    """
    columns = [F.col(c) for c in S.PUNCH_SCHEMA.fieldNames()]
    row_hash = F.xxhash64(*columns, *(c.isNull() for c in columns))
    grouped = tables.punches.groupBy("punch_id").agg(
        F.count("*").cast("bigint").alias("copies"), F.min(row_hash).alias("_lo"), F.max(row_hash).alias("_hi")
    )
    message = F.concat(F.lit("punch_id delivered with differing rows: "), F.col("punch_id").cast("string"))
    repeated = F.when(F.col("_lo") == F.col("_hi"), F.col("copies") >= 2).otherwise(F.raise_error(message).cast("boolean"))
    return grouped.where(repeated).select("punch_id", "copies")


def late_uploads(tables: Tables, max_lag_hours: int = 24) -> DataFrame:
    """Distinct punches that reached the server more than ``max_lag_hours``
    after they were made, with the lag in whole seconds (rounded down)."""
    late = tables.punches.where(
        F.col("punch_time").isNotNull()
        & F.col("upload_time").isNotNull()
        & (F.col("upload_time") > F.col("punch_time") + F.expr(f"INTERVAL {int(max_lag_hours)} HOURS"))
    ).select("punch_id", "emp_id", "punch_time", "upload_time")
    # Both times are wall-clock times: their difference must not pass through a time zone.
    lag = (F.col("upload_time") - F.col("punch_time")).cast("interval second")
    return distinct_punches(late).withColumn("lag_seconds", F.floor(lag.cast("decimal(18,6)")).cast("bigint"))


def shared_documents(tables: Tables) -> DataFrame:
    """Document numbers held by two or more employee records, with their ids.

    White space of every kind around a number is cut and lost leading zeros are
    put back (8 characters), so spellings of one number meet; empty ones are left out.
    """
    trimmed = F.regexp_replace("emp_pin", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    document = F.lpad("pin", F.greatest(F.length("pin"), F.lit(8)), F.lit("0"))
    holders = tables.employees.select("id", trimmed.alias("pin")).where("pin <> ''").groupBy(document.alias("document"))
    grouped = holders.agg(F.count("*").alias("employees"), F.array_sort(F.collect_list("id")).alias("ids"))
    return grouped.where("employees >= 2")


def terminal_activity(tables: Tables) -> DataFrame:
    """Punches per clock and upload date, and the share dated in the year 2000, which
    clocks return to when they lose power.  Punches without an upload time are
    grouped under a NULL date."""
    punches = distinct_punches(tables.punches.select("punch_id", "terminal_sn", "punch_time", "upload_time"))
    reset = F.count_if(F.year("punch_time") == 2000)
    counted = punches.groupBy("terminal_sn", work_date("upload_time").alias("upload_date")).agg(F.count("*").alias("punches"), reset.alias("reset_punches"))
    return counted.withColumn("reset_share", F.col("reset_punches") / F.col("punches"))


# ---------------------------------------------------------------------------
# DuckDB reference SQL.

SHARED_DOCUMENTS_SQL = r"""
WITH e AS (
  SELECT id, regexp_replace(emp_pin, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') AS pin FROM hr_employee
)
SELECT CASE WHEN length(pin) < 8 THEN lpad(pin, 8, '0') ELSE pin END AS document, COUNT(*) AS employees, list(id ORDER BY id) AS ids
FROM e WHERE pin <> '' GROUP BY 1 HAVING COUNT(*) >= 2
"""

TERMINAL_ACTIVITY_SQL = """
SELECT terminal_sn, CAST(upload_time AS DATE) AS upload_date, COUNT(*) AS punches,
       COUNT(*) FILTER (year(punch_time) = 2000) AS reset_punches,
       COUNT(*) FILTER (year(punch_time) = 2000) / COUNT(*) AS reset_share
FROM (SELECT DISTINCT punch_id, terminal_sn, punch_time, upload_time FROM att_punches) GROUP BY 1, 2
"""

NORMALIZED_PUNCHES_SQL = """
SELECT DISTINCT punch_id, emp_id, CAST(punch_time AS DATE) AS work_date,
       CAST(hour(punch_time) * 60 + minute(punch_time) AS INTEGER) AS minute_of_day
FROM att_punches
"""

DAILY_FIRST_LAST_SQL = """
SELECT emp_id, CAST(punch_time AS DATE) AS work_date,
       MIN(CAST(hour(punch_time) * 60 + minute(punch_time) AS INTEGER)) AS in_min,
       MAX(CAST(hour(punch_time) * 60 + minute(punch_time) AS INTEGER)) AS out_min
FROM att_punches WHERE emp_id IS NOT NULL AND punch_time IS NOT NULL
GROUP BY 1, 2
"""

DROPPED_PUNCHES_SQL = """
SELECT DISTINCT p.punch_id, p.emp_id, p.punch_time,
       CASE WHEN p.punch_time IS NULL THEN 'no_time'
            WHEN e.id IS NULL THEN 'no_employee'
            ELSE 'no_department' END AS reason
FROM att_punches p
LEFT JOIN hr_employee e ON e.id = p.emp_id
LEFT JOIN hr_department d ON d.id = e.emp_dept
WHERE p.punch_time IS NULL OR e.id IS NULL OR d.id IS NULL
"""

REPEATED_PUNCHES_SQL = """
SELECT emp_id, date_trunc('minute', punch_time) AS punch_minute, COUNT(DISTINCT punch_id) AS punches
FROM att_punches WHERE emp_id IS NOT NULL AND punch_time IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(DISTINCT punch_id) >= 2
"""

REPLAYED_PUNCH_ROWS_SQL = """
SELECT punch_id, COUNT(*) AS copies FROM att_punches GROUP BY 1 HAVING COUNT(*) >= 2
"""

LATE_UPLOADS_SQL = """
SELECT DISTINCT punch_id, emp_id, punch_time, upload_time,
       CAST(floor((epoch_us(upload_time) - epoch_us(punch_time)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM att_punches
WHERE punch_time IS NOT NULL AND upload_time IS NOT NULL
  AND epoch_us(upload_time) - epoch_us(punch_time) > 86400000000
"""
