"""The stored daily attendance table.

The first and last punch minute of every employee and day, kept current and
partitioned by ``work_date`` so that reports over a range read only those
dates.  Names and departments are joined when the table is read, so the days
of people whose record arrives late are there once it does.

Loading replaces the dates it covers, from punches alone.  Merging late
punches only appends the employee-days they touch; reading takes the smallest
and largest minute of a day.  Nothing that a merge needs is ever removed, so a
stopped load or merge is repaired by running it again, and running it twice
changes nothing.  ``compact_daily_table`` writes the table anew with one row
per employee-day once many merges have piled up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeclock.functions.time import as_date, date_literal, hhmm, ts_literal
from timeclock.operators.punches import daily_first_last, punches_on_dates, tasks_for
from timeclock.operators.staff import join_staff
from timeclock.schema import DAILY_TABLE_COLUMNS
from timeclock.sources import sinks
from timeclock.sources.tables import Tables

#: Tasks that stored days are dealt over at most.  With more, Spark holds all that a task reads in memory.
MOST_TASKS = 200

DAY_MINUTES_SCHEMA = T.StructType(
    [
        T.StructField("emp_id", T.LongType()),
        T.StructField("in_min", T.IntegerType()),
        T.StructField("out_min", T.IntegerType()),
        T.StructField("work_date", T.DateType()),
    ]
)


def stored_days(
    spark: SparkSession, path: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """``(emp_id, work_date, in_min, out_min)`` of every stored employee-day,
    or of those in ``[start, end]`` only, whose partitions alone are read."""
    rows = spark.read.schema(DAY_MINUTES_SCHEMA).parquet(path).where(F.col("emp_id").isNotNull())
    if start is not None:
        rows = rows.where(F.col("work_date") >= date_literal(as_date(start, "start")))
    if end is not None:
        rows = rows.where(F.col("work_date") <= date_literal(as_date(end, "end")))
    # Most days are stored once, so aggregating before rows are dealt would only hold them in memory.
    dealt = rows.repartition(min(tasks_for(rows), MOST_TASKS), "emp_id", "work_date")
    return dealt.groupBy("emp_id", "work_date").agg(F.min("in_min").alias("in_min"), F.max("out_min").alias("out_min"))


def read_daily_table(spark: SparkSession, path: str, tables: Tables) -> DataFrame:
    """The attendance detail of all stored days of kept employees."""
    kept = join_staff(stored_days(spark, path), tables.employees, tables.departments)
    return kept.withColumns({"first_in": hhmm("in_min"), "last_out": hhmm("out_min")}).select(*DAILY_TABLE_COLUMNS)


def days_from_daily_table(
    spark: SparkSession,
    path: str,
    tables: Tables,
    start: dt.date | str,
    end: dt.date | str,
    emp_id: int | None = None,
) -> DataFrame:
    """Kept employee-days of ``[start, end]`` read from the stored table.

    The same rows and columns as ``attendance_days`` over the punches, for
    reports that should not re-aggregate raw punches.
    """
    days = stored_days(spark, path, as_date(start, "start"), as_date(end, "end"))
    if emp_id is not None:
        days = days.where(F.col("emp_id") == F.lit(emp_id).cast("bigint"))
    return join_staff(days, tables.employees, tables.departments)


def create_if_missing(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """An empty table at ``path`` unless one exists (appending nothing leaves
    an existing table as it is)."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy("work_date").parquet(path)


def load_daily_table(
    tables: Tables,
    path: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> None:
    """Store the days of all punches in ``tables``, or only of the dates in
    ``[start, end]``, replacing just those dates.

    Stored dates of the range that have no punches any more are emptied: each
    stored date gets a row without an employee, which readers leave out.
    """
    spark = tables.punches.sparkSession
    create_if_missing(spark, path, DAY_MINUTES_SCHEMA)
    punches = tables.punches
    if start is not None or end is not None:
        punches = punches_on_dates(punches, start, end)
    # At most one row per calendar day reaches the driver.
    dates = [(None, None, None, r.work_date) for r in stored_days(spark, path, start, end).select("work_date").distinct().collect()]
    days = daily_first_last(punches).unionByName(spark.createDataFrame(dates, DAY_MINUTES_SCHEMA))
    sinks.write_date_partitions(days, path, "work_date", "emp_id")


def punches_uploaded_until(punches: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """Punches that had reached the server by ``cutoff`` (or carry no upload
    time): what an earlier load saw."""
    return punches.where(F.col("upload_time").isNull() | (F.col("upload_time") <= ts_literal(cutoff)))


def punches_uploaded_after(punches: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """Punches that reached the server after ``cutoff``: what a merge adds."""
    return punches.where(F.col("upload_time") > ts_literal(cutoff))


def merge_late_punches(path: str, late_punches: DataFrame) -> None:
    """Add punches that arrived after the table was built: their employee-days
    are appended, and nothing stored is read or replaced."""
    sinks.append_date_partitions(daily_first_last(late_punches), path, "work_date", "emp_id")


def compact_daily_table(spark: SparkSession, path: str, new_path: str) -> None:
    """Write the table to a new folder with one row per employee-day."""
    sinks.append_date_partitions(stored_days(spark, path), new_path, "work_date", "emp_id")


# DuckDB reference of the full table (also the state after any merge).
ATTENDANCE_DAILY_TABLE_SQL = """
WITH p AS (
  SELECT DISTINCT punch_id, emp_id, punch_time FROM att_punches
  WHERE emp_id IS NOT NULL AND punch_time IS NOT NULL
), d AS (
  SELECT emp_id, CAST(punch_time AS DATE) AS work_date,
         MIN(CAST(hour(punch_time) * 60 + minute(punch_time) AS INTEGER)) AS in_min,
         MAX(CAST(hour(punch_time) * 60 + minute(punch_time) AS INTEGER)) AS out_min
  FROM p GROUP BY 1, 2
)
SELECT d.emp_id, d.work_date, e.emp_pin, e.emp_firstname, e.emp_lastname, dp.dept_name, d.in_min, d.out_min,
       lpad(CAST(d.in_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(d.in_min % 60 AS VARCHAR), 2, '0') AS first_in,
       lpad(CAST(d.out_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(d.out_min % 60 AS VARCHAR), 2, '0') AS last_out
FROM d JOIN hr_employee e ON e.id = d.emp_id JOIN hr_department dp ON dp.id = e.emp_dept
"""
