"""Incremental attendance fed by a stream of punch files.

Clocks deliver punches in upload batches; each batch lands as a Parquet file
in a landing folder, and the file source reads them oldest first, so the
stream follows upload order.  Every query keeps its offsets (and, where it
has one, its aggregation state) in a checkpoint folder; after a stop it
resumes from there.  Results are appended and combined when they are read, in
a way that a batch written twice, or half-way before a stop, cannot change.

* ``start_daily_first_last``: running MIN/MAX per employee-day, kept in the
  state store; a reader takes the MIN/MAX of a day's rows.  No watermark drops
  anything, so punches days or weeks late still widen their day.
* ``start_punch_counts``: punch ids seen so far are kept in the state store,
  so a replayed row is dropped even when it arrives in a later batch; the
  running count of a date only grows, and a reader takes the largest.
* ``start_attendance_upsert``: stateless per batch.  Each batch's employee-days
  are appended to the stored daily attendance table (``merge_late_punches``),
  which keeps the checkpoint small however long the history grows.
* ``start_last_seen``: stateless per batch.  The latest punch of everybody in
  the batch is appended, and a reader takes the latest of each employee's rows.
* ``start_top_employees``: running counts per name pair of one month, with
  the top five rewritten after every batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from timeclock.functions.labels import ranking_name
from timeclock.functions.time import work_date
from timeclock.operators.punches import daily_first_last, latest_punches, punches_this_month, timed_punches
from timeclock.operators.staff import join_employee_names
from timeclock.plans.daily_table import DAY_MINUTES_SCHEMA, create_if_missing, merge_late_punches, read_daily_table, stored_days
from timeclock.plans.presence import last_seen
from timeclock.schema import PUNCH_SCHEMA
from timeclock.sources import sinks
from timeclock.sources.tables import Tables

DAY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("punch_count", T.LongType()),
        T.StructField("work_date", T.DateType()),
    ]
)

LATEST_SCHEMA = T.StructType([PUNCH_SCHEMA[c] for c in ("emp_id", "punch_time", "punch_id", "terminal_sn", "terminal_alias")])

TOP_SCHEMA = T.StructType(
    [
        T.StructField("emp_firstname", T.StringType()),
        T.StructField("emp_lastname", T.StringType()),
        T.StructField("employee", T.StringType()),
        T.StructField("punch_count", T.LongType()),
    ]
)


def punch_stream(spark: SparkSession, landing_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of punch files in ``landing_path``, oldest first,
    read with the declared punch schema."""
    reader = spark.readStream.schema(PUNCH_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(landing_path)


def _start(
    df: DataFrame,
    mode: str,
    handler,
    checkpoint: str,
    available_now: bool,
    processing_time: str | None,
) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_daily_first_last(
    punches: DataFrame,
    checkpoint: str,
    table_path: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``(emp_id, work_date, in_min, out_min)`` current in a table."""
    spark = punches.sparkSession
    create_if_missing(spark, table_path, DAY_MINUTES_SCHEMA)
    days = daily_first_last(punches)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.append_date_partitions(batch, table_path, "work_date", "emp_id")

    return _start(days, "update", handle, checkpoint, available_now, processing_time)


def read_daily_first_last(spark: SparkSession, table_path: str) -> DataFrame:
    """The table kept by ``start_daily_first_last``."""
    return stored_days(spark, table_path)


def start_punch_counts(
    punches: DataFrame,
    checkpoint: str,
    table_path: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``(work_date, punch_count)`` current in a table; each punch id is
    counted once across the whole stream."""
    spark = punches.sparkSession
    create_if_missing(spark, table_path, DAY_COUNTS_SCHEMA)
    counts = (
        timed_punches(punches)
        .select("punch_id", "punch_time")
        .dropDuplicates(["punch_id"])
        .groupBy(work_date("punch_time").alias("work_date"))
        .agg(F.count("*").alias("punch_count"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.append_date_partitions(batch, table_path, "work_date", "punch_count")

    return _start(counts, "update", handle, checkpoint, available_now, processing_time)


def read_punch_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The table kept by ``start_punch_counts``, in date order."""
    return (
        spark.read.schema(DAY_COUNTS_SCHEMA)
        .parquet(table_path)
        .groupBy("work_date")
        .agg(F.max("punch_count").alias("punch_count"))
        .orderBy("work_date")
    )


def start_attendance_upsert(
    punches: DataFrame,
    checkpoint: str,
    table_path: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the daily attendance table current: every batch of punches is
    merged into it by employee-day."""
    spark = punches.sparkSession
    create_if_missing(spark, table_path, DAY_MINUTES_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_late_punches(table_path, batch)

    return _start(punches, "append", handle, checkpoint, available_now, processing_time)


def read_attendance_table(spark: SparkSession, table_path: str, tables: Tables) -> DataFrame:
    """The detail columns of the table kept by ``start_attendance_upsert``."""
    return read_daily_table(spark, table_path, tables).select(
        "emp_id", "work_date", "emp_pin", "emp_firstname", "emp_lastname", "dept_name", "first_in", "last_out"
    )


def start_last_seen(
    punches: DataFrame,
    checkpoint: str,
    table_path: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep everybody's latest punch current in a table."""
    punches.sparkSession.createDataFrame([], LATEST_SCHEMA).write.mode("append").parquet(table_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest_punches(batch).write.mode("append").parquet(table_path)

    return _start(punches, "append", handle, checkpoint, available_now, processing_time)


def read_last_seen(spark: SparkSession, table_path: str, employees: DataFrame) -> DataFrame:
    """When and where everybody was last seen, from the table kept by ``start_last_seen``."""
    return last_seen(spark.read.schema(LATEST_SCHEMA).parquet(table_path), employees)


def start_top_employees(
    punches: DataFrame,
    employees: DataFrame,
    as_of: dt.date | str,
    checkpoint: str,
    result_path: str,
    k: int = 5,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the top ``k`` name pairs of ``as_of``'s month in ``result_path``.

    Counts per name pair live in the state store (one entry per pair); after
    each batch the top ``k`` rows replace the previous result.
    """
    month = punches_this_month(punches, as_of).select("punch_id", "emp_id")
    counts = (
        join_employee_names(month.dropDuplicates(["punch_id"]), employees)
        .groupBy("emp_firstname", "emp_lastname")
        .agg(F.count("*").alias("punch_count"))
    )
    top = counts.select(
        "emp_firstname", "emp_lastname", ranking_name().alias("employee"), "punch_count"
    ).orderBy(
        F.col("punch_count").desc(),
        F.col("emp_firstname").asc_nulls_first(),
        F.col("emp_lastname").asc_nulls_first(),
    ).limit(k)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(result_path)

    return _start(top, "complete", handle, checkpoint, available_now, processing_time)


def read_top_employees(spark: SparkSession, result_path: str) -> DataFrame:
    """The result kept by ``start_top_employees``."""
    return spark.read.schema(TOP_SCHEMA).parquet(result_path)

