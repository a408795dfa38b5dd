"""Large tables are dealt over more tasks, so that one task's memory does not grow with them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from timeclock import schema as S
from timeclock.operators import punches as P
from timeclock.operators.shifts import punch_stretches, shift_days
from timeclock.operators.stays import employee_minutes
from timeclock.plans.daily_table import stored_days


@pytest.mark.parametrize("step", ["minutes", "stretches", "shift days", "counted"])
def test_tasks_grow_with_the_punches(spark, monkeypatch, step):
    monkeypatch.setattr(P, "PUNCHES_PER_TASK", 10)
    time = F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz").alias("punch_time")
    punches = spark.range(400).select(F.col("id").alias("punch_id"), F.col("id").alias("emp_id"), time)
    shifts = spark.createDataFrame([(1, "DAY", 0, 480, 1020, 780, 840, 480)], S.SHIFT_SCHEMA)
    schedule = spark.range(400).selectExpr("id", "id AS emp_id", "1L AS shift_id", "DATE '1969-01-01' AS valid_from")
    steps = {
        "minutes": lambda: employee_minutes(punches),
        "stretches": lambda: punch_stretches(punches, shifts),
        "shift days": lambda: shift_days(punches, schedule, shifts),
        "counted": lambda: P.daily_first_last_counted(punches),
    }
    sizes = [r["count"] for r in steps[step]().groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400
    assert max(sizes) < 30


def test_stored_days_are_dealt_over_more_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(P, "PUNCHES_PER_TASK", 10)
    rows = spark.range(400).selectExpr("id AS emp_id", "1 AS in_min", "2 AS out_min", "DATE '2024-01-08' AS work_date")
    rows.write.partitionBy("work_date").parquet(f"{tmp_path}/days")
    sizes = [r["count"] for r in stored_days(spark, f"{tmp_path}/days").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400
    assert max(sizes) < 30
