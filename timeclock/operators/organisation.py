"""The tree of departments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.sources.sinks import write_parquet
from timeclock.sources.storage import new_run_dir


def department_branches(departments: DataFrame) -> DataFrame:
    """``dept_id, member_id``: every department with itself and all departments below it.

    A department lies below another if following ``parent_dept`` leads there; a NULL
    or unknown parent ends the way, and in a cycle all departments lie below each
    other.  Each pass joins the ways found so far to each other and thereby doubles
    their length, so even a deep tree takes few passes.  Passes are stored in the
    shared folder, which keeps the plan short and survives lost executors.
    """
    spark = departments.sparkSession
    folder = new_run_dir(spark, "department_branches")
    known = departments.select(F.col("id").alias("dept_id"))
    own = known.select("dept_id", F.col("dept_id").alias("member_id"))
    direct = departments.select(F.col("parent_dept").alias("dept_id"), F.col("id").alias("member_id")).join(known, "dept_id", "left_semi")
    ways = write_parquet(own.union(direct).distinct(), f"{folder}/0")
    found, before, number = ways.count(), 0, 0
    while found > before:
        number += 1
        upper, lower = ways.withColumnRenamed("member_id", "middle"), ways.withColumnRenamed("dept_id", "middle")
        longer = upper.join(lower, "middle").select("dept_id", "member_id").distinct()
        ways = write_parquet(longer, f"{folder}/{number}")
        found, before = ways.count(), found
    return ways
