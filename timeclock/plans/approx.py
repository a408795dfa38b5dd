"""Approximate dashboard figures for very large punch tables.

``approx_present_headcount`` replaces a per-day exact distinct count with a
HyperLogLog++ sketch, which merges map-side and never shuffles employee ids.

``approx_top_employees`` avoids the costly step of the exact ranking, the
shuffle that drops replayed rows by ``punch_id`` over the whole month.  Every
punch goes into its employee's sketch of distinct punch ids, which absorbs
copies and merges map-side.  With the default precision an estimate's
standard error is 0.8% of that employee's own punches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.functions.labels import ranking_name
from timeclock.functions.time import work_date
from timeclock.operators.counts import top_by_count
from timeclock.operators.punches import attributed_punches, punches_this_month
from timeclock.operators.staff import join_employee_names
from timeclock.sources.tables import Tables

# Base-2 logarithm of the registers in a sketch of punch ids.
SKETCH_BITS = 14


def approx_present_headcount(tables: Tables, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct employees punching each date, over all history."""
    return (
        attributed_punches(tables.punches)
        .groupBy(work_date("punch_time").alias("work_date"))
        .agg(F.approx_count_distinct("emp_id", rsd=relative_sd).cast("bigint").alias("employees_estimate"))
    )


def approx_top_employees(tables: Tables, as_of: dt.date | str, k: int = 5) -> DataFrame:
    """Estimated top ``k`` name pairs by punches in ``as_of``'s month."""
    month = punches_this_month(tables.punches, as_of).where(F.col("emp_id").isNotNull())
    per_emp = month.groupBy("emp_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("punch_id", F.lit(SKETCH_BITS))).alias("estimate")
    )
    pairs = (
        join_employee_names(per_emp, tables.employees)
        .groupBy("emp_firstname", "emp_lastname")
        .agg(F.sum("estimate").alias("count_estimate"))
        .select("emp_firstname", "emp_lastname", ranking_name().alias("employee"), "count_estimate")
    )
    return top_by_count(pairs, "count_estimate", k)
