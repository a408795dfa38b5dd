"""Punch counts: per day, per employee, per name pair and per department.

Counting needs each punch once, so copies are dropped by ``punch_id`` after
the period filter.  Counts are then taken per ``emp_id`` with map-side
partial aggregation before any join, so a join sees one row per employee
instead of every punch, and a hot badge costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.functions.labels import ranking_name
from timeclock.functions.time import work_date
from timeclock.operators.punches import attributed_punches, distinct_punches, timed_punches
from timeclock.operators.staff import join_employee_names, join_staff


def daily_punch_counts(punches: DataFrame) -> DataFrame:
    """``(work_date, punch_count)`` over already period-filtered punches.

    Every distinct punch with a time counts, whoever made it (no join);
    days without punches have no row.  Ordered by date.
    """
    return (
        distinct_punches(timed_punches(punches).select("punch_id", "punch_time"))
        .groupBy(work_date("punch_time").alias("work_date"))
        .agg(F.count("*").alias("punch_count"))
        .orderBy("work_date")
    )


def counts_per_employee(punches: DataFrame) -> DataFrame:
    """``(emp_id, punch_count)`` of distinct punches with an employee and time."""
    return (
        distinct_punches(attributed_punches(punches).select("punch_id", "emp_id", "punch_time"))
        .groupBy("emp_id")
        .agg(F.count("*").alias("punch_count"))
    )


def punch_counts_by_name(
    punches: DataFrame,
    employees: DataFrame,
    collation: str | None = None,
) -> DataFrame:
    """Punch counts per stored name pair ``(emp_firstname, emp_lastname)``.

    Only punches of existing employees count (no department or active
    test).  Namesakes merge and NULL parts group together; ``employee`` is
    NULL when either part is.  With ``collation`` (a Spark collation name),
    pairs equal under it merge and show their smallest stored spelling.
    Columns: ``emp_firstname, emp_lastname, employee, punch_count``.
    """
    per_emp = join_employee_names(counts_per_employee(punches), employees)
    total = F.sum("punch_count").cast("bigint").alias("punch_count")
    if collation is None:
        pairs = per_emp.groupBy("emp_firstname", "emp_lastname").agg(total)
    else:
        keys = [F.collate(c, collation).alias(f"_{c}") for c in ("emp_firstname", "emp_lastname")]
        pairs = per_emp.groupBy(*keys).agg(
            F.min("emp_firstname").alias("emp_firstname"), F.min("emp_lastname").alias("emp_lastname"), total
        )
    return pairs.select("emp_firstname", "emp_lastname", ranking_name().alias("employee"), "punch_count")


def top_by_count(df: DataFrame, count_col: str, k: int = 5) -> DataFrame:
    """The ``k`` name pairs with the largest count; ties by first then last
    name ascending, NULLs first, code-point order.  A top-k sort: each task
    keeps its best ``k`` rows and only those reach the final merge."""
    return df.orderBy(
        F.col(count_col).desc(),
        F.col("emp_firstname").asc_nulls_first(),
        F.col("emp_lastname").asc_nulls_first(),
    ).limit(k)


def punch_counts_by_department(
    punches: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """``(dept_id, dept_name, work_date, punch_count)`` over already
    period-filtered punches of employees whose department exists.
    Departments sharing a name stay apart."""
    per_emp_day = (
        distinct_punches(attributed_punches(punches).select("punch_id", "emp_id", "punch_time"))
        .groupBy("emp_id", work_date("punch_time").alias("work_date"))
        .agg(F.count("*").alias("punch_count"))
    )
    return (
        join_staff(per_emp_day, employees, departments)
        .groupBy("dept_id", "dept_name", "work_date")
        .agg(F.sum("punch_count").cast("bigint").alias("punch_count"))
    )
