"""Pages of a report: employees numbered by id, a fixed number per page.

Numbering all employees with one ``row_number()`` over the whole table would
move every row to a single task.  Instead a few hundred of the ids cut the
table into ranges of about equal size; each range is numbered on its own task,
the sizes of the ranges (one row each) get a running total, and each employee's
number is that offset plus the rank within the range.

The ids that cut are those with the smallest hashes: an even sample however the
ids are spread, and the same one whenever the plan or a part of it runs again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that are numbered independently; a few times a cluster's busy cores is enough.
ID_RANGES = 256


def even_cuts(df: DataFrame, id_col: str, ranges: int = ID_RANGES) -> Column:
    """Ids that cut the table into about ``ranges`` even ranges, as a scalar array column.

    A row with id ``i`` lies in the range whose number is how many cuts are at most ``i``.
    """
    ids = df.select(F.col(id_col).alias("id"))
    sample = ids.orderBy(F.xxhash64("id"), "id").limit(ranges - 1)
    return sample.agg(F.collect_list("id")).scalar()


def number_by_id(df: DataFrame, id_col: str = "emp_id", ranges: int = ID_RANGES) -> DataFrame:
    """Add ``number``: the 1-based rank of ``id_col`` (distinct ids, none NULL)."""
    if ranges < 1:
        raise ValueError("ranges must be positive")
    passed = F.size(F.filter("_cuts", lambda cut: cut <= F.col(id_col)))
    ranged = df.withColumn("_cuts", even_cuts(df, id_col, ranges)).withColumn("_range", passed).drop("_cuts")
    ranked = ranged.withColumn("_rank", F.row_number().over(Window.partitionBy("_range").orderBy(id_col)))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_size"))
    totals = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    offsets = totals.agg(F.map_from_entries(F.collect_list(F.struct("_range", "_before")))).scalar()
    numbered = ranked.withColumn("number", F.try_element_at(offsets, F.col("_range")) + F.col("_rank"))
    return numbered.drop("_range", "_rank")


def page_of(number: Column | str, page_size: int) -> Column:
    """1-based page of a 1-based position."""
    n = F.col(number) if isinstance(number, str) else number
    return (F.floor((n - 1) / F.lit(page_size)) + 1).cast("int")


def assign_pages(employees: DataFrame, page_size: int = 15) -> DataFrame:
    """Add ``page``: employees in id order, ``page_size`` per page, from 1."""
    if page_size < 1:
        raise ValueError("page_size must be positive")
    return number_by_id(employees).withColumn("page", page_of("number", page_size)).drop("number")


def page_count(employees: DataFrame, page_size: int = 15) -> DataFrame:
    """One row: ``employees`` and ``pages`` = max(1, ceil(employees / size))."""
    if page_size < 1:
        raise ValueError("page_size must be positive")
    n = F.count("*")
    return employees.agg(
        n.alias("employees"),
        F.greatest(F.lit(1), F.ceil(n / F.lit(page_size))).cast("int").alias("pages"),
    )


def employee_page(
    paged: DataFrame, page: int, page_size: int = 15, employees: DataFrame | None = None
) -> DataFrame:
    """Employees on ``page`` clamped to ``1 .. pages``; ``page`` becomes the
    clamped number.

    The page total is a scalar subquery, so the plan needs no join.  Pass the
    unnumbered ``employees`` the pages were made from to count those instead
    of the numbered rows: their plan is shared with the numbering, so Spark
    reuses its shuffle.
    """
    pages = page_count(employees if employees is not None else paged, page_size).select("pages").scalar()
    clamped = F.least(F.greatest(F.lit(int(page)), F.lit(1)), pages)
    return paged.where(F.col("page") == clamped).withColumn("page", clamped.cast("int"))


def page_titles(paged: DataFrame) -> DataFrame:
    """``(page, title_kind)``: ``group`` when the page's employees hold two or
    more distinct document numbers as stored (NULL counts as a value), else
    ``personal``."""
    return paged.groupBy("page").agg(
        F.when(F.count_distinct(F.struct("emp_pin")) >= 2, F.lit("group"))
        .otherwise(F.lit("personal"))
        .alias("title_kind")
    )
