"""Dashboard summaries: punch counts per period, rankings, headcount, roster
and the company header.

Each is a filtered scan, at most one join to a dimension and a
partial-plus-final aggregate.  Single-value results (company name,
headcount) are global aggregates, which always return exactly one row, and
are combined without joins: the header reads both values as scalar
subqueries of one query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.functions.labels import ranking_name, shown_or_missing
from timeclock.operators import counts as C
from timeclock.operators.punches import (
    employee_days,
    punches_in_period,
    punches_on_dates,
    punches_this_month,
)
from timeclock.operators.staff import (
    active_employees,
    only_kept,
)
from timeclock.sources.tables import Tables


def daily_punch_counts(
    tables: Tables,
    period: str,
    as_of: dt.date | str | None = None,
    start: dt.datetime | dt.date | str | None = None,
    end: dt.datetime | dt.date | str | None = None,
) -> DataFrame:
    """Punches per day of a counting period, in date order.

    ``today``: punches dated ``as_of``.  ``last_7_days`` / ``last_30_days``:
    from midnight 6 / 29 days before ``as_of`` on, future punches included.
    ``this_month``: the whole calendar month of ``as_of``.  ``custom``: the
    closed timestamp range ``[start, end]``.  No join: punches of unknown or
    missing employees count.
    """
    return C.daily_punch_counts(punches_in_period(tables.punches, period, as_of, start, end))


def punch_counts_by_name(tables: Tables, as_of: dt.date | str, collation: str | None = None) -> DataFrame:
    """Punches of ``as_of``'s calendar month per employee name pair (exact
    text, or equal under ``collation``; see ``department_roster``)."""
    return C.punch_counts_by_name(
        punches_this_month(tables.punches, as_of), tables.employees, collation=collation
    )


def top_employees(
    tables: Tables, as_of: dt.date | str, k: int = 5, collation: str | None = None
) -> DataFrame:
    """The ``k`` name pairs with the most punches in ``as_of``'s month."""
    return C.top_by_count(punch_counts_by_name(tables, as_of, collation), "punch_count", k)


def punch_counts_by_department(tables: Tables, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Punches per department and day of ``[start, end]``."""
    return C.punch_counts_by_department(
        punches_on_dates(tables.punches, start, end), tables.employees, tables.departments
    )


def daily_present_headcount(tables: Tables) -> DataFrame:
    """Distinct employees with a kept employee-day, per date, over all dates."""
    days = only_kept(employee_days(tables.punches), tables.employees, tables.departments)
    return days.groupBy("work_date").agg(F.count("*").alias("employees"))


def active_employee_list(tables: Tables) -> DataFrame:
    """Active employees, columns as stored; no department test."""
    return active_employees(tables.employees).select(
        "id", "emp_pin", "emp_firstname", "emp_lastname", "emp_dept"
    )


def active_headcount(tables: Tables) -> DataFrame:
    """One row: ``headcount`` of active employees (0 on empty input)."""
    return tables.employees.agg(
        F.count_if(F.col("emp_active") == 1).cast("bigint").alias("headcount")
    )


def active_without_department(tables: Tables) -> DataFrame:
    """Active employees whose department is NULL or unknown: the people the
    roster leaves out, so headcount minus roster total equals their number."""
    depts = tables.departments.select("id")
    act = active_employees(tables.employees).select("id", "emp_dept")
    return act.join(depts, act["emp_dept"] == depts["id"], "left_anti").select("id", "emp_dept")


def company_name(tables: Tables) -> DataFrame:
    """One row: the smallest non-NULL company name in code-point order, or
    NULL when there is none."""
    return tables.companies.agg(F.min("cmp_name").alias("cmp_name"))


def company_summary(tables: Tables) -> DataFrame:
    """One row: ``company`` and ``headcount`` as shown on the dashboard
    header, each ``---`` when missing (NULL or empty name, zero headcount)."""
    name = company_name(tables).scalar()
    count = active_headcount(tables).scalar()
    header = tables.companies.sparkSession.range(1)
    return header.select(
        shown_or_missing(name).alias("company"),
        F.when(count == 0, F.lit("---")).otherwise(count.cast("string")).alias("headcount"),
    )


def department_roster(tables: Tables, collation: str | None = None) -> DataFrame:
    """Active staff per department name, in department-name order.

    Departments sharing a name merge; ``employees`` lists the non-NULL
    ranking names joined by ``', '`` in employee-id order (NULL if none);
    ``headcount`` counts every member.  Departments without active staff are
    absent.  Names compare as exact text unless ``collation`` names a Spark
    collation (such as ``UTF8_LCASE_RTRIM``, which ignores case and trailing
    spaces the way many databases group text); then names equal under it
    merge, each group shows its smallest stored spelling and groups sort by
    the collated name.
    """
    depts = tables.departments.select(F.col("id").alias("dept_id"), "dept_name")
    staff = active_employees(tables.employees).select(
        F.col("id").alias("emp_id"),
        F.col("emp_dept").alias("dept_id"),
        ranking_name().alias("name"),
    )
    members = staff.join(depts, "dept_id", "inner")
    listing = [
        F.expr("listagg(name, ', ') WITHIN GROUP (ORDER BY emp_id)").alias("employees"),
        F.count("*").alias("headcount"),
    ]
    if collation is None:
        return members.groupBy("dept_name").agg(*listing).orderBy(F.col("dept_name").asc_nulls_first())
    key = F.collate("dept_name", collation).alias("_key")
    grouped = members.groupBy(key).agg(F.min("dept_name").alias("dept_name"), *listing)
    return grouped.orderBy(F.col("_key").asc_nulls_first()).select("dept_name", "employees", "headcount")


def namesake_groups(tables: Tables) -> DataFrame:
    """Stored name pairs held by two or more employee ids, with the ids."""
    return (
        tables.employees.groupBy("emp_firstname", "emp_lastname")
        .agg(F.count("*").alias("employees"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("employees") >= 2)
    )


# ---------------------------------------------------------------------------
# DuckDB reference SQL for the standard parameters (as_of 2026-04-15, report
# week 2026-04-06 .. 2026-04-12, custom range 2026-04-01 00:00 .. 2026-04-07 00:00).

_DAILY_COUNT_SQL_TEMPLATE = """
SELECT CAST(punch_time AS DATE) AS work_date, COUNT(*) AS punch_count
FROM (SELECT DISTINCT punch_id, punch_time FROM att_punches WHERE punch_time IS NOT NULL)
WHERE {predicate}
GROUP BY 1 ORDER BY 1
"""

PUNCH_COUNTS_TODAY_SQL = _DAILY_COUNT_SQL_TEMPLATE.format(
    predicate="punch_time >= TIMESTAMP '2026-04-15 00:00:00' AND punch_time < TIMESTAMP '2026-04-16 00:00:00'"
)
PUNCH_COUNTS_7_DAYS_SQL = _DAILY_COUNT_SQL_TEMPLATE.format(
    predicate="punch_time >= TIMESTAMP '2026-04-09 00:00:00'"
)
PUNCH_COUNTS_30_DAYS_SQL = _DAILY_COUNT_SQL_TEMPLATE.format(
    predicate="punch_time >= TIMESTAMP '2026-03-17 00:00:00'"
)
PUNCH_COUNTS_MONTH_SQL = _DAILY_COUNT_SQL_TEMPLATE.format(
    predicate="punch_time >= TIMESTAMP '2026-04-01 00:00:00' AND punch_time < TIMESTAMP '2026-05-01 00:00:00'"
)
PUNCH_COUNTS_CUSTOM_SQL = _DAILY_COUNT_SQL_TEMPLATE.format(
    predicate="punch_time BETWEEN TIMESTAMP '2026-04-01 00:00:00' AND TIMESTAMP '2026-04-07 00:00:00'"
)

PUNCH_COUNTS_BY_NAME_SQL = """
WITH p AS (
  SELECT DISTINCT punch_id, emp_id FROM att_punches
  WHERE punch_time >= TIMESTAMP '2026-04-01 00:00:00' AND punch_time < TIMESTAMP '2026-05-01 00:00:00'
)
SELECT e.emp_firstname, e.emp_lastname, e.emp_firstname || ' ' || e.emp_lastname AS employee,
       COUNT(*) AS punch_count
FROM p JOIN hr_employee e ON e.id = p.emp_id
GROUP BY e.emp_firstname, e.emp_lastname
"""

TOP_EMPLOYEES_SQL = (
    PUNCH_COUNTS_BY_NAME_SQL
    + """ORDER BY punch_count DESC, emp_firstname ASC NULLS FIRST, emp_lastname ASC NULLS FIRST
LIMIT 5
"""
)

PUNCH_COUNTS_BY_DEPARTMENT_SQL = """
WITH p AS (
  SELECT DISTINCT punch_id, emp_id, punch_time FROM att_punches
  WHERE emp_id IS NOT NULL AND punch_time IS NOT NULL
    AND CAST(punch_time AS DATE) BETWEEN DATE '2026-04-06' AND DATE '2026-04-12'
)
SELECT d.id AS dept_id, d.dept_name, CAST(p.punch_time AS DATE) AS work_date, COUNT(*) AS punch_count
FROM p JOIN hr_employee e ON e.id = p.emp_id JOIN hr_department d ON d.id = e.emp_dept
GROUP BY 1, 2, 3
"""

DAILY_PRESENT_HEADCOUNT_SQL = """
SELECT CAST(p.punch_time AS DATE) AS work_date, COUNT(DISTINCT p.emp_id) AS employees
FROM att_punches p JOIN hr_employee e ON e.id = p.emp_id JOIN hr_department d ON d.id = e.emp_dept
WHERE p.punch_time IS NOT NULL
GROUP BY 1
"""

ACTIVE_EMPLOYEES_SQL = """
SELECT id, emp_pin, emp_firstname, emp_lastname, emp_dept FROM hr_employee WHERE emp_active = 1
"""

ACTIVE_HEADCOUNT_SQL = """
SELECT COUNT(*) AS headcount FROM hr_employee WHERE emp_active = 1
"""

ACTIVE_WITHOUT_DEPARTMENT_SQL = """
SELECT e.id, e.emp_dept FROM hr_employee e
WHERE e.emp_active = 1 AND NOT EXISTS (SELECT 1 FROM hr_department d WHERE d.id = e.emp_dept)
"""

COMPANY_NAME_SQL = """
SELECT MIN(cmp_name COLLATE "binary") AS cmp_name FROM hr_company
"""

COMPANY_SUMMARY_SQL = """
SELECT COALESCE(NULLIF((SELECT MIN(cmp_name COLLATE "binary") FROM hr_company), ''), '---') AS company,
       CASE WHEN c = 0 THEN '---' ELSE CAST(c AS VARCHAR) END AS headcount
FROM (SELECT COUNT(*) AS c FROM hr_employee WHERE emp_active = 1)
"""

DEPARTMENT_ROSTER_SQL = """
SELECT d.dept_name,
       STRING_AGG(e.emp_firstname || ' ' || e.emp_lastname, ', ' ORDER BY e.id) AS employees,
       COUNT(*) AS headcount
FROM hr_employee e JOIN hr_department d ON e.emp_dept = d.id
WHERE e.emp_active = 1
GROUP BY d.dept_name
ORDER BY d.dept_name COLLATE "binary" ASC NULLS FIRST
"""

NAMESAKE_GROUPS_SQL = """
SELECT emp_firstname, emp_lastname, COUNT(*) AS employees, LIST(id ORDER BY id) AS ids
FROM hr_employee GROUP BY emp_firstname, emp_lastname HAVING COUNT(*) >= 2
"""
