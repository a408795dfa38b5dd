"""Joins to the employee and department dimensions.

Spark picks the join by the size of the dimension in bytes: it broadcasts a
small one and otherwise sorts and merges, splitting a hot key.  Joins happen
after aggregation wherever the result allows, so the fact side of a join is
employee-days or per-employee counts, not raw punches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAFF_COLUMNS = ["emp_id", "emp_pin", "emp_firstname", "emp_lastname", "dept_id", "dept_name"]


def active_employees(employees: DataFrame) -> DataFrame:
    """Employees flagged active (``emp_active = 1``); NULL is not active."""
    return employees.where(F.col("emp_active") == 1)


def staff_with_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees whose department exists, with the department's name.

    Columns: ``emp_id, emp_pin, emp_firstname, emp_lastname, dept_id,
    dept_name``.  Employees with a NULL or unknown department are left out,
    as the attendance detail leaves them out.
    """
    depts = departments.select(F.col("id").alias("dept_id"), "dept_name")
    emps = employees.select(
        F.col("id").alias("emp_id"),
        "emp_pin",
        "emp_firstname",
        "emp_lastname",
        F.col("emp_dept").alias("dept_id"),
    )
    return emps.join(depts, "dept_id", "inner").select(*STAFF_COLUMNS)


def join_staff(
    df: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Inner join of rows keyed by ``emp_id`` to employees and their
    department, adding the staff columns; unknown employees and departments
    drop out."""
    staff = staff_with_department(employees, departments)
    return df.join(staff, "emp_id", "inner")


def join_employee_names(df: DataFrame, employees: DataFrame) -> DataFrame:
    """Inner join of rows keyed by ``emp_id`` to the employee names only; no
    department or active test."""
    names = employees.select(F.col("id").alias("emp_id"), "emp_firstname", "emp_lastname")
    return df.join(names, "emp_id", "inner")


def kept_employee_ids(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Ids of employees whose department exists: the set the detail keeps."""
    return staff_with_department(employees, departments).select("emp_id")


def only_kept(
    df: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Rows keyed by ``emp_id`` whose employee and department both exist
    (a semi join: no columns are added)."""
    ids = kept_employee_ids(employees, departments)
    return df.join(ids, "emp_id", "left_semi")
