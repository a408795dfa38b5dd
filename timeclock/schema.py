"""Declared schemas of the attendance tables.

Reading with these schemas, instead of inferring them, keeps document numbers
as text (leading zeros survive), keeps clock times as wall-clock
``timestamp_ntz`` values that no session time zone can shift, and fails fast
when a source changes type.
"""

from __future__ import annotations

from pyspark.sql import types as T

PUNCHES = "att_punches"
EMPLOYEES = "hr_employee"
DEPARTMENTS = "hr_department"
COMPANIES = "hr_company"
SHIFTS = "att_shift"
SCHEDULE = "att_schedule"

PUNCH_SCHEMA = T.StructType(
    [
        T.StructField("punch_id", T.LongType()),
        T.StructField("emp_id", T.LongType()),
        T.StructField("punch_time", T.TimestampNTZType()),
        T.StructField("punch_state", T.StringType()),
        T.StructField("verify_type", T.IntegerType()),
        T.StructField("terminal_sn", T.StringType()),
        T.StructField("terminal_alias", T.StringType()),
        T.StructField("upload_time", T.TimestampNTZType()),
    ]
)

EMPLOYEE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("emp_pin", T.StringType()),
        T.StructField("emp_firstname", T.StringType()),
        T.StructField("emp_lastname", T.StringType()),
        T.StructField("emp_dept", T.LongType()),
        T.StructField("emp_active", T.IntegerType()),
        T.StructField("hire_date", T.DateType()),
        T.StructField("change_time", T.TimestampNTZType()),
    ]
)

DEPARTMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("dept_code", T.StringType()),
        T.StructField("dept_name", T.StringType()),
        T.StructField("parent_dept", T.LongType()),
    ]
)

COMPANY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("cmp_code", T.StringType()),
        T.StructField("cmp_name", T.StringType()),
    ]
)

SHIFT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("shift_code", T.StringType()),
        T.StructField("day_start_min", T.IntegerType()),
        T.StructField("start_min", T.IntegerType()),
        T.StructField("end_min", T.IntegerType()),
        T.StructField("lunch_start_min", T.IntegerType()),
        T.StructField("lunch_end_min", T.IntegerType()),
        T.StructField("required_min", T.IntegerType()),
    ]
)

SCHEDULE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("emp_id", T.LongType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("shift_id", T.LongType()),
    ]
)

SCHEMAS = {
    PUNCHES: PUNCH_SCHEMA,
    EMPLOYEES: EMPLOYEE_SCHEMA,
    DEPARTMENTS: DEPARTMENT_SCHEMA,
    COMPANIES: COMPANY_SCHEMA,
    SHIFTS: SHIFT_SCHEMA,
    SCHEDULE: SCHEDULE_SCHEMA,
}

# Columns of the stored daily attendance table, in order.
DAILY_TABLE_COLUMNS = [
    "emp_id",
    "work_date",
    "emp_pin",
    "emp_firstname",
    "emp_lastname",
    "dept_name",
    "in_min",
    "out_min",
    "first_in",
    "last_out",
]
