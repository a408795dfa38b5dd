"""A small hand-built set of attendance tables covering the edge cases.

All names, documents and times are made up for the tests.  Reference date:
2024-01-10, a Wednesday.  Besides the listed punches the punch table holds a
replayed copy of one row (same punch_id, every column equal) and a double
tap (a second punch id at the same instant), which must not change the
first/last times but do change counts where copies are not counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from timeclock.schema import COMPANY_SCHEMA, DEPARTMENT_SCHEMA, EMPLOYEE_SCHEMA, PUNCH_SCHEMA
from timeclock.sources.tables import Tables

AS_OF = dt.date(2024, 1, 10)
START = dt.date(2024, 1, 6)
END = dt.date(2024, 1, 10)

DEPARTMENTS = [
    (10, "OPS", "Ops", None),
    (20, "SAL", "Sales", None),
    (21, "SAL2", "Sales", 20),  # same name, other id
    (30, "EMP", "Empty", None),  # no staff
    (40, "LEG", "Legal", None),  # its only member has a NULL surname
]

EMPLOYEES = [
    (1, "00000001", "Ana", "Paz", 10, 1),
    (2, "00000002", "Ana", "Paz", 20, 1),  # namesake of 1
    (3, "00000003", "Luis", "Rey", 10, 0),  # inactive, with punches
    (4, None, "Eva", None, 40, 1),  # NULL pin and surname
    (5, "00000005", "Maximiliano Alberto", "Fernández", 21, 1),  # 29-character name
    (6, "00000006", "Noa", "Gil", 99, 1),  # unknown department
    (7, "00000007", "Teo", "Luz", 10, 1),  # no punches
    (10, "00000010", "Iris", "Sol", 10, None),  # NULL active flag
]

# (emp_id, punch time) in arrival order; None time is a punch without a time.
PUNCHES = [
    (1, "2024-01-08 08:00:59"),  # seconds are cut
    (1, "2024-01-08 12:00:00"),  # middle punch, ignored
    (1, "2024-01-08 17:00:30"),
    (1, "2024-01-09 07:55:00"),  # early arrival
    (1, "2024-01-09 17:00:00"),
    (1, "2024-01-10 08:00:00"),
    (1, "2024-01-10 17:01:00"),  # one minute past the end
    (1, None),  # no time: in no period and no day
    (2, "2024-01-08 10:00:00"),  # late start, exactly 480 minutes
    (2, "2024-01-08 19:00:00"),
    (2, "2024-01-09 10:01:00"),  # one minute short
    (2, "2024-01-09 19:00:00"),
    (3, "2024-01-06 09:00:00"),  # Saturday
    (3, "2024-01-06 12:00:00"),
    (3, "2024-01-08 13:00:00"),  # lunch deducted at the boundary
    (3, "2024-01-08 14:00:00"),
    (3, "2024-01-09 13:01:00"),  # lunch not deducted
    (3, "2024-01-09 14:00:00"),
    (4, "2024-01-08 08:00:00"),  # double tap: two ids, same instant
    (4, "2024-01-08 08:00:00"),
    (5, "2024-01-08 22:00:00"),  # night shift starts
    (5, "2024-01-09 06:00:00"),  # ... and ends on the next day
    (6, "2024-01-08 08:00:00"),  # unknown department: not in the detail
    (99, "2024-01-08 08:00:00"),  # unknown employee
    (None, "2024-01-08 09:00:00"),  # no employee: counted, never in the detail
    (10, "2023-01-10 09:00:00"),  # same month, other year
    (10, "2023-12-11 23:59:59"),  # just outside 30 days
    (10, "2023-12-12 00:00:00"),  # first instant of 30 days
    (10, "2024-01-03 23:59:59"),  # just outside 7 days
    (10, "2024-01-04 00:00:00"),  # first instant of 7 days
    (10, "2024-01-10 00:00:00"),  # midnight on the end day
    (10, "2024-01-11 09:00:00"),  # future punch
]

# Punch id 1 is delivered a second time (a replayed upload).
REPLAYED_IDS = [1]


def punch_rows() -> list[tuple]:
    rows = []
    for i, (emp, when) in enumerate(PUNCHES, start=1):
        t = dt.datetime.fromisoformat(when) if when else None
        upload = t + dt.timedelta(seconds=30) if t else None
        rows.append((i, emp, t, "0", 1, "SN-TEST-1", "Entrada", upload))
    for pid in REPLAYED_IDS:
        rows.append(rows[pid - 1])
    return rows


def edge_tables(spark: SparkSession) -> Tables:
    employees = [r + (dt.date(2020, 1, 1), dt.datetime(2023, 1, 1)) for r in EMPLOYEES]
    return Tables(
        punches=spark.createDataFrame(punch_rows(), PUNCH_SCHEMA),
        employees=spark.createDataFrame(employees, EMPLOYEE_SCHEMA),
        departments=spark.createDataFrame(DEPARTMENTS, DEPARTMENT_SCHEMA),
        companies=spark.createDataFrame([(1, "Z", "Zenit"), (2, "A", "Acme"), (3, "N", None)], COMPANY_SCHEMA),
    )


def empty_tables(spark: SparkSession) -> Tables:
    return Tables(
        punches=spark.createDataFrame([], PUNCH_SCHEMA),
        employees=spark.createDataFrame([], EMPLOYEE_SCHEMA),
        departments=spark.createDataFrame([], DEPARTMENT_SCHEMA),
        companies=spark.createDataFrame([], COMPANY_SCHEMA),
    )
