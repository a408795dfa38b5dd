"""Time-and-attendance analytics on Spark.

From raw time-clock punches and the employee, department and company tables
this package computes daily first-in / last-out times, worked minutes and a
schedule verdict per day, employee-by-date grids and matrices, punch counts
per period, rankings, department rosters, audit views of dirty input, and
timesheet exports.  Every operator is a DataFrame-to-DataFrame function, so
reports compose with ``DataFrame.transform`` and Catalyst plans them whole.

Layout:

* ``sources``   -- reading the four tables with declared schemas (Parquet,
  JDBC) and writing results (JSON, CSV, partitioned tables).
* ``functions`` -- column expressions: clock times, labels, day rules.
* ``operators`` -- table-level steps: punch filters, daily first/last,
  joins to the staff dimension, counts, paging, audits.
* ``plans``     -- the reports built from the operators.
* ``streaming`` -- the incremental versions fed by a stream of punches.
* ``jobs``      -- one ``(spark, path)`` entry point per report.
"""

from timeclock.policy import ShiftPolicy

__all__ = ["ShiftPolicy"]
