"""Reading the attendance tables.

``scan_tables`` returns lazy DataFrames; nothing is read until a report runs,
and Catalyst then prunes columns and pushes time filters into the Parquet
scan, so a one-week report touches only the row groups of that week.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclock import schema as S


@dataclass(frozen=True)
class Tables:
    """The four inputs of every report."""

    punches: DataFrame
    employees: DataFrame
    departments: DataFrame
    companies: DataFrame

    def only_employee(self, emp_id: int) -> Tables:
        """The same tables with the punches of one employee, for a report on that one alone."""
        return replace(self, punches=self.punches.where(F.col("emp_id") == F.lit(emp_id).cast("bigint")))


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table ``<path>/<name>.parquet`` with its declared schema.

    The location may be a single Parquet file or a folder of files, possibly
    partitioned; both read the same way.
    """
    return spark.read.schema(S.SCHEMAS[name]).parquet(f"{path.rstrip('/')}/{name}.parquet")


def scan_tables(spark: SparkSession, path: str) -> Tables:
    """Read the punch, employee, department and company tables under ``path``."""
    return Tables(
        punches=read_table(spark, path, S.PUNCHES),
        employees=read_table(spark, path, S.EMPLOYEES),
        departments=read_table(spark, path, S.DEPARTMENTS),
        companies=read_table(spark, path, S.COMPANIES),
    )


def tables_from_frames(
    spark: SparkSession,
    punches: DataFrame | None = None,
    employees: DataFrame | None = None,
    departments: DataFrame | None = None,
    companies: DataFrame | None = None,
) -> Tables:
    """Build ``Tables`` from DataFrames, casting each to its declared schema.

    Missing tables become empty frames, so a report over punches alone still
    plans.  Extra columns are dropped and missing ones become NULL.
    """

    def conform(df: DataFrame | None, name: str) -> DataFrame:
        target = S.SCHEMAS[name]
        if df is None:
            return spark.createDataFrame([], target)
        present = set(df.columns)
        return df.select(
            [
                (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in target.fields
            ]
        )

    return Tables(
        punches=conform(punches, S.PUNCHES),
        employees=conform(employees, S.EMPLOYEES),
        departments=conform(departments, S.DEPARTMENTS),
        companies=conform(companies, S.COMPANIES),
    )
