"""Copying the attendance tables out of a relational database.

``read_jdbc_table`` reads one table through Spark's JDBC source.  The punch
table is read in parallel slices of ``emp_id`` (a numeric column; Spark's
JDBC reader cannot split on a ``timestamp_ntz`` column), and time columns
are read as wall-clock ``timestamp_ntz`` values.  ``snapshot_database``
copies all four tables into Parquet with their declared schemas, which is
the input every report reads.  Credentials and the driver class come from
the caller's ``properties``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclock import schema as S
from timeclock.sources import sinks


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    split_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    slices: int | None = None,
) -> DataFrame:
    """One table (or a parenthesised query with an alias) read over JDBC,
    cast to the declared schema when it is one of the attendance tables."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("preferTimestampNTZ", "true")
        .options(**(properties or {}))
    )
    if split_column is not None:
        if lower_bound is None or upper_bound is None or not slices:
            raise ValueError("a split column needs lower_bound, upper_bound and slices")
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(int(slices)))
        )
    df = reader.load()
    name = table.split(".")[-1].strip().lower()
    declared = S.SCHEMAS.get(name)
    if declared is None:
        return df
    present = {c.lower(): c for c in df.columns}
    return df.select(
        [
            (F.col(present[f.name]) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in declared.fields
        ]
    )


def snapshot_database(
    spark: SparkSession,
    url: str,
    target: str,
    properties: dict[str, str] | None = None,
    schema_prefix: str = "",
    punch_slices: int = 64,
) -> dict[str, str]:
    """Copy the four attendance tables into ``<target>/<name>.parquet``.

    The punch table's ``punch_id`` range is read first (one small aggregate
    query in the database) and split into ``punch_slices`` parallel reads.
    Returns the written paths by table name.
    """
    written: dict[str, str] = {}
    for name in (S.EMPLOYEES, S.DEPARTMENTS, S.COMPANIES):
        df = read_jdbc_table(spark, url, f"{schema_prefix}{name}", properties)
        written[name] = f"{target.rstrip('/')}/{name}.parquet"
        sinks.write_parquet(df, written[name])
    bounds = read_jdbc_table(
        spark,
        url,
        f"(SELECT MIN(punch_id) AS lo, MAX(punch_id) AS hi FROM {schema_prefix}{S.PUNCHES}) bounds",
        properties,
    ).first()
    lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
    if lo is None or hi is None:
        punches = read_jdbc_table(spark, url, f"{schema_prefix}{S.PUNCHES}", properties)
    else:
        punches = read_jdbc_table(
            spark, url, f"{schema_prefix}{S.PUNCHES}", properties, "punch_id", int(lo), int(hi) + 1, punch_slices
        )
    written[S.PUNCHES] = f"{target.rstrip('/')}/{S.PUNCHES}.parquet"
    sinks.write_parquet(punches, written[S.PUNCHES])
    return written
