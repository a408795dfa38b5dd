"""Writing report output and reading it back.

Writers hand each output folder to exactly one task: rows are shuffled by
the folder key and sorted within the task, so every folder gets one file
with its rows in order.  Stored tables are range-partitioned on
``(partition key, row key)`` instead, so one very large date is split over
several tasks rather than written by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeclock.sources.files import committed, file_system, full_address

#: Stands for a missing key in a folder's name, as Spark's readers expect it.
NO_KEY = "__HIVE_DEFAULT_PARTITION__"


def write_json_records(df: DataFrame, path: str) -> None:
    """JSON lines, one object per row, every field present (NULL as null)."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines written by ``write_json_records`` with a declared schema."""
    return spark.read.schema(schema).json(path)


# CSV options shared by writer and reader: text is kept exactly (no
# whitespace trimming), NULL is written as \N and an empty string as "", and
# quoted fields may hold separators, quotes and line breaks.
_CSV_COMMON = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "escape": '"',
}
_CSV_WRITE = {**_CSV_COMMON, "emptyValue": '""'}
_CSV_READ = {**_CSV_COMMON, "multiLine": "true"}


def write_folder_per_key(df: DataFrame, path: str, key: str, order: list[str]) -> None:
    """CSV with a header and one folder ``key=<value>`` per value of the whole-number
    column ``key``, rows in ``order``; each folder is written by one task as one file.

    There may be millions of folders.  Spark makes the lines, and the tasks write them
    straight to their places: Spark's own writer spends many times as long on a folder,
    and its driver then moves all of them one after the other.  ``_SUCCESS`` is written
    last, so an export without it is not complete.

    Rows are hashed by key over as many writers as a shuffle has partitions.
    The count is explicit so that adaptive execution does not merge a small
    shuffle into one task that would then write every folder in turn.
    """
    spark, columns = df.sparkSession, [c for c in df.columns if c != key]
    address = full_address(spark, path)
    system, place = file_system(address)
    if system.get_file_info(place).type != FileType.NotFound:
        raise FileExistsError(f"{path} exists already")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for value, lines in groupby(rows, itemgetter(0)):
            with committed(f"{address}/{key}={value}", "rows.csv") as out:
                out.write(f"{','.join(columns)}\n".encode())
                out.writelines(f"{line}\n".encode() for _, line in lines)
        yield from ()

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartition(n, key).sortWithinPartitions(key, *order)
    lines = ordered.select(F.coalesce(F.col(key).cast("string"), F.lit(NO_KEY)), F.to_csv(F.struct(*columns), _CSV_WRITE))
    lines.mapInArrow(write, "none int").write.format("noop").mode("overwrite").save()
    with committed(address, "_SUCCESS"):
        pass


def read_folder_per_key(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back ``write_folder_per_key`` output exactly.  ``schema`` lists
    the data columns in written order followed by the folder key."""
    return spark.read.schema(schema).options(**_CSV_READ).csv(path)


def _by_date(df: DataFrame, date_col: str, row_key: str) -> DataFrameWriter:
    rows = df.repartitionByRange(date_col, row_key).sortWithinPartitions(date_col, row_key)
    return rows.write.partitionBy(date_col)


def write_date_partitions(df: DataFrame, path: str, date_col: str, row_key: str) -> None:
    """Write or replace the ``date_col`` partitions present in ``df`` (Parquet).

    Partitions absent from ``df`` are left as they are (dynamic overwrite).
    ``df`` must not depend on the replaced rows: a stop while partitions are
    exchanged can leave a date out until the same write is run again.
    """
    _by_date(df, date_col, row_key).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def append_date_partitions(df: DataFrame, path: str, date_col: str, row_key: str) -> None:
    """Add rows to a Parquet table partitioned by ``date_col``."""
    _by_date(df, date_col, row_key).mode("append").parquet(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a plain Parquet table and return the rows read from it."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
