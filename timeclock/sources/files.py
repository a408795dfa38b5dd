"""Writing and reading single files from tasks, on any shared file system.

A file appears under its final name only when it is complete, so a task that is
lost or runs twice leaves at most a temporary file, which Spark's readers skip.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


def full_address(spark: SparkSession, path: str) -> str:
    """``path`` with the file system on which Spark would look for it."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(place).toUri().toString()


def file_system(folder: str) -> tuple[FileSystem, str]:
    """The file system of an address such as ``file:///data`` or ``s3://...``, and the path in it."""
    return FileSystem.from_uri(folder) if ":" in folder else (LocalFileSystem(), folder)


@contextmanager
def committed(folder: str, name: str) -> Iterator[NativeFile]:
    """Open ``folder/name`` for writing under a temporary name and rename it at the end."""
    system, base = file_system(folder)
    system.create_dir(base, recursive=True)
    temporary = f"{base}/_{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(temporary, compression=None) as out:
        yield out
    system.move(temporary, f"{base}/{name}")


def open_file(folder: str, name: str) -> NativeFile:
    system, base = file_system(folder)
    return system.open_input_file(f"{base}/{name}")
