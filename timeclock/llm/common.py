"""Small helpers shared by the text operators."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20

#: Stands for a missing id in files that have no nulls; it sorts before all others.
NO_ID = -(1 << 63)

# Byte tables for splitting UTF-8 text into words without decoding it: bytes of
# 0x80 and more belong to words in both.  The first one also lower-cases A-Z and
# turns every other ASCII character but letters and digits into a space.
_ALNUM = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def alnum_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_ALNUM).split()


def lower_ascii(text: bytes) -> bytes:
    return text.translate(_LOWER)


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``block_bytes`` of ``column``.

    A longer single text makes a block of its own; rows keep their order.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + block_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's texts as UTF-8 bytes, a null as the empty text."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


class WordIds:
    """Numbers words from 1 in order of first appearance."""

    def __init__(self) -> None:
        self.ids: dict[bytes, int] = defaultdict()
        self.ids.default_factory = lambda: len(self.ids) + 1

    def __call__(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words))


def ranks(values: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
    """Dense ranks of integers from 0, how many distinct ones there are, and their order."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.empty(len(values), np.int64)
    new[:1] = 0
    np.cumsum(ordered[1:] != ordered[:-1], out=new[1:])
    out = np.empty_like(new)
    out[order] = new
    return out, int(new[-1]) + 1 if len(new) else 0, order


def salted_join(
    left: DataFrame, right: DataFrame, key: str, spread: Column, salts: int = 16
) -> DataFrame:
    """Left join in which rows of one key are dealt over ``salts`` tasks.

    ``right`` holds each key once and is repeated for every salt, so a key that
    holds a third of ``left`` does not end in a single task.  ``spread`` is a
    column of ``left`` that differs between the rows of a key.
    """
    dealt = left.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    copies = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(copies, [key, "_salt"], "left").drop("_salt")


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` in the shared folder and continue from the files.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """A ``file:`` address as a plain path; other addresses unchanged."""
    return re.sub(r"^file:(//)?(?=/)", "", path)
