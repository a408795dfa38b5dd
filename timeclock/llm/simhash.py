"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits; two texts are linked if theirs differ in at most
``max_bits`` of them.  Fingerprints, not documents, are compared, so any number
of exact copies costs one comparison.

Candidates: the 64 bits are cut into ``max_bits + 2`` blocks.  Two linked
fingerprints differ in at most ``max_bits`` blocks and so agree on at least two
whole ones; each fingerprint is filed under every pair of blocks, and no link can
be missed.  Within a file, a table holds each fingerprint's distances to a set of
pivots.  By the triangle inequality a pair whose distances to any pivot differ by
more than ``max_bits`` is no link; only the others are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.llm.common import lower_ascii, salted_join, text_blocks, utf8, write_and_read
from timeclock.sources.storage import new_run_dir

SEED = 42
N_PIVOTS = 8


def fingerprint(text: bytes, shingle: int, seed: int = SEED) -> int:
    """The text's SimHash as a signed 64-bit integer; zero without words."""
    words = lower_ascii(text).split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(first, last, strict=True)], "<u8")
    if len(hashes) < 512:
        ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    else:
        ones = np.concatenate([np.bincount(column, minlength=256) @ BYTE_BITS for column in hashes.view(np.uint8).reshape(-1, 8).T])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fp`` of every document's whole text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            found = pa.array([fingerprint(t, shingle) for t in utf8(batch, "text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "fp"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def block_masks(max_bits: int) -> list[int]:
    """Signed masks of every pair of the ``max_bits + 2`` blocks."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [(x | y) - (1 << 64 if (x | y) >> 63 else 0) for x, y in combinations(blocks, 2)]


def linked_pairs(keys: np.ndarray, fps: np.ndarray, max_bits: int, first: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of linked fingerprints among those of equal keys; ``keys`` are sorted.

    Row ``i`` is compared with ``i + 1``, then all rows with the next but one, and
    so on while any two still share a key.  Pairs before ``first`` are known.
    """
    pivots = np.random.default_rng(0).integers(0, 1 << 64, N_PIVOTS, np.uint64)
    table = np.bitwise_count(fps.view(np.uint64)[:, None] ^ pivots).astype(np.int8)
    left, step = np.arange(len(keys)), 0
    while True:
        step += 1
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            return
        a = left[left + step >= first]
        for pivot in range(N_PIVOTS):
            a = a[np.abs(table[a, pivot] - table[a + step, pivot]) <= max_bits]
        a = a[np.bitwise_count(fps[a].view(np.uint64) ^ fps[a + step].view(np.uint64)) <= max_bits]
        if len(a):
            yield a, a + step


def roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes of these links, and the smallest node each one reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.split(ends, 2)
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if np.array_equal(new, root):
            return nodes, nodes[root]
        root = new


def links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that join the same fingerprints as all pairs within ``max_bits``.

    Each task replaces the pairs it finds by one link per fingerprint to the
    smallest one it reaches, so no group of copies is written out as pairs.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = targets = np.empty(0, np.int64)
        keys = values = nodes
        for batch in batches:
            old = len(keys)
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            values = np.concatenate([values, batch.column("fp").to_numpy()])
            found = list(linked_pairs(keys, values, max_bits, old))
            if found:
                a, b = (values[np.concatenate(x)] for x in zip(*found, strict=True))
                nodes, targets = roots(np.concatenate([nodes, a]), np.concatenate([targets, b]))
            kept = keys == keys[-1] if len(keys) else slice(0)  # its key may go on in the next batch
            keys, values = keys[kept], values[kept]
        for at in range(0, len(nodes), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(x[at : at + 100_000]) for x in (nodes, targets)], ["a", "b"])

    masks = block_masks(max_bits)
    filed = [F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)]
    rows = fps.select("fp", F.explode(F.array(*filed)).alias("key"))
    found = rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")
    return found.filter("a != b").distinct()


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``node, root``: the smallest node each node of ``edges`` (``a, b``) reaches.

    Alternates between linking every node's larger neighbours, then its smaller
    ones, to the smallest neighbour, until only stars remain.  Each round is
    written to the shared folder, and its aggregates combine before the shuffle.
    """
    edges = write_and_read(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/links-0")
    for turn in range(1, 200):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a != b")
        new = small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
        new = write_and_read(new, f"{folder}/links-{turn}")
        # Done when every node hangs on one centre and no centre hangs on another.
        ends = new.select("a").unionByName(new.select(F.col("b").alias("a")).distinct())
        if ends.groupBy("a").count().filter("count > 1").isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = new
    raise RuntimeError("the links did not settle")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fp, component_id``: the smallest id reachable over links between fingerprints.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts are
    lower-cased (A-Z) and split at ASCII white space.  A text shorter than a
    shingle is one shingle; a null or empty text has fingerprint 0 and is linked
    like any other.  Rows without an id are linked too but cannot name a
    component.  Repeated rows come back as often as they occur.
    """
    folder = new_run_dir(docs.sparkSession, "simhash")
    prints = write_and_read(fingerprints(docs, shingle), f"{folder}/fingerprints")
    groups = write_and_read(prints.groupBy("fp").agg(F.min("doc_id").alias("low")), f"{folder}/groups")
    stars = components(links(groups.select("fp"), max_bits), folder)
    joined = groups.join(stars.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lows = joined.groupBy("root").agg(F.min("low").alias("component_id"))
    named = salted_join(joined.select("fp", "root"), lows, "root", F.col("fp")).select("fp", "component_id")
    return salted_join(prints, named, "fp", F.col("doc_id")).select("doc_id", "fp", "component_id")
