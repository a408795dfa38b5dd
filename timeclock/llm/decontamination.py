"""Finds passages of benchmark items in documents with suffix arrays.

Documents are cut into shards.  Each shard's words are numbered and its suffixes
sorted as deep as the longest benchmark text.  Every suffix of every benchmark
text is then looked up by binary search, which gives its longest verbatim match
in the shard and where it stands; a range of neighbours in the array holds all
other places.  Benchmarks of any size work: they are sent to the tasks in parts
of bounded size, one after the other, and what one part found is stored before the
next is sent, so tasks never hold more than one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeclock.llm.common import WordIds, alnum_words, ranks, text_blocks, utf8, write_and_read
from timeclock.sources.storage import new_run_dir

#: Bytes of benchmark text that a task holds at a time.
PART_BYTES = 32 << 20

MATCH = "struct<item_id:string,item_word:int,doc_word:int,n_words:int>"
SPAN = "struct<start:int,end:int>"
FOUND = f"n_words long, spans array<{SPAN}>, item_ids array<string>, longest array<{MATCH}>"


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of word numbers sorted by the ``depth`` words that follow; past the end counts as 0.

    The rank of three neighbouring stretches gives the rank of one of three times the
    length, so the depth is reached in a few sorts.
    """
    rank, n, order, length = words, int(words.max()) + 1, None, 1
    while length < depth and n < len(words):
        key = rank + 1
        for step in (length, 2 * length):
            after = np.zeros_like(rank)
            after[: max(0, len(rank) - step)] = rank[step:] + 1
            if (n + 1) ** 3 >= 1 << 63:
                key = ranks(key)[0]
            key = key * (n + 1) + after
        rank, n, order = ranks(key)
        length *= 3
    return np.argsort(rank) if order is None else order


class Benchmark:
    """Part of the benchmark: the texts' words, and the windows to look for."""

    def __init__(self, rows: list[tuple[str | None, bytes]], window: int) -> None:
        texts = [(i, alnum_words(t)) for i, t in rows]
        self.items = [i for i, t in texts if t]
        self.words = [t for _, t in texts if t]
        self.lengths = np.array([len(t) for t in self.words], np.int64)
        self.text = np.repeat(np.arange(len(self.words)), self.lengths)
        self.start = np.cumsum(self.lengths) - self.lengths
        self.left = (self.start + self.lengths)[self.text] - np.arange(len(self.text))
        # A text of fewer words than a window is one window; a suffix too short is none.
        self.window = np.minimum(window, self.lengths)[self.text]
        self.depth = int(self.lengths.max(initial=1))


def compare(words: np.ndarray, at: np.ndarray, query: np.ndarray, query_at: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words in common (``length`` at most), and whether the suffix at ``at`` sorts before the query."""
    common, less = np.zeros(len(at), np.int64), np.zeros(len(at), bool)
    left = np.arange(len(at))
    while len(left):
        left = left[common[left] < length[left]]
        a, b = words[np.minimum(at[left] + common[left], len(words) - 1)], query[query_at[left] + common[left]]
        less[left] = a < b
        left = left[a == b]
        common[left] += 1
    return common, less


def search(words: np.ndarray, order: np.ndarray, query: np.ndarray, query_at: np.ndarray, length: np.ndarray, after: bool) -> np.ndarray:
    """First place in the suffix array that is not before (or, with ``after``, is past) each query."""
    low, high = np.zeros(len(query_at), np.int64), np.full(len(query_at), len(order))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        common, less = compare(words, order[np.minimum(middle, len(order) - 1)], query, query_at, length)
        right = less & (common < length) | after & (common == length)
        low, high = np.where(open_ & right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


def search_shard(texts: list[bytes], part: Benchmark) -> list[tuple[int, list, list, list]]:
    """For each text: number of words, hit word spans, item ids found, longest matches."""
    number = WordIds()
    docs = [number(alnum_words(t)) for t in texts]
    lengths = np.array([len(d) for d in docs], np.int64)
    found: list[tuple[int, list, list, list]] = [(int(n), [], [], []) for n in lengths]
    if not lengths.sum() or not part.items:
        return found
    # A 0 ends each document and no benchmark text has one, so no match crosses an end.
    words = np.concatenate([x for d in docs for x in (d, [0])])
    doc_start = np.cumsum(lengths + 1) - lengths - 1
    known = number.ids
    query = np.array([known.get(w, -1) for t in part.words for w in t], np.int64)
    order = suffix_array(words, part.depth)

    at = np.flatnonzero(query > 0)
    place = search(words, order, query, at, part.left[at], after=False)
    sides = [order[np.clip(place + d, 0, len(order) - 1)] for d in (-1, 0)]
    common = np.stack([compare(words, x, query, at, part.left[at])[0] for x in sides])
    best = common.argmax(0)
    longest, where = np.zeros(len(query), np.int64), np.zeros(len(query), np.int64)
    longest[at], where[at] = common.max(0), np.stack(sides)[best, np.arange(len(at))]

    hits = np.flatnonzero(longest >= part.window)
    if not len(hits):
        return found
    # A match that only continues the one a word earlier is part of it.
    inner = (hits > part.start[part.text[hits]]) & (longest[hits - 1] == longest[hits] + 1)
    for j in hits[~inner].tolist():
        doc = int(np.searchsorted(doc_start, where[j], side="right")) - 1
        text = part.text[j]
        found[doc][3].append((part.items[text], int(j - part.start[text]), int(where[j] - doc_start[doc]), int(longest[j])))

    low, high = (search(words, order, query, hits, part.window[hits], after=x) for x in (False, True))
    windows, same = np.unique(np.stack([low, high, part.window[hits]]), axis=1, return_inverse=True)
    same = same.ravel()
    change = np.zeros(len(words) + 1, np.int64)
    owners: list[set] = [set() for _ in range(windows.shape[1])]
    for w, j in zip(same.tolist(), hits.tolist(), strict=True):
        owners[w].add(part.items[part.text[j]])
    items: dict[int, set] = {}
    for w, (a, b, size) in enumerate(windows.T.tolist()):
        places = order[a:b]
        np.add.at(change, places, 1)
        np.add.at(change, places + size, -1)
        for doc in np.unique(np.searchsorted(doc_start, places, side="right") - 1).tolist():
            items.setdefault(doc, set()).update(owners[w])
    hit = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit])))
    for a, b in edges.reshape(-1, 2).tolist():
        doc = int(np.searchsorted(doc_start, a, side="right")) - 1
        found[doc][1].append((a - int(doc_start[doc]), b - int(doc_start[doc])))
    for doc, ids in items.items():
        found[doc][2].extend(sorted(i for i in ids if i is not None))
    return found


def parts(benchmark: DataFrame, part_bytes: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark's rows in parts of about ``part_bytes``, dealt by their hash."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.length("text") + 64), F.lit(0))).first()[0]
    n = max(1, -(-size // part_bytes))
    for k in range(n):
        mine = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k)
        yield [(r[0], bytes(r[1])) for r in mine.toLocalIterator()]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """What each document shares with the benchmark.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``;
    other columns are ignored.  Words are lower-cased runs of letters and digits.
    A document word is hit if it stands in ``window`` words that a benchmark text
    has too, or in a whole benchmark text that is shorter.  Returns per document:

    * ``n_words``; ``spans``: the stretches of hit words, end exclusive;
    * ``item_ids``: the items found, distinct and sorted as strings; items without
      an id hit words but are not listed;
    * ``longest``: the longest matches of benchmark suffixes that were found here
      first in the document's shard.

    Null and empty texts have no words and no hits; repeated rows come back as
    often as they occur.
    """

    def pass_over(send: Callable[[], Benchmark]) -> Callable:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_blocks(batches, "text", 8 << 20):
                found = search_shard(utf8(batch, "text"), send())
                old = zip(*(batch.column(c).to_pylist() for c in ("spans", "item_ids", "longest")), strict=True)
                rows = []
                for (spans, ids, longest), (n, new_spans, new_ids, new_longest) in zip(old, found, strict=True):
                    spans = merged([(s["start"], s["end"]) for s in spans] + new_spans)
                    longest = longest + [dict(zip(("item_id", "item_word", "doc_word", "n_words"), x, strict=True)) for x in new_longest]
                    rows.append((n, [{"start": a, "end": b} for a, b in spans], sorted({*ids, *new_ids}), longest))
                values = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), *values], ["doc_id", "text", "n_words", "spans", "item_ids", "longest"])

        return run

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.array().cast(f"array<{SPAN}>").alias("spans"),
        F.array().cast("array<string>").alias("item_ids"),
        F.array().cast(f"array<{MATCH}>").alias("longest"),
    )
    folder, sent = "", None
    for number, part in enumerate(parts(benchmark, part_bytes)):
        if sent:
            folder = folder or new_run_dir(docs.sparkSession, "benchmark")
            rows = write_and_read(rows, f"{folder}/part-{number}")
            sent.unpersist()
        sent = docs.sparkSession.sparkContext.broadcast(Benchmark(part, window))
        rows = rows.mapInArrow(pass_over(lambda sent=sent: sent.value), f"doc_id long, text string, {FOUND}")
    return rows.drop("text")


SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
MATCH_TYPE = pa.struct([("item_id", pa.string()), ("item_word", pa.int32()), ("doc_word", pa.int32()), ("n_words", pa.int32())])
TYPES = [pa.int64(), pa.list_(SPAN_TYPE), pa.list_(pa.string()), pa.list_(MATCH_TYPE)]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of spans, those that touch as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def hit_words() -> Column:
    """Number of hit words of a row that ``find_benchmark_passages`` returned."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
