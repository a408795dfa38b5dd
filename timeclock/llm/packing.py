"""Packs documents into training sequences next to lexically similar ones.

All documents are tokenized, and terms are weighted by their frequency in the whole
corpus.  Every document gets a sketch: the terms that win a number of lotteries in
which rare terms hold more tickets, so two documents agree in as many slots as their
weighted terms overlap.  The sketches are sorted several times, each time from
another slot on, and each is linked to the most similar one it ever stands near.
Linked documents are brought together, related groups side by side, wherever in the
corpus they came from.

The sorted documents are cut into shards with a BM25 inverted index each.  A sequence
starts with a seed document; the seed's best-scoring unused neighbours follow until
the window is full.  The one that no longer fits is cut, and its rest seeds the next
window, so only the end of a shard does not fill a whole window.  That end is cut into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.llm.common import text_blocks, write_and_read
from timeclock.llm.simhash import components
from timeclock.llm.tokens import encoder
from timeclock.sources.storage import new_run_dir

SHARD_TOKENS = 1 << 19
#: About how many tokens are unpacked at a time.
BLOCK_TOKENS = 1 << 18
#: Slots of a sketch, orders in which the sketches are sorted, and sketches compared at a time.
SLOTS, ORDERS, NEAR = 32, 16, 256
K1, B = 1.2, 0.75

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Bm25Index:
    """Inverted index of a shard's documents, each an array of token ids.

    ``idf`` has the weight of every token id, ``mean`` the mean length of a document.
    """

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean: float) -> None:
        self.n = len(docs)
        lengths = np.array([len(x) for x in docs])
        keys = np.repeat(np.arange(self.n), lengths) << 32 | np.concatenate(docs)
        keys, tf = np.unique(keys, return_counts=True)
        doc, terms = keys >> 32, keys & 0xFFFFFFFF
        distinct, term = np.unique(terms, return_inverse=True)
        weight = idf[terms] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[doc] / mean))
        kept = weight > 0
        doc, term, weight = doc[kept], term[kept], weight[kept]
        self.terms, self.first = term, np.searchsorted(doc, np.arange(self.n + 1))
        by_term = np.argsort(term, kind="stable")
        self.postings, self.weights = doc[by_term], weight[by_term]
        self.begin = np.searchsorted(term[by_term], np.arange(len(distinct) + 1))

    def scores(self, doc: int) -> np.ndarray:
        """BM25 scores of all documents for the terms of one of them."""
        query = self.terms[self.first[doc] : self.first[doc + 1]]
        begin, sizes = self.begin[query], self.begin[query + 1] - self.begin[query]
        at = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.postings[at], self.weights[at], self.n)


def pack(docs: list[np.ndarray], window: int, idf: np.ndarray, mean: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield pieces of a shard as (document, start, length, sequence, offset).

    ``window`` is a power of two; no document is empty.
    """
    index, unused = Bm25Index(docs, idf, mean), np.ones(len(docs), bool)
    total = sum(map(len, docs))
    tail = [1 << b for b in reversed(range(window.bit_length())) if total % window >> b & 1]
    doc, start, next_doc = 0, 0, 0
    unused[0] = False
    for sequence, size in enumerate([window] * (total // window) + tail):
        offset, scores = 0, None
        seed = doc if start < len(docs[doc]) else None
        while offset < size:
            if start == len(docs[doc]):
                if scores is None and seed is not None:
                    scores = index.scores(seed)
                found = int(np.argmax(np.where(unused, scores, -1))) if scores is not None else -1
                if found < 0 or scores[found] <= 0:  # nothing alike is left: go on in order
                    next_doc += int(np.argmax(unused[next_doc:]))
                    found = next_doc
                doc, start, unused[found] = found, 0, False
                seed = doc if seed is None else seed
            length = min(size - offset, len(docs[doc]) - start)
            yield doc, start, length, sequence, offset
            start, offset = start + length, offset + length


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``row, doc_id, n, ids``: the tokens of every document under a number of its own.

    The ids are compressed, as they are stored once and sent between tasks twice.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, row = encoder(tokenizer).encode, TaskContext.get().partitionId() << 40
        end = np.array([end_id], "<u4").tobytes()
        for batch in text_blocks(batches, "text", 1 << 20):
            ids = [x + end for x in encode([t or "" for t in batch.column("text").to_pylist()])]
            rows, sizes = np.arange(row, row + len(ids)), pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(rows), batch.column("doc_id"), sizes, pa.array(map(squeeze, ids), pa.binary())], ["row", "doc_id", "n", "ids"])
            row += len(ids)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "row long, doc_id long, n long, ids binary")


def squeeze(ids: bytes) -> bytes:
    """Compress 32-bit ids: all their first bytes, then all second ones, and so on."""
    return pa.compress(np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unsqueeze(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def token_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Cut batches into parts of about ``BLOCK_TOKENS`` tokens, each with its documents' ids."""
    for batch in batches:
        ends, start = np.cumsum(batch.column("n").to_numpy()), 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + BLOCK_TOKENS, side="right")))
            part = batch.slice(start, stop - start)
            yield part, list(map(unsqueeze, part.column("ids").to_pylist(), part.column("n").to_pylist()))
            start = stop


def term_weights(tokens: DataFrame) -> tuple[np.ndarray, float]:
    """BM25's weight of every token id, and the mean length of a document, over the whole corpus.

    What reaches the driver is bounded by the tokenizer's vocabulary.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(0, np.int64)
        for _, docs in token_blocks(batches):
            keys = np.unique(np.repeat(np.arange(len(docs)), [len(x) for x in docs]) << 32 | np.concatenate(docs))
            new = np.bincount(keys & 0xFFFFFFFF, minlength=len(df))
            new[: len(df)] += df
            df = new
        found = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(df[found])], ["term", "df"])

    n, mean = tokens.agg(F.count("*"), F.avg("n")).first()
    counted = tokens.select("n", "ids").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    df = np.zeros(int(counted.term.max()) + 1 if n else 1)
    df[counted.term] = counted.df
    # Terms in half of the documents or more have no weight.
    return np.maximum(0, np.log((n - df + 0.5) / (df + 0.5))), mean or 1.0


def lotteries(idf: np.ndarray) -> np.ndarray:
    """Each term's place in every slot's draw; terms without weight come last."""
    with np.errstate(divide="ignore"):
        drawn = np.random.default_rng(0).exponential(size=(SLOTS, len(idf))) / idf
    places = np.empty((len(idf), SLOTS), np.uint16)
    for slot, order in enumerate(np.argsort(drawn, axis=1)):
        places[order, slot] = np.arange(len(idf)) * 65535 // len(idf)
    places[idf == 0] = 65535
    return places


def sketches(tokens: DataFrame, idf: np.ndarray) -> DataFrame:
    """``row, sketch``: the winning term of every slot, two bytes each."""
    sent = tokens.sparkSession.sparkContext.broadcast(lotteries(idf))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, docs in token_blocks(batches):
            starts = np.cumsum([0] + [len(x) for x in docs[:-1]])
            won = np.minimum.reduceat(sent.value[np.concatenate(docs)], starts, axis=0)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([x.tobytes() for x in won], pa.binary())], ["row", "sketch"])

    return tokens.select("row", "n", "ids").mapInArrow(run, "row long, sketch binary")


def nearest(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` from each of the distinct ``print, sketch`` to the most similar one found."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = batch.column("order").to_numpy()
            place = np.arange(len(order)) - np.searchsorted(order, order)
            starts = np.flatnonzero(place % NEAR == 0)
            for at, stop in zip(starts, [*starts[1:], len(order)], strict=True):
                part = batch.slice(at, stop - at)
                slots = np.frombuffer(b"".join(part.column("turned").to_pylist()), np.uint16).reshape(-1, SLOTS).T
                equal = np.zeros((part.num_rows, part.num_rows), np.uint8)
                for slot in slots:
                    equal += slot[:, None] == slot
                np.fill_diagonal(equal, 0)
                best = equal.argmax(axis=1)
                names = part.column("print").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(names[best]), pa.array(equal.max(axis=1).astype(np.int32))], ["a", "b", "equal"])

    step = 2 * SLOTS // ORDERS
    turned = [F.struct(F.lit(i).alias("order"), F.expr(f"concat(substring(sketch, {i * step + 1}), substring(sketch, 1, {i * step}))").alias("turned")) for i in range(ORDERS)]
    rows = prints.select("print", F.inline(F.array(*turned)))
    ordered = rows.repartitionByRange("order", "turned").sortWithinPartitions("order", "turned")
    found = ordered.mapInArrow(run, "a long, b long, equal int").filter("equal > 0")
    return found.groupBy("a").agg(F.max(F.struct("equal", "b")).alias("best")).select("a", "best.b")


def bring_together(tokens: DataFrame, idf: np.ndarray, folder: str) -> DataFrame:
    """``doc_id, n, ids, near`` with related documents of the whole corpus side by side.

    Documents of one group have the same ``near``, the sketch that stands for it.
    """
    named = write_and_read(sketches(tokens, idf).withColumn("print", F.xxhash64("sketch")), f"{folder}/sketches")
    prints = named.groupBy("print").agg(F.min("sketch").alias("sketch"))
    stars = components(nearest(prints), folder)
    grouped = prints.join(stars.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    near = grouped.filter("root = print").select("root", F.col("sketch").alias("near"))
    # These rows are short, so even one sketch that most documents share is no burden to a task.
    places = grouped.select("print", "root").join(near, "root").select("print", "near")
    placed = named.select("row", "print").join(places, "print")
    order = ["near", "print", "row"]
    return tokens.join(placed, "row").repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "n", "ids", "near")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048) -> DataFrame:
    """One row per piece of a document in a sequence, with the piece's token ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the content of a tokenizer file; each document ends with
    ``end_id``.  A null text counts as empty and is packed as its end token.
    Repeated rows are packed as often as they occur.  ``ids`` holds little-endian
    unsigned 32-bit integers.
    """
    folder = new_run_dir(docs.sparkSession, "packing")
    tokens = write_and_read(tokenize(docs, tokenizer, end_id), f"{folder}/tokens")
    idf, mean = term_weights(tokens)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = TaskContext.get().partitionId() << 32
        ids, docs, near, size = [], [], [], 0

        def flush(stop: int) -> Iterator[pa.RecordBatch]:
            nonlocal sequences
            doc, start, length, sequence, offset = map(np.array, zip(*pack(docs[:stop], window, idf, mean), strict=True))
            for a in range(0, len(doc), 2000):
                part = slice(a, a + 2000)
                pieces = [docs[d][s : s + n].tobytes() for d, s, n in zip(doc[part], start[part], length[part], strict=True)]
                columns = [pa.array([ids[d] for d in doc[part]], pa.int64()), start[part], length[part], np.array([len(docs[d]) for d in doc[part]]), sequence[part] + sequences, offset[part], pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequences += int(sequence[-1]) + 1

        for batch, new in token_blocks(batches):
            ids, docs, near = ids + batch.column("doc_id").to_pylist(), docs + new, near + batch.column("near").to_pylist()
            size += sum(map(len, new))
            if size >= SHARD_TOKENS:
                # The last group may go on in the next batch; it stays whole unless it fills the shard.
                stop = near.index(near[-1]) or len(docs)
                yield from flush(stop)
                ids, docs, near = ids[stop:], docs[stop:], near[stop:]
                size = sum(map(len, docs))
        if docs:
            yield from flush(len(docs))

    return bring_together(tokens, idf, folder).mapInArrow(run, PIECES)
