"""Ranked lexical search for many items at once, sharing the work between them.

Items of a query set have many terms in common.  Terms are ordered by how many items
hold them, and neighbouring terms that several items share are merged, round by round,
into shared sets: a graph in which every set is the sum of two earlier ones.  A task
works out the partial scores of every set once per block of documents, adds them up
along the graph, and keeps the best documents of each item.

Items are searched in blocks of bounded size, each with two passes over the documents:
one for the corpus statistics of its terms, one for the scores.  What a task holds
depends on the block of items, never on the number of documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from timeclock.llm.common import alnum_words, text_blocks, utf8, write_and_read
from timeclock.sources.storage import new_run_dir

#: Items end a block when their texts together pass this size.
ITEM_BYTES = 1 << 20
#: Partial scores that a task holds at once: shared sets times documents.
CELLS = 1 << 22
#: Tasks' best documents of one item are first merged in this many groups.
SALTS = 32

Sets = list[tuple[int, int]]


def share_sets(items: list[list[int]], n_terms: int) -> tuple[list[Sets], list[list[int]]]:
    """Merge neighbouring terms that at least two items share into sets.

    Returns the rounds of merges, each a list of pairs of earlier sets (a term is the
    set of its own number, merged sets are numbered on from ``n_terms``), and the items
    as sequences of sets whose terms are exactly the item's.
    """
    rounds: list[Sets] = []
    while True:
        counts = Counter(pair for item in items for pair in pairwise(item))
        made: dict[tuple[int, int], int] = {}

        def merge(item: list[int]) -> list[int]:
            out, i = [], 0
            while i < len(item):
                pair = (item[i], item[i + 1]) if i + 1 < len(item) else None
                following = counts[item[i + 1], item[i + 2]] if i + 2 < len(item) else 0
                if pair and counts[pair] > 1 and counts[pair] >= following:
                    out.append(made.setdefault(pair, n_terms + len(made)))
                    i += 2
                else:
                    out.append(item[i])
                    i += 1
            return out

        items = [merge(item) for item in items]
        if not made:
            return rounds, items
        rounds.append(list(made))
        n_terms += len(made)


class ItemBlock:
    """Some items, their terms and the sets they share."""

    def __init__(self, ids: list, texts: list[str | None]) -> None:
        counted = [Counter(alnum_words((text or "").encode())) for text in texts]
        self.ids = ids
        spread = Counter(term for terms in counted for term in terms)
        self.vocabulary = {term: i for i, term in enumerate(spread)}
        # A term that an item repeats counts as a term of its own for each number of times.
        parts = Counter(part for terms in counted for part in terms.items())
        order = {part: i for i, part in enumerate(sorted(parts, key=lambda p: (-parts[p], p)))}
        self.term = np.array([self.vocabulary[t] for t, _ in order], np.int64)
        self.times = np.array([n for _, n in order], np.int64)
        self.rounds, rows = share_sets([sorted(order[p] for p in terms.items()) for terms in counted], len(order))
        self.n_sets = len(order) + sum(map(len, self.rounds))
        self.searched = np.array([i for i, row in enumerate(rows) if row], np.int64)
        self.sets = np.array([s for row in rows for s in row], np.int64)
        self.starts = np.cumsum([0, *(len(row) for row in rows if row)])[:-1]

    def scores(self, parts: np.ndarray) -> np.ndarray:
        """Scores of the searched items (rows) from those of single terms, per document."""
        found = np.empty((self.n_sets, parts.shape[1]), np.int64)
        np.multiply(parts[self.term], self.times[:, None], out=found[: len(self.term)])
        at = len(self.term)
        for merged in self.rounds:
            left, right = np.array(merged).T
            np.add(found[left], found[right], out=found[at : at + len(merged)])
            at += len(merged)
        return np.add.reduceat(found[self.sets], self.starts, axis=0)


def item_blocks(items: DataFrame, max_bytes: int = ITEM_BYTES) -> Iterator[ItemBlock]:
    """Read the different items one after another, a block at a time."""
    ids: list = []
    texts: list[str | None] = []
    size = 0
    for row in items.select("item_id", F.col("text").cast("string").alias("text")).distinct().toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text or "") + 64
        if size >= max_bytes:
            yield ItemBlock(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield ItemBlock(ids, texts)


def _term_counts(batch: pa.RecordBatch, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, ...]:
    """Terms of each document, and document, term and count of those in the vocabulary."""
    lengths = np.zeros(batch.num_rows, np.int64)
    found = []
    for i, text in enumerate(utf8(batch, "text")):
        words = alnum_words(text)
        lengths[i] = len(words)
        terms = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
        found.append(terms[terms >= 0] + i * len(vocabulary))
    keys, counts = np.unique(np.concatenate(found), return_counts=True)
    rows, terms = np.divmod(keys, max(len(vocabulary), 1))
    return lengths, rows, terms, counts


def corpus_statistics(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and in how many documents each term of the vocabulary occurs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, with_terms, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in text_blocks(batches, "text"):
            lengths, _, terms, _ = _term_counts(batch, vocabulary)
            holding += np.bincount(terms, minlength=len(vocabulary))
            with_terms, total = with_terms + int((lengths > 0).sum()), total + int(lengths.sum())
        used = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *used], pa.int64()), pa.array([with_terms, total, *holding[used]], pa.int64())], ["term", "n"])

    rows = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "term long, n long")
    counts = {r.term: r.n for r in rows.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return counts.get(-2, 0), counts.get(-1, 0), np.array([counts.get(i, 0) for i in range(len(vocabulary))], np.int64)


def _best(rows: DataFrame, top: int, *within: str) -> DataFrame:
    order = Window.partitionBy("item", *within).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(docs: DataFrame, block: ItemBlock, id_type: pa.DataType, id_name: str, top: int) -> DataFrame:
    n_docs, n_terms, holding = corpus_statistics(docs, block.vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    last = np.iinfo(np.int64).max  # stands for a missing id, after all others

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_items, step = len(block.searched), max(1, CELLS // max(block.n_sets + len(block.sets), 1))
        best = np.empty((3, 0), np.int64)  # item, score, document
        lowest = np.ones(n_items, np.int64)
        for batch in text_blocks(batches, "text") if n_items else ():
            ids = batch.column("doc_id").fill_null(last).to_numpy()
            lengths, rows, terms, counts = _term_counts(batch, block.vocabulary)
            norm = 75 + 25 * lengths * n_docs // max(n_terms, 1)
            impact = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * norm[rows]))
            for start in range(0, batch.num_rows, step):
                stop = min(start + step, batch.num_rows)
                part = slice(*np.searchsorted(rows, (start, stop)))
                single = np.zeros((len(weights), stop - start), np.int64)
                single[terms[part], rows[part] - start] = impact[part]
                scores = block.scores(single)
                item, doc = np.nonzero(scores >= lowest[:, None])
                best = np.concatenate([best, [item, scores[item, doc], ids[start + doc]]], axis=1)
                best = best[:, np.lexsort((best[2], -best[1], best[0]))]
                place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
                full = place == top - 1
                lowest[best[0, full]] = best[1, full]
                best = best[:, place < top]
        item = block.searched[best[0]]
        columns = [pa.array(item), pa.array([block.ids[i] for i in item], id_type), pa.array(best[2], mask=best[2] == last), pa.array(best[1])]
        yield pa.RecordBatch.from_arrays(columns, ["item", "item_id", "doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = texts.mapInArrow(run, f"item long, item_id {id_name}, doc_id long, score long")
    dealt = found.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    return _best(_best(dealt, top, "salt"), top).select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` best documents for each item.

    A document scores the sum, over the item's terms with repeats, of the term's weight
    times its saturated frequency in the document, in whole numbers.  Documents without
    any of an item's terms are not ranked; equal scores follow by ``doc_id``, missing
    ids last.  ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  Null and empty texts have no terms.  Repeated
    documents are ranked each; a repeated item is searched once, and items that share an
    id but not their text are ranked each under that id.
    """
    id_type = items.schema["item_id"].dataType
    folder = new_run_dir(docs.sparkSession, "search")
    parts = []
    for number, block in enumerate(item_blocks(items, item_bytes)):
        found = _search_block(docs, block, to_arrow_type(id_type), id_type.simpleString(), top)
        parts.append(write_and_read(found, f"{folder}/{number}"))
    if not parts:
        empty = f"item_id {id_type.simpleString()}, rank int, doc_id long, score long"
        return docs.sparkSession.createDataFrame([], empty)
    return docs.sparkSession.read.schema(parts[0].schema).parquet(*(f"{folder}/{i}" for i in range(len(parts))))
