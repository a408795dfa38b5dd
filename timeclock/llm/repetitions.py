"""Stretches of text that repeat themselves: runs of words with a period.

A run of period q with at least four periods holds, for the power of two B with
B <= q < 2B, a whole aligned block of B words that occurs again exactly q words later.
So for every B the blocks are compared with the 2B - 1 words after them: the sum of
squared differences of word numbers at every distance from B to 2B - 1 is a convolution,
computed in whole numbers modulo a prime by a number-theoretic transform.  A sum of zero
is an occurrence; its distance is the seed of a run, which is then extended word by word.

Many texts are searched at once, put one after another with a word of its own between
them.  The work per word grows with the logarithm of the text's length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.llm.common import WordIds, text_blocks, utf8

#: Shortest run, and fewest periods that make one.
MIN_WORDS, MIN_PERIODS = 6, 4
#: A prime with roots of unity for transforms of up to 2^27 numbers, and a generator.
PRIME, GENERATOR = 15 * (1 << 27) + 1, 31
#: Numbers transformed at once.
CELLS = 1 << 20

Run = tuple[int, int, int]


def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first ``size / 2`` powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root, powers = pow(root, -1, PRIME) if inverse else root, np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % PRIME])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    n, half = rows.shape[1], rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % PRIME, (a + (PRIME - b)) * _roots(2 * half, False) % PRIME], axis=2)
        half //= 2
    return rows.reshape(-1, n)


def restore(rows: np.ndarray) -> np.ndarray:
    """The rows whose ``transform`` is given."""
    n, half = rows.shape[1], 1
    while half < n:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _roots(2 * half, True) % PRIME
        rows = np.stack([(a + b) % PRIME, (a + (PRIME - b)) % PRIME], axis=2)
        half *= 2
    return rows.reshape(-1, n) * np.uint64(pow(n, -1, PRIME)) % PRIME


def block_distances(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words from ``starts`` and the distances of ``size`` to
    ``2 * size - 1`` at which each occurs again, ordered by block.

    ``words`` must reach ``3 * size - 1`` words beyond each start.
    """
    found_starts, found_distances = [starts[:0]], [starts[:0]]
    step = max(1, CELLS // (2 * size))
    for at in range(0, len(starts), step):
        some = starts[at : at + step]
        block = words[some[:, None] + np.arange(size)].astype(np.uint64)
        after = words[some[:, None] + np.arange(size, 3 * size)].astype(np.uint64)
        after[:, -1] = 0  # beyond the last comparison
        turned = np.zeros_like(after)
        turned[:, -np.arange(size) % (2 * size)] = block
        products = restore(transform(turned) * transform(after) % PRIME)[:, :size]
        squares = np.cumsum(after * after % PRIME, axis=1)
        squares = np.concatenate([np.zeros((len(some), 1), np.uint64), squares], axis=1)
        both = (squares[:, size : 2 * size] - squares[:, :size] + (block * block % PRIME).sum(axis=1, keepdims=True)) % PRIME
        row, shift = np.nonzero(both == 2 * products % PRIME)
        found_starts.append(some[row])
        found_distances.append(shift + size)
    return np.concatenate(found_starts), np.concatenate(found_distances)


def _reach(words: np.ndarray, at: int, distance: int, way: int) -> int:
    """How many words from ``at`` on (``way`` 1) or before it (-1) equal those ``distance`` later."""
    reach, step = 0, 16
    while True:
        if way > 0:
            low, high = at + reach, min(at + reach + step, len(words) - distance)
        else:
            low, high = max(at - reach - step, 0), at - reach
        differ = np.flatnonzero(words[low:high] != words[low + distance : high + distance])
        if len(differ):
            return reach + (int(differ[0]) if way > 0 else high - low - 1 - int(differ[-1]))
        reach += high - low
        if high - low < step:
            return reach
        step *= 2


def find_runs(words: np.ndarray, room: np.ndarray) -> list[Run]:
    """All runs ``(start, end, smallest period)`` in ``words``, numbers from 1, by start.

    ``room`` tells for each word how long its text is; words between texts occur once.
    """
    total = len(words)
    counts = np.bincount(words)
    place = np.lexsort((np.arange(total), words))
    keys = words[place] * (total + 1) + place
    runs: dict[tuple[int, int], int] = {}
    covered = np.zeros(total, np.int64)  # furthest end of a known stretch that starts here or before
    longest, size = int(room.max(initial=0)), 1
    padded = np.concatenate([words, np.zeros(3 * max(longest, 1), words.dtype)])
    while MIN_PERIODS * size <= longest:
        starts = np.arange(0, total - size + 1, size)
        starts = starts[room[starts] >= MIN_PERIODS * size]
        # A block can only occur again where its rarest word does.
        rare = starts + counts[padded[starts[:, None] + np.arange(size)]].argmin(axis=1) if size > 1 else starts
        last = np.searchsorted(keys, words[rare] * (total + 1) + np.minimum(rare + 2 * size, total)) - 1
        starts = starts[place[last] >= rare + size]
        starts, distances = block_distances(padded, starts, size)
        fresh = starts + size + distances > covered[starts]
        starts, distances = starts[fresh], distances[fresh]
        order = np.lexsort((starts, distances))
        starts, distances = starts[order], distances[order]
        # Neighbouring blocks with the same distance lie in one run.
        first = np.ones(len(starts), bool)
        first[1:] = (distances[1:] != distances[:-1]) | (starts[1:] != starts[:-1] + size)
        found = []
        for at, distance in zip(starts[first].tolist(), distances[first].tolist(), strict=True):
            after = _reach(words, at, distance, 1)
            if after < size:
                continue  # equal sums of different words
            start, end = at - _reach(words, at, distance, -1), at + after + distance
            found.append((start, end))
            if end - start >= max(MIN_WORDS, MIN_PERIODS * distance):
                # Stretches come in order of distance, so the smallest period is kept.
                runs.setdefault((start, end), distance)
        if found:
            begin, end = np.array(found).T
            np.maximum.at(covered, begin, end)
            covered = np.maximum.accumulate(covered)
        size *= 2
    return sorted((start, end, period) for (start, end), period in runs.items())


def find_repetitions(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of every text.

    Words are what white space separates, numbered from 0.  ``runs`` lists start, length
    and smallest period of every stretch of at least six words and four periods that
    no neighbouring word continues.  ``collapsed`` is the text without the repetitions:
    its words joined by single spaces, each run cut down to its first period.

    A null or empty text has no words, no runs and an empty collapsed text.  ``docs``
    needs ``doc_id`` and ``text``; other columns are ignored, and repeated rows come back
    as often as they occur.
    """
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            texts = [text.split() for text in utf8(batch, "text")]
            lengths = np.array([len(words) for words in texts], np.int64)
            numbers = WordIds()
            parts = []
            for i, words in enumerate(texts):
                parts += [numbers(words), numbers([b" %d" % i])]
            begins = np.cumsum(lengths + 1) - lengths - 1
            room = np.repeat(lengths, lengths + 1)
            found = find_runs(np.concatenate(parts), room)
            owner = np.searchsorted(begins, [start for start, _, _ in found], side="right") - 1
            runs: list[list[dict]] = [[] for _ in texts]
            dropped: list[list[tuple[int, int]]] = [[] for _ in texts]
            for i, (start, end, period) in zip(owner.tolist(), found, strict=True):
                own = start - int(begins[i])
                runs[i].append({"start": own, "length": end - start, "period": period})
                dropped[i].append((own + period, own + end - start))
            collapsed = [b" ".join(_without(words, cuts)) for words, cuts in zip(texts, dropped, strict=True)]
            columns = [batch.column("doc_id"), pa.array(lengths), pa.array(runs, pa.list_(run_type)), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(search, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def _without(words: list[bytes], cuts: list[tuple[int, int]]) -> list[bytes]:
    """The words outside all cuts, which are ordered by where their runs start."""
    if not cuts:
        return words
    kept = np.ones(len(words), bool)
    for start, end in cuts:
        kept[start:end] = False
    return [words[i] for i in np.flatnonzero(kept)]
