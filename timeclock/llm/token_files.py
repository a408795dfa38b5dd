"""Token-id files compressed with a range asymmetric numeral system (rANS).

Documents are range-sorted by ``doc_id``, encoded with a tokenizer, closed with
an end token and written to files of bounded size.  A file has one static
frequency table that all its blocks share.  Each block interleaves many coder
states ("lanes"), carries its own start states and checksum, and can be decoded
alone.  Layout of a file, integers little-endian::

    magic, length of the header, header (JSON), then the header's arrays:
    symbols and frequencies (u4), document ids (i8) and token counts (i8),
    block checkpoints (u4 words, u4 crc32 of the token ids), and the blocks:
    the lanes' states (u8) followed by the coded words (u4)
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeclock.llm.common import NO_ID, text_blocks, write_and_read
from timeclock.llm.tokens import encoder
from timeclock.sources.files import committed, open_file

MAGIC = b"TOKRANS1"
LANES = 1024
BLOCK_TOKENS = 1 << 18
FILE_TOKENS = 1 << 24
LOW = np.uint64(1 << 31)
HALF = np.uint64(32)
WORD = np.uint64(0xFFFFFFFF)

MANIFEST = "file string, n_docs long, n_tokens long, n_bytes long"
ROWS = "doc_id long, start long, n_tokens long, ids binary"


def frequency_table(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Scale counts of at least 1 to frequencies that add up to a power of two.

    Every symbol keeps a frequency of 1 or more; what rounding leaves over goes
    to the most frequent one.
    """
    bits = min(22, max(12, int(len(counts)).bit_length() + 4))
    room = (1 << bits) - len(counts)
    freq = 1 + (counts * (room / counts.sum())).astype(np.int64)
    freq[np.argmax(counts)] += (1 << bits) - freq.sum()
    return freq.astype(np.uint64), bits


def encode_block(symbols: np.ndarray, freq: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Code symbol numbers, the last ones first; returns the states and the words."""
    start, scale = np.cumsum(freq) - freq, np.uint64(bits)
    lanes = min(LANES, len(symbols))
    states = np.full(lanes, LOW)
    words = []
    for at in reversed(range(0, len(symbols), lanes)):
        now = symbols[at : at + lanes]
        x, f = states[: len(now)], freq[now]
        full = x >= (f << np.uint64(63 - bits))
        words.append((x[full] & WORD).astype("<u4"))
        x = np.where(full, x >> HALF, x)
        quotient = x // f
        states[: len(now)] = (quotient << scale) + (x - quotient * f) + start[now]
    return states, np.concatenate(words[::-1])


def decode_block(states: np.ndarray, words: np.ndarray, n: int, freq: np.ndarray, bits: int, slots: np.ndarray) -> np.ndarray:
    """The ``n`` symbol numbers of a block; ``slots`` maps each slot to its symbol."""
    start, scale, mask = np.cumsum(freq) - freq, np.uint64(bits), np.uint64((1 << bits) - 1)
    states, lanes, at = states.copy(), len(states), 0
    out = np.empty(n, slots.dtype)
    for first in range(0, n, lanes):
        x = states[: min(lanes, n - first)]
        slot = x & mask
        now = slots[slot]
        out[first : first + lanes] = now
        x = freq[now] * (x >> scale) + slot - start[now]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << HALF) | words[at : at + len(low)]
        at += len(low)
        states[: len(x)] = x
    return out


def pack_file(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of one file that holds these documents' token ids in a row."""
    # Token ids are numbers in a vocabulary, so they are counted in place, not sorted.
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    places = np.zeros(len(counts), np.int32)
    places[symbols] = np.arange(len(symbols))
    freq, bits = frequency_table(counts[symbols])
    checkpoints, blocks = [], []
    for at in range(0, len(ids), BLOCK_TOKENS):
        states, words = encode_block(places[ids[at : at + BLOCK_TOKENS]], freq, bits)
        checkpoints.append((len(words), zlib.crc32(ids[at : at + BLOCK_TOKENS].tobytes())))
        blocks += [states.astype("<u8").tobytes(), words.tobytes()]
    header = json.dumps({"bits": bits, "symbols": len(symbols), "docs": len(doc_ids), "tokens": len(ids), "lanes": LANES, "block_tokens": BLOCK_TOKENS}).encode()
    arrays = [symbols.astype("<u4"), freq.astype("<u4"), doc_ids.astype("<i8"), lengths.astype("<i8"), np.array(checkpoints, "<u4")]
    return b"".join([MAGIC, len(header).to_bytes(4, "little"), header, *(x.tobytes() for x in arrays), *blocks])


def unpack_file(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, token counts and all token ids of a file; raises if a checksum differs."""
    if data[:8] != MAGIC:
        raise ValueError("not a token file")
    at = 12 + int.from_bytes(data[8:12], "little")
    head = json.loads(data[12:at])

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(data, kind, n, at)
        at += values.nbytes
        return values

    symbols, freq = take("<u4", head["symbols"]), take("<u4", head["symbols"]).astype(np.uint64)
    doc_ids, lengths = take("<i8", head["docs"]), take("<i8", head["docs"])
    size, slots = head["block_tokens"], np.repeat(np.arange(len(freq), dtype=np.int32), freq.astype(np.int64))
    firsts = range(0, head["tokens"], size)
    checkpoints = take("<u4", 2 * len(firsts)).reshape(-1, 2)
    ids = np.empty(head["tokens"], "<u4")
    for first, (n_words, checksum) in zip(firsts, checkpoints, strict=True):
        n = min(size, len(ids) - first)
        states = take("<u8", min(head["lanes"], n))
        ids[first : first + n] = symbols[decode_block(states, take("<u4", int(n_words)), n, freq, head["bits"], slots)]
        if zlib.crc32(ids[first : first + n].tobytes()) != checksum:
            raise ValueError(f"checksum of the block at token {first} differs")
    return doc_ids, lengths, ids


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write all documents' token ids under ``folder``; returns the manifest.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    ``tokenizer`` is the content of a tokenizer file.  A null text counts as
    empty and still gets its end token; rows of equal ids are all kept; an empty
    table makes no files.  Rows without a ``doc_id`` come first and are read back
    without one.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, n_files = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()

        def flush() -> pa.RecordBatch:
            data = pack_file(np.concatenate(doc_ids), np.array([len(x) // 4 for x in texts]), np.frombuffer(b"".join(texts), "<u4"))
            name = f"tokens-{part:06d}-{n_files:05d}.rans"
            with committed(folder, name) as out:
                out.write(data)
            return pa.RecordBatch.from_pydict({"file": [name], "n_docs": [len(texts)], "n_tokens": [size // 4], "n_bytes": [len(data)]})

        doc_ids, texts, size = [], [], 0
        for batch in text_blocks(batches, "text"):
            doc_ids.append(batch.column("doc_id").to_numpy())
            texts += [x + end for x in encode([t or "" for t in batch.column("text").to_pylist()])]
            size = sum(map(len, texts))
            if size >= 4 * FILE_TOKENS:
                yield flush()
                doc_ids, texts, n_files = [], [], n_files + 1
        if texts:
            yield flush()

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    rows = docs.select(ids.alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return write_and_read(ordered.mapInArrow(write, MANIFEST), f"{folder}/manifest")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per document: its ids (little-endian unsigned 32-bit) and their global position."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(*(batch.column(c).to_pylist() for c in ("file", "before")), strict=True):
                with open_file(folder, name) as file:
                    doc_ids, lengths, ids = unpack_file(file.read())
                ends = np.cumsum(lengths)
                for a in range(0, len(doc_ids), 1000):
                    part = slice(a, a + 1000)
                    texts = [ids[e - n : e].tobytes() for e, n in zip(ends[part], lengths[part], strict=True)]
                    yield pa.RecordBatch.from_pydict({"doc_id": doc_ids[part], "start": before + ends[part] - lengths[part], "n_tokens": lengths[part], "ids": pa.array(texts, pa.binary())})

    # One short row per file: the running total is as small as the manifest.
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = manifest.select("file", before.alias("before"))
    rows = files.repartition(max(1, manifest.count())).mapInArrow(read, ROWS)
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
