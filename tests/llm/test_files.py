"""Token files, packed sequences and web archives hold exactly what went in."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from timeclock.llm import packing, token_files, warc
from timeclock.llm.tokens import Encoder


@pytest.fixture(scope="module")
def encoded(odd_rows, tokenizer):
    """Each row's id and token ids, encoded in one go."""
    found = Tokenizer.from_str(tokenizer).encode_batch([t or "" for _, t, _ in odd_rows], add_special_tokens=False)
    return [(i, x.ids) for (i, _, _), x in zip(odd_rows, found, strict=True)]


def numbers(data: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(data, "<u4").tolist())


def test_token_files_round_trip(odd_docs, encoded, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 1000)
    manifest = token_files.write_token_files(odd_docs, str(tmp_path), tokenizer, end_id=2)
    rows = token_files.read_token_files(manifest, str(tmp_path)).orderBy("start").collect()
    assert sorted(((r.doc_id, numbers(r.ids)) for r in rows), key=str) == sorted(((i, (*ids, 2)) for i, ids in encoded), key=str)
    start = 0
    for r in rows:
        assert (r.start, r.n_tokens) == (start, len(r.ids) // 4)
        start += r.n_tokens
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)


def test_damaged_token_file_is_noticed():
    whole = token_files.pack_file(np.array([1]), np.array([5000]), np.arange(5000, dtype="<u4") % 700)
    damaged = 0
    for at in range(1, 3000, 97):
        data = bytearray(whole)
        data[-at] ^= 1
        try:  # the last words only bring the coder back to its first state
            assert (token_files.unpack_file(bytes(data))[2] == np.arange(5000) % 700).all()
        except (ValueError, IndexError):
            damaged += 1
    assert damaged > 20


def test_every_token_is_packed_once(odd_docs, encoded, tokenizer):
    pieces = packing.pack_documents(odd_docs, tokenizer, end_id=1, window=256).collect()
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        assert p.length == len(p.ids) // 4
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256 and end & end - 1 == 0
    # Rows that share an id are told apart by their tokens, all others are put together again.
    single = {i: (*ids, 1) for i, ids in encoded if i not in (None, 50)}
    joined = defaultdict(tuple)
    for p in sorted(pieces, key=lambda p: p.start):
        joined[p.doc_id] += numbers(p.ids)
    assert {i: joined[i] for i in single} == single
    assert sum(p.length for p in pieces) == sum(len(ids) + 1 for _, ids in encoded)


def test_related_documents_meet_from_anywhere(spark, tokenizer):
    rng = random.Random(4)
    words = ["".join(rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(3)) for _ in range(3000)]
    subjects = [rng.sample(words, 40) for _ in range(100)]  # two made-up documents on each, far apart
    texts = [" ".join(rng.sample(subjects[i % 100], 30) + rng.sample(words, 10)) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(4, "doc_id")
    places = defaultdict(set)
    for p in packing.pack_documents(docs, tokenizer, end_id=1, window=256).collect():
        places[p.doc_id].add(p.sequence_id)
    assert sum(bool(places[i] & places[i + 100]) for i in range(100)) > 60


def test_empty_tables(odd_docs, tokenizer, tmp_path):
    none = odd_docs.limit(0)
    assert packing.pack_documents(none, tokenizer, end_id=1).count() == 0
    manifest = token_files.write_token_files(none, f"{tmp_path}/tokens", tokenizer, end_id=2)
    assert token_files.read_token_files(manifest, f"{tmp_path}/tokens").count() == 0
    pages = none.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))
    assert warc.read_warc(warc.write_warc(pages, f"{tmp_path}/warc"), f"{tmp_path}/warc").count() == 0


def test_archive_round_trip(spark, odd_rows, tmp_path):
    pages = [(i, None if i == 3 else f"http://a.example/{i} \r\n", t) for i, t, _ in odd_rows]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("other"))
    records = warc.read_warc(warc.write_warc(table, str(tmp_path), file_bytes=2000), str(tmp_path)).collect()
    largest = {}
    for i, _, html in pages:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if i is None else i)
    want = []
    for i, _, html in pages:
        data, last = (html or "").encode(), largest[html or ""]
        again = last != (-1 if i is None else i)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((i, len(data), digest, "revisit" if again else "response", last if again else None, None if again else data))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in records]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_ids_are_those_of_whole_texts(tokenizer):
    texts = ["a <|endoftext|> b", "x \0abc", "\0", "plain text", "<|endoftext|>", "two  spaces", "", "end<|endoftext|>"]
    whole = Tokenizer.from_str(tokenizer).encode_batch(texts, add_special_tokens=False)
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in Encoder(tokenizer).encode(texts)] == [x.ids for x in whole]


def test_ids_do_not_depend_on_where_texts_are_cut(tokenizer):
    rng = random.Random(1)
    parts = ["a", "The", "é", "×", "'s", "'", "’", "\xa0", "　", "\x85", "мир", "҂", "²", "漢字", "。", ",", ".", "_", "\x00", "\x1c", " ", "  ", "\n", "\n\n", "\t", "\r\n", "3.5", "😀", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.choice([1, 3, 10, 30]))) for _ in range(5000)]  # made up
    whole = Tokenizer.from_str(tokenizer).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in Encoder(tokenizer).encode(texts)] == [x.ids for x in whole]


def test_known_words_are_not_encoded_again(tokenizer):
    class Counting:
        """A tokenizer that counts the characters it is given."""

        def __init__(self, inner):
            self.inner, self.seen = inner, 0

        def encode_batch_fast(self, texts, **options):
            self.seen += sum(map(len, texts))
            return self.inner.encode_batch_fast(texts, **options)

    words, encoder = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(26) for j in range(26)], Encoder(tokenizer)
    encoder.encode(["x " + " ".join(words)])
    encoder.tokenizer = Counting(encoder.tokenizer)
    encoder.encode(["x " + "".join(f"{word}{sign} " for word in words) + "x" for sign in ",.;:!?"])
    assert encoder.tokenizer.seen < 100


def test_tokens_take_less_room_than_their_texts(spark, tokenizer):
    rng = random.Random(3)
    words = ["".join(rng.choices("abdeiklmnorst", k=rng.randint(2, 8))) for _ in range(2000)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words, k=300))) for i in range(50)], "doc_id long, text string")  # made up
    stored = packing.tokenize(docs, tokenizer, end_id=1).agg(F.sum(F.length("ids"))).first()[0]
    assert stored < docs.agg(F.sum(F.length("text"))).first()[0]
