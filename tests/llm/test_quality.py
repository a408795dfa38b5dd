"""Repetition counts against plain ones, and the model on texts of known kind."""

from __future__ import annotations

import random
import re
from collections import Counter

from timeclock.llm import quality as Q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words, seen, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    windows, hit = Counter(zip(words, words[1:], words[2:], strict=False)), set()
    for i in range(len(words) - 2):
        if windows[tuple(words[i : i + 3])] > 1:
            hit |= {i, i + 1, i + 2}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(hit)


def test_counts_equal_plain_ones(odd_docs, odd_rows):
    got = [
        (r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        for r in Q.rate_documents(odd_docs).collect()
    ]
    assert sorted(got, key=str) == sorted(((i, *plain_counts(t)) for i, t, _ in odd_rows), key=str)
    assert Q.rate_documents(odd_docs.limit(0)).count() == 0


def test_probabilities_add_up_to_one(spark, tmp_path):
    rng = random.Random(3)  # long enough for every letter to follow every context
    text = "".join(rng.choice("aBé字 ") for _ in range(20_000))
    docs = spark.createDataFrame([(text, "en")], "text string, lang string")
    sums = Counter()
    for r in Q.estimate(Q.count_ngrams(docs), str(tmp_path)).collect():
        sums[r.hi, r.lo >> Q.BITS] += r.p
    inside = [p for (hi, _), p in sums.items() if hi >> Q.BITS]
    assert len(inside) == 5**3
    assert max(abs(p - 1) for p in inside) < 1e-6


def test_every_character_stands_for_itself(spark):
    letters = [chr(0x4E00 + 26 * i) for i in range(60)] + ["a", "A", "\U0001F600", "\0"]
    docs = spark.createDataFrame([("".join(letters), "zh")], "text string, lang string")
    got = {(r.hi, r.lo): r.n for r in Q.count_ngrams(docs).collect()}
    codes = [0, 0, 0, *(ord(c) + 1 for c in letters)]
    assert got == {(a << 21 | b, c << 21 | d): 1 for a, b, c, d in zip(codes, codes[1:], codes[2:], codes[3:], strict=False)}


def test_ngrams_that_are_not_sent_count_the_same(odd_docs, tmp_path):
    rows = odd_docs.select("doc_id", "text", Q.language(odd_docs["lang"]).alias("lang"))
    model = Q.train(rows, f"{tmp_path}/model")
    few, none, all_sent = (Q.measure(rows, model, f"{tmp_path}/{n}", n).collect() for n in (100, 0, 1 << 19))
    for some in (few, none):
        for a, b in zip(sorted(some, key=str), sorted(all_sent, key=str), strict=True):
            assert a[:-1] == b[:-1]
            assert (a.bits is None and b.bits is None) or abs(a.bits - b.bits) < 1e-9


def test_noise_is_rejected_and_prose_is_kept(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choice(["ka", "lo", "mi", "ren", "to", "sa"]) for _ in range(rng.randint(1, 3))) for _ in range(300)]
    prose = [" ".join(rng.choice(vocabulary) for _ in range(120)) for _ in range(300)]
    noise = [" ".join("".join(rng.choice("qxzjvwkbfp0/;") for _ in range(6)) for _ in range(120)) for _ in range(5)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(prose + noise)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in Q.rate_documents(docs).filter("kept").collect()}
    assert not kept & set(range(300, 305))
    assert len(kept) > 290
