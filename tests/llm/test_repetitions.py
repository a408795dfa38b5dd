"""Periodic runs against a search of all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from timeclock.llm.repetitions import PRIME, block_distances, find_repetitions, restore, transform


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run, by comparing every word at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapse(words: list[str]) -> str:
    dropped = {i for start, length, period in all_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts() -> list[str]:
    rng = random.Random(7)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)]
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            unit = rng.choices("abcde", k=rng.randrange(1, 30))
            parts += unit * rng.randrange(1, 9) + unit[: rng.randrange(len(unit))] + rng.choices("abcde", k=rng.randrange(3))
        texts.append(rng.choice([" ", "\n", " \t"]).join(parts))
    return texts + ["a " * 5000, "a b " * 3001 + "a", "a b a b c " * 500, "one\x1ctwo\xa0three " * 6]


def test_runs_are_those_of_a_full_search(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_repetitions(rows.repartition(3)).collect():
        words = [w.decode() for w in texts[row.doc_id].encode().split()]
        assert row.n_words == len(words)
        if len(words) < 3000:
            assert [tuple(r) for r in row.runs] == all_runs(words), texts[row.doc_id]
            assert row.collapsed == collapse(words)
    long = {r.doc_id: [tuple(x) for x in r.runs] for r in find_repetitions(rows.where("doc_id >= 300")).collect()}
    assert long == {300: [(0, 5000, 1)], 301: [(0, 6003, 2)], 302: [(0, 2500, 5)], 303: all_runs([w.decode() for w in texts[303].encode().split()])}


def test_odd_rows(odd_docs, odd_rows):
    got = find_repetitions(odd_docs).collect()
    assert len(got) == len(odd_rows)
    count = {(i, len((t or "").encode().split())) for i, t, _ in odd_rows}
    assert {(r.doc_id, r.n_words) for r in got} == count
    assert find_repetitions(odd_docs.limit(0)).collect() == []


@pytest.mark.parametrize("size", [1, 2, 16, 256])
def test_transform_there_and_back(size):
    rows = np.random.default_rng(size).integers(0, PRIME, (3, size), np.uint64)
    assert (restore(transform(rows)) == rows).all()


def test_distances_of_equal_blocks():
    rng = np.random.default_rng(2)
    words = np.concatenate([rng.integers(1, 3, 400), np.zeros(100, np.int64)])
    for size in (1, 2, 4, 8):
        starts = np.arange(0, 400, size)
        found = set(zip(*(x.tolist() for x in block_distances(words, starts, size)), strict=True))
        plain = {(s, d) for s in starts.tolist() for d in range(size, 2 * size) if (words[s : s + size] == words[s + d : s + d + size]).all()}
        assert found == plain
