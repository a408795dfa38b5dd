"""Fingerprints and components against all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from timeclock.llm import simhash as S


def plain_fingerprint(text: str | None, n: int = 4) -> int:
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    h = [xxhash.xxh64_intdigest(" ".join(w[i : i + n]).encode(), 42) for i in range(max(1, len(w) - n + 1))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_components(rows: list[tuple], bits: int) -> list:
    """Smallest id that each row reaches over links between all pairs."""
    left, found = set(range(len(rows))), [None] * len(rows)
    while left:
        group, todo = [], [left.pop()]
        while todo:
            i = todo.pop()
            group.append(i)
            near = {j for j in left if (rows[i][1] ^ rows[j][1]).bit_count() <= bits}
            left -= near
            todo += near
        smallest = min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for i in group:
            found[i] = smallest
    return found


def test_odd_rows_equal_all_pairs(odd_docs, odd_rows):
    got = [(r.doc_id, r.fp & (1 << 64) - 1, r.component_id) for r in S.near_duplicates(odd_docs).collect()]
    rows = [(i, plain_fingerprint(t)) for i, t, _ in odd_rows]
    want = [(i, fp, c) for (i, fp), c in zip(rows, plain_components(rows, 4), strict=True)]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert S.near_duplicates(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [0, 2, 4])
def test_chains_of_links(spark, bits, monkeypatch):
    """Chains in which each fingerprint differs from the next by a few bits."""
    rng, fps = random.Random(bits), []
    for _ in range(25):
        fp = rng.getrandbits(64)
        for _ in range(30):
            fps.append(fp)
            for _ in range(rng.randint(0, 5)):
                fp ^= 1 << rng.randrange(64)
    rng.shuffle(fps)
    rows = list(enumerate(fps))
    signed = [(i, fp - (1 << 64) if fp >> 63 else fp) for i, fp in rows]
    table = spark.createDataFrame(signed, "doc_id long, fp long")
    monkeypatch.setattr(S, "fingerprints", lambda docs, shingle: table)
    got = {r.doc_id: r.component_id for r in S.near_duplicates(table, max_bits=bits).collect()}
    assert [got[i] for i, _ in rows] == plain_components(rows, bits)
