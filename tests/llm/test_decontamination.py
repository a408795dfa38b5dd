"""Suffix-array search against a plain search for every window."""

from __future__ import annotations

import random
import re

import pytest

from timeclock.llm import decontamination as D


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, window):
    windows: dict[tuple, set] = {}
    for item, text in items:
        x = words(text)
        for a in range(max(1, len(x) - window + 1) if x else 0):
            windows.setdefault(tuple(x[a : a + window]), set()).add(item)
    for doc, text in docs:
        x, hit, found = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for a in range(len(x) - n + 1):
                if (w := tuple(x[a : a + n])) in windows:
                    hit.update(range(a, a + n))
                    found |= windows[w]
        yield doc, len(x), len(hit), sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("part_bytes", [1 << 20, 150])
def test_hits_equal_a_plain_search(spark, part_bytes):
    rng = random.Random(1)

    def text(n):
        return " ".join(rng.choice("abc") for _ in range(n))

    docs = [(i, text(rng.choice([0, 1, 3, 12, 40, 200]))) for i in range(120)] + [(None, "a b"), (5, None), (5, None)]
    items = [(rng.choice([1, 2, 3, 40, None]), text(rng.choice([0, 2, 5, 10, 13, 30]))) for _ in range(12)] + [(9, None)]
    found = D.find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 6, part_bytes
    )
    got = [(r.doc_id, r.n_words, r.hits, r.item_ids) for r in found.withColumn("hits", D.hit_words()).collect()]
    assert sorted(got, key=str) == sorted(plain_search(docs, items, 6), key=str)
    # However many parts the benchmark has, tasks hold one at a time.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_longest_match_and_its_place(spark):
    docs = spark.createDataFrame([(1, "x y One two THREE four z")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "q one two three four r")], "item_id long, text string")
    row = D.find_benchmark_passages(docs, items, 3).first()
    assert [tuple(s) for s in row.spans] == [(2, 6)]
    assert ("7", 1, 2, 4) in [tuple(m) for m in row.longest]


def test_odd_and_empty_tables(spark, odd_docs, odd_rows):
    items = spark.createDataFrame([(1, "under the mit license"), (None, None)], "item_id long, text string")
    assert D.find_benchmark_passages(odd_docs, items).count() == len(odd_rows)
    assert D.find_benchmark_passages(odd_docs.limit(0), items).count() == 0
    clean = D.find_benchmark_passages(odd_docs, items.limit(0))
    assert clean.filter("size(spans) = 0").count() == len(odd_rows)
