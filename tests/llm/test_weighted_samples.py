"""Likeness of fingerprints against the similarity counted out."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from timeclock.llm.weighted_samples import fingerprint_text, likeness, weighted_fingerprints


def similarity(a: str, b: str) -> float:
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / sum((a | b).values())


def test_likeness_is_the_generalised_jaccard_similarity(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)]
    pairs = []
    for i in range(60):
        shared = rng.choices(vocabulary, k=rng.randrange(1, 200))
        sides = [shared + rng.choices(vocabulary[: rng.randrange(1, 400)], k=rng.randrange(0, 200)) for _ in "ab"]
        pairs.append((i, *(" ".join(rng.sample(s, len(s))) for s in sides)))
    rows = spark.createDataFrame(pairs, "id long, a string, b string")
    a, b = (weighted_fingerprints(rows, ["id"], side, samples=512).select("id", F.col("samples").alias(side)) for side in "ab")
    got = {r.id: r.same for r in a.join(b, "id").select("id", likeness("a", "b").alias("same")).collect()}
    errors = [got[i] - similarity(x, y) for i, x, y in pairs]
    # The standard error of one estimate is at most 0.022, that of their mean 0.003.
    assert max(map(abs, errors)) < 0.09 and abs(sum(errors) / len(errors)) < 0.01


def test_odd_rows(odd_docs, odd_rows):
    got = weighted_fingerprints(odd_docs, ["doc_id"]).withColumn("text", fingerprint_text("samples")).collect()
    assert len(got) == len({(i, t or "") for i, t, _ in odd_rows})
    prints = {r.doc_id: r for r in got if r.doc_id is not None}
    assert prints[50].text == prints[51].text != prints[52].text and len(prints[50].text) == 256
    assert {tuple(prints[i].samples) for i in (60, 61, 62)} == {(-1,) * 64} and -1 not in prints[63].samples
    assert weighted_fingerprints(odd_docs.limit(0), ["doc_id"]).collect() == []


def test_words_in_another_order_are_equal_and_repeats_count(spark):
    rows = spark.createDataFrame([(1, "a b b c"), (2, "c\nb  a b"), (3, "a b c"), (4, "A b b c")], "id long, text string")
    got = {r.id: r.samples for r in weighted_fingerprints(rows, ["id"]).collect()}
    assert got[1] == got[2] != got[3] and got[1] != got[4]


def test_runs_without_python_workers(odd_docs):
    plan = weighted_fingerprints(odd_docs, ["doc_id"])._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))


def test_needs_whole_groups_of_samples(odd_docs):
    with pytest.raises(ValueError):
        weighted_fingerprints(odd_docs, ["doc_id"], samples=12)
