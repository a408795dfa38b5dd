"""Ranked search against scores worked out one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from timeclock.llm.search import ItemBlock, rank_documents, share_sets

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs: list[tuple], items: list[tuple], top: int) -> set[tuple]:
    counted = [(i, Counter(terms(t)), len(terms(t))) for i, t, *_ in docs]
    n_docs, total = sum(n > 0 for *_, n in counted), sum(n for *_, n in counted)
    out = set()
    for item, text in set(items):
        scores = []
        for doc, tf, n in counted:
            score = 0
            for term in terms(text):
                if tf[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for _, c, _ in counted) + 1)))
                    score += weight * (1000000000 * tf[term] // (1000 * tf[term] + 12 * (75 + 25 * n * n_docs // total)))
            if score:
                scores.append((-score, doc is None, doc))
        out |= {(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:top], 1)}
    return out


ITEMS = [(1, "the data river THE stone"), (2, "the data river under"), (3, "data river 42 żółw мир"), (4, None), (5, ""), (None, "license under the"), (1, "the data river THE stone"), (6, "absent words"), (7, "the the data data river")]


@pytest.mark.parametrize("item_bytes", [1 << 20, 100])
def test_ranks_are_those_of_single_scores(spark, odd_docs, odd_rows, item_bytes):
    items = spark.createDataFrame(ITEMS, "item_id int, text string").withColumn("score", F.lit("other"))
    got = [tuple(r) for r in rank_documents(odd_docs.repartition(7), items, top=6, item_bytes=item_bytes).collect()]
    assert len(got) == len(set(got)) or Counter(got).most_common(1)[0][1] <= 2
    assert set(got) == expected(odd_rows, ITEMS, 6)


def test_no_documents_or_items(spark, odd_docs):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert rank_documents(odd_docs.limit(0), items).collect() == []
    assert rank_documents(odd_docs, items.limit(0)).collect() == []
    assert rank_documents(odd_docs, items.where("text = '' or text is null")).collect() == []


def test_shared_sets_keep_every_term():
    rng = random.Random(3)
    items = [sorted(rng.sample(range(60), rng.randrange(0, 40))) for _ in range(80)]
    rounds, rows = share_sets(items, 60)
    content = [[i] for i in range(60)]
    for merged in rounds:
        content += [content[a] + content[b] for a, b in merged]
    assert [sorted(t for s in row for t in content[s]) for row in rows] == items
    assert len(content) - 60 + sum(map(len, rows)) < sum(map(len, items)) * 0.8


def test_a_block_scores_as_the_plain_sum():
    texts = ["a b c a", "b c d", "", "a a a b c", "d"]
    block = ItemBlock(list(range(5)), texts)
    single = np.arange(len(block.vocabulary) * 3).reshape(-1, 3) ** 2
    plain = [sum(single[block.vocabulary[w.encode()]] for w in t.split()) for t in texts if t]
    assert (block.scores(single) == np.array(plain)).all()
