"""The whole way from raw documents to packed sequences, on made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, source string, lang string, n_chars int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, path = random.Random(8), str(tmp_path_factory.mktemp("tables"))
    vocabulary = ["".join(rng.choice(["ka", "lo", "mi", "ren", "to", "sa"]) for _ in range(rng.randint(1, 4))) for _ in range(900)]

    def text(n=150):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    passage = text(40)
    texts = [text() for _ in range(200)]
    texts[11] = texts[10] + " more"  # near copy
    texts[12] = texts[12] + " " + passage + " " + text(30)  # holds a benchmark passage
    texts[13] = "too short"
    texts[14] = texts[14] + " mail ann@mail.example.org today"
    rows = [(i, t, "web", "en", len(t)) for i, t in enumerate(texts)] + [(None, None, None, None, None), (20, texts[20], "web", "en", len(texts[20]))]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/stage-{i}")
        docs = spark.read.parquet(f"{folder}/stage-{i}")
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.collect()})
    assert 13 not in kept[0] and None not in kept[0] and len(kept[0]) > 190
    assert kept[0] - kept[1] == {11}
    assert kept[1] - kept[2] == {12}
    assert kept[3] == kept[2]
    assert docs.count() == len(kept[3])
    row = docs.filter("doc_id = 14").first()
    assert "mail [email] today" in row.text and row.n_chars == len(row.text)


def test_pieces_hold_all_kept_documents(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all"))
    assert whole.filter("n <> all").count() == 0
    assert whole.count() > 185
