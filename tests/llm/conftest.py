"""Rows with every oddity the operators must take: missing ids and texts,
repeated rows, a very long text, and other columns named like results.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from timeclock.llm.tokens import read_definition

OTHERS = ["n_words", "spans", "fp", "component_id", "words", "key", "start", "exact", "kept", "digest", "language"]


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    rng = random.Random(5)
    words = ["data", "The", "river", "é", "Żółw", "42", "stone,", "<b>", "мир", "under", "mit", "license", "the"]

    def text(n: int) -> str:
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(n))

    rows = [(i, text(rng.choice([1, 3, 4, 20, 80])), rng.choice(["en", "de", None])) for i in range(40)]
    copy = text(60)
    rows += [(50, copy, "en"), (51, copy, "en"), (52, copy + " end", "en"), (50, copy, "en")]
    return rows + [(None, "no id at all", "en"), (None, None, None), (60, None, "en"), (61, "", "en"), (62, " \n ", "xx"), (63, text(30000), "en")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows, "doc_id long, text string, lang string")
    return docs.withColumns({c: F.lit("other") for c in OTHERS}).persist()
