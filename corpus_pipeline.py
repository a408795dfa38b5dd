"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder
of the tables.  All but the last return documents with unchanged columns.
``run`` writes every stage's result to the shared folder and continues from the
files, so a lost executor costs at most part of one stage.

Rows without a ``doc_id`` are told apart by their content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclock.llm import decontamination, packing, personal_data, quality, simhash
from timeclock.llm.common import write_and_read
from timeclock.llm.jobs import read, tokenizer
from timeclock.sources.storage import new_run_dir

KEY = "_document"


def keyed(docs: DataFrame) -> DataFrame:
    """Add the id, or a large number made from the row's content where it is null."""
    content = F.xxhash64(*docs.columns).bitwiseAND((1 << 61) - 1) + F.lit(1 << 61)
    return docs.withColumn(KEY, F.coalesce(F.col("doc_id").cast("long"), content))


def rows_for(docs: DataFrame) -> DataFrame:
    """The documents as the operators take them, under their keys."""
    others = [c for c in docs.columns if c not in ("doc_id", KEY)]
    return docs.select(F.col(KEY).alias("doc_id"), *others)


def keep(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    return docs.join(chosen.select(F.col("doc_id").alias(KEY)), KEY, "left_semi").drop(KEY)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and oddly written documents."""
    docs = keyed(docs)
    return keep(docs, quality.rate_documents(rows_for(docs)).filter("kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    docs = keyed(docs)
    found = simhash.near_duplicates(rows_for(docs), shingle=4, max_bits=4)
    return keep(docs, found.filter("doc_id = component_id")).distinct()


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    docs = keyed(docs)
    found = decontamination.find_benchmark_passages(rows_for(docs), read(spark, sf_dir, "benchmark"))
    return keep(docs, found.filter(F.size("spans") == 0))


def personal_data_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    clean = personal_data.mask_personal_data(docs, personal_data.train(docs.select("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens; one row per piece."""
    return packing.pack_documents(docs, tokenizer(), end_id=1)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data_masking),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; returns the packed pieces."""
    docs, folder = read(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
