"""Entry points: each takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclock.llm import decontamination, dialogues, licenses, main_text, packing, personal_data, quality, search, simhash, token_files, warc
from timeclock.llm.tokens import read_definition
from timeclock.sources.storage import new_run_dir

WARC_COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def read(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def tokenizer() -> str:
    """The byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def warc_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archive all pages and list the records read back from the files."""
    folder = new_run_dir(spark, "warc")
    manifest = warc.write_warc(read(spark, path, "pages"), folder)
    return warc.read_warc(manifest, folder).select(WARC_COLUMNS)


def sequence_packing(spark: SparkSession, path: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece."""
    pieces = packing.pack_documents(read(spark, path, "documents"), tokenizer(), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_archive(spark: SparkSession, path: str) -> DataFrame:
    """Write all documents as compressed token files and list what the files hold."""
    folder = new_run_dir(spark, "token_files")
    manifest = token_files.write_token_files(read(spark, path, "documents"), folder, tokenizer(), end_id=2)
    rows = token_files.read_token_files(manifest, folder)
    return rows.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Component of near-duplicates of every document, by fingerprints at most 4 bits apart."""
    found = simhash.near_duplicates(read(spark, path, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, path: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark."""
    found = decontamination.find_benchmark_passages(read(spark, path, "documents"), read(spark, path, "benchmark"))
    counted = found.withColumn("n_hit", decontamination.hit_words())
    digest = F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256")
    return counted.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), digest, (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Repetition counts, perplexity and verdict of every document."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "perplexity", "lower", "upper"]
    return quality.rate_documents(read(spark, path, "documents")).select(columns)


def license_scan(spark: SparkSession, path: str) -> DataFrame:
    """Licenses stated in every document."""
    found = licenses.scan_licenses(read(spark, path, "documents"))
    return found.withColumns({c: F.concat_ws(",", c) for c in ("base_labels", "labels")})


def personal_data_spans(spark: SparkSession, path: str) -> DataFrame:
    """Personal data found in every document, by pattern and by the trained tagger."""
    docs = read(spark, path, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train(docs.select("text")))

    def joined(spans: str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined("exact"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def page_text(spark: SparkSession, path: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_text(read(spark, path, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def dialogue_perspectives(spark: SparkSession, path: str) -> DataFrame:
    """Every conversation once per participant, who takes the assistant's part."""
    return dialogues.rotate_perspectives(read(spark, path, "conversations"))


def ranked_search(spark: SparkSession, path: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search.rank_documents(read(spark, path, "documents"), read(spark, path, "benchmark"), top=20)
