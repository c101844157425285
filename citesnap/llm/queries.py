"""One query per operator: ``(spark, tables folder) -> DataFrame`` over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citesnap.llm import (
    collocations,
    contamination,
    language_model,
    licenses,
    line_dedup,
    ngram_join,
    packing,
    quality_rules,
    secret_ledger,
    target_sampling,
    warc,
)
from citesnap.llm.storage import shared_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures, failure bits and verdicts of the quality rules for every document."""
    ledger = quality_rules.quality_ledger(_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes("standard-1").alias("kept"),
        "failures",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as token pieces packed into sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of ten words from which benchmark items."""
    marked = contamination.mark_contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80 percent or more."""
    return ngram_join.similar_documents(_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar lines of the documents, and which line of each is kept."""
    return line_dedup.line_groups(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files and report what reading them back finds."""
    folder = shared_folder(spark, "warc")
    manifest = warc.write_archive(_table(spark, tables_dir, "pages"), folder)
    return warc.read_archive(manifest, folder)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents; one in seven is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = language_model.score_texts(_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark; undrawn ones have no rank."""
    drawn = target_sampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: how many of the three basic kinds, and where any kind stands."""
    found = secret_ledger.find_secrets(_table(spark, tables_dir, "documents"), shared_folder(spark, "secret-ledger"))
    basic = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language, the 2000 phrases of two or three words that belong together most."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))
