"""Corpus jobs over a folder of tables (``documents``, ``benchmark``, ``labels``, ``pages``)."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strumline.llm.collocations import collocations
from strumline.llm.contamination import find_benchmark_passages
from strumline.llm.curriculum import mix_sources
from strumline.llm.licenses import scan_licenses
from strumline.llm.line_dedup import repeated_lines
from strumline.llm.manifest import digest_of, folded, proof_digest, with_proofs
from strumline.llm.near_duplicates import near_duplicate_classes
from strumline.llm.quality_model import THRESHOLD, fit_quality_model, score_quality
from strumline.llm.quality_rules import METRICS, apply_quality_rules
from strumline.llm.shingle_join import shingle_components
from strumline.llm.token_counts import count_tokens
from strumline.llm.warc import normalise_archives, read_records, record_key, write_stream_archives
from strumline.session import scratch_path


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_to_target_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix takes from each document, and when it first reads it, in that order."""
    mixed = mix_sources(_read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "position")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures and the verdict of the adaptive quality rules."""
    judged = apply_quality_rules(_read(spark, folder, "documents"), keep_text=False)
    return judged.select("doc_id", *METRICS, "base_failed", "kept", F.array_join("failed_rules", ",").alias("failed_rules"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in a benchmark passage, and the items they are from."""
    found = find_benchmark_passages(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of each document, named by its smallest doc_id."""
    return near_duplicate_classes(_read(spark, folder, "documents")).select("doc_id", "class_id")


def find_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each document that repeat an earlier line of the corpus."""
    found = repeated_lines(_read(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", F.size("removed").alias("n_removed"), "n_links", "removed")


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or declares."""
    found = scan_licenses(_read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token count of each document, and whether it exceeds a context of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(_read(spark, folder, "documents"), tokenizer)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 2048).alias("over_limit"),
    )


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The learned quality of each document. A fifth of the documents is held out of training."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality_model(docs, labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages with a gzip member per record, and report each record as read back."""
    root = scratch_path(spark, "archives")
    write_stream_archives(_read(spark, folder, "pages"), f"{root}/streams")
    index = normalise_archives(spark, f"{root}/streams", f"{root}/records")
    return read_records(index, f"{root}/records", with_payload=False).select(
        record_key("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        record_key("refers_to").alias("refers_to"),
    )


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle manifest of the documents, checked against a copy in which some texts lost their capitals."""
    docs = _read(spark, folder, "documents")
    fields = lambda text: digest_of(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select("doc_id", "source", fields(F.col("text")).alias("leaf"), F.when(tampered, fields(lowered)).alias("seen"))
    proved = with_proofs(leaves, "doc_id", "source").withColumn("folded_root", folded(F.coalesce("seen", "leaf"), F.col("proof")))
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of documents that each one is linked to by a shingle similarity of 0.8 or more."""
    return shingle_components(_read(spark, folder, "documents"))


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most remarkably."""
    return collocations(_read(spark, folder, "documents"))
