"""Prepare a training corpus: filter, deduplicate, decontaminate and mix documents.

``STAGES`` lists the steps. Each takes (spark, docs, folder), where ``folder`` holds the tables,
and returns the documents it keeps; its result is stored before the next step reads it. The last
step returns the documents in training order, with a row for each time one is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strumline.llm.contamination import remove_contaminated
from strumline.llm.curriculum import curriculum, mix_sources
from strumline.llm.line_dedup import drop_repeated_lines
from strumline.llm.near_duplicates import drop_near_duplicates
from strumline.llm.quality_rules import apply_quality_rules
from strumline.session import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return apply_quality_rules(docs).where("kept").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return curriculum(docs, mix_sources(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is stored in a new scratch folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
