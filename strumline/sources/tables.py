"""Read the stored Parquet tables with their declared schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strumline import schemas
from strumline.session import prepare_session

_DECLARED = {
    "image_files": schemas.FILES,
    "image_catalog": schemas.CATALOG,
    "ingest_candidates": schemas.CANDIDATES,
    "submissions": schemas.SUBMISSIONS,
    "inference_log": schemas.LOG_LINES,
    "image_features": schemas.FEATURES,
    "eval_scores": schemas.EVAL_SCORES,
    "whole_images": schemas.WHOLE_IMAGES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared schema of that table.

    Declaring the schema keeps the scan from inferring types and lets Catalyst push
    column pruning and filters into the Parquet reader.
    """
    prepare_session(spark)
    schema = _DECLARED[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select([F.col(f.name) for f in schema.fields])
