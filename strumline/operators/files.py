"""File-listing operators: directory listing, layout scans, hidden files and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strumline import schemas
from strumline.functions.images import image_hash
from strumline.functions.paths import file_name, has_extension, layout_columns


def list_directory(files: DataFrame, directory: str, recursive: bool = False) -> DataFrame:
    """Files under ``directory`` from a listing; flat unless ``recursive``.

    Every file counts, including empty ones and names starting with '.' or '_', which
    Spark's own file readers skip without notice.
    """
    prefix = directory.rstrip("/") + "/"
    under = F.startswith(F.col("path"), F.lit(prefix))
    if recursive:
        return files.where(under)
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return files.where(under & ~F.contains(rest, F.lit("/")))


def with_layout(files: DataFrame, root: str = schemas.IMAGE_ROOT) -> DataFrame:
    """Add ``stage``, ``source``, ``split``, ``label`` and ``file_name`` from the path."""
    out = files
    for name, expr in layout_columns("path", root).items():
        out = out.withColumn(name, expr)
    return out


def scan_stage(
    files: DataFrame,
    stage: str,
    source: str | None = None,
    split: str | None = None,
    label: str | None = None,
    root: str = schemas.IMAGE_ROOT,
) -> DataFrame:
    """Files of one layout stage, optionally narrowed by source, split or label."""
    out = with_layout(files, root).where(F.col("stage") == stage)
    if source is not None:
        out = out.where(F.col("source") == source.upper())
    if split is not None:
        out = out.where(F.col("split") == split)
    if label is not None:
        out = out.where(F.col("label") == label)
    return out


def raw_images(files: DataFrame, root: str = schemas.IMAGE_ROOT) -> DataFrame:
    """Files directly inside ``raw/<source>/<label>/`` with an image extension."""
    return scan_stage(files, "raw", root=root).where(has_extension(F.col("file_name"), list(schemas.IMAGE_EXTENSIONS)))


def skipped_by_readers(files: DataFrame) -> DataFrame:
    """Empty files and names starting with '.' or '_': ``path``, ``reason``."""
    name = file_name("path")
    reason = (
        F.when(F.col("length") == 0, "empty")
        .when(F.startswith(name, F.lit(".")), "hidden")
        .when(F.startswith(name, F.lit("_")), "underscore")
    )
    return files.withColumn("reason", reason).where(F.col("reason").isNotNull())


def split_leaks(files: DataFrame, root: str = schemas.IMAGE_ROOT) -> DataFrame:
    """Pictures (by content hash) stored under two or more split folders."""
    splits = scan_stage(files, "splits", root=root).withColumn("image_hash", image_hash("content"))
    return (
        splits.groupBy("image_hash")
        .agg(F.array_sort(F.collect_set("split")).alias("splits"), F.count(F.lit(1)).alias("files"))
        .where(F.size("splits") >= 2)
    )


def partition_report(staged: DataFrame) -> DataFrame:
    """Files and bytes per (stage, source, split, label) partition."""
    return staged.groupBy("stage", "source", "split", "label").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("total_length")
    )
