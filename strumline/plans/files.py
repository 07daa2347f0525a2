"""Jobs over the image file listing: listings, layout scans, profiles, checks and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strumline import schemas
from strumline.functions.images import image_hash
from strumline.functions.paths import extract_source_id as source_id_of
from strumline.functions.paths import file_name, has_extension
from strumline.operators import files as fo
from strumline.operators import images as io
from strumline.operators.catalog import max_issued_id
from strumline.operators.ingest import STATUS_COLUMNS, UNREADABLE, ingest_statuses, new_catalog_rows, status_counts
from strumline.operators.models import input_tensors
from strumline.operators.near_copies import group_near_copies as grouped_copies
from strumline.plans.catalog import open_store
from strumline.session import cut_lineage, prepare_session, scratch_path
from strumline.sources.catalog import CatalogStore
from strumline.sources.folders import read_tree
from strumline.sources.tables import read_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files")


def list_files(spark: SparkSession, data_dir: str, directory: str = schemas.IMAGE_ROOT + "/raw", recursive: bool = True) -> DataFrame:
    """Files under a folder, flat or recursive, hidden and empty files included."""
    return fo.list_directory(_files(spark, data_dir), directory, recursive).select("path", "length", "modification_time")


def scan_stage(spark: SparkSession, data_dir: str, stage: str = "raw", source: str | None = None, split: str | None = None, label: str | None = "electric") -> DataFrame:
    """One stage of the folder layout with the layout folders as columns."""
    return fo.scan_stage(_files(spark, data_dir), stage, source, split, label).select("path", "source", "split", "label", "file_name")


def filter_extensions(spark: SparkSession, data_dir: str, extensions=("JPG", ".png")) -> DataFrame:
    """Files whose last suffix is one of ``extensions`` (case and leading dot ignored)."""
    return _files(spark, data_dir).where(has_extension(file_name("path"), extensions)).select("path")


def content_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 digest and byte count of every stored file's content."""
    return _files(spark, data_dir).select("path", image_hash("content").alias("image_hash"), F.octet_length("content").cast("long").alias("content_bytes"))


def profile_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's image profile from its stored bytes."""
    prof = io.with_profile(_files(spark, data_dir))
    return prof.select("path", "filename", "image_hash", "file_size_bytes", "width_px", "height_px", "image_format", "num_channels")


def check_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file marked valid or invalid by the model's sanity checks."""
    return io.with_validity(io.with_profile(_files(spark, data_dir))).select("path", "valid")


def extract_source_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probable stock-photo id of every file name."""
    return _files(spark, data_dir).select("path", source_id_of(file_name("path")).alias("source_id"))


def format_extension_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image files whose bytes are not the format their extension claims."""
    files = _files(spark, data_dir).withColumn("expected_format", io.expected_format(file_name("path")))
    prof = io.with_profile(files.where(F.col("expected_format").isNotNull()))
    return prof.where(F.col("image_format").isNull() | (F.col("image_format") != F.col("expected_format"))).select(
        "path", "expected_format", F.col("image_format").alias("detected_format")
    )


def hidden_or_empty_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that readers commonly skip: empty, dot-prefixed or underscore-prefixed."""
    return fo.skipped_by_readers(_files(spark, data_dir)).select("path", "reason")


def uncataloged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw image files the catalog knows neither by path nor by content hash."""
    catalog = read_table(spark, data_dir, "image_catalog")
    raw = fo.raw_images(_files(spark, data_dir)).withColumn("image_hash", image_hash("content"))
    paths = catalog.select("path").where(F.col("path").isNotNull())
    hashes = catalog.select("image_hash").where(F.col("image_hash").isNotNull())
    return raw.join(paths, "path", "left_anti").join(hashes, "image_hash", "left_anti").select("path", "image_hash")


def missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows whose path no longer exists in the folder tree."""
    catalog = read_table(spark, data_dir, "image_catalog").where(F.col("path").isNotNull())
    return catalog.join(_files(spark, data_dir).select("path"), "path", "left_anti").select("id", "path", "source", "label")


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pictures stored in more than one split folder."""
    return fo.split_leaks(_files(spark, data_dir)).select("image_hash", "splits", "files")


def write_stage(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the layout files as a dataset partitioned by stage and source, split or
    label (bytes included), and report each written partition from the written data."""
    target = out or scratch_path(spark, "stage-dataset")
    staged = fo.with_layout(_files(spark, data_dir)).where(F.col("stage").isNotNull())
    (
        staged.select("stage", "source", "split", "label", "file_name", "path", "modification_time", "length", "content")
        .hint("rebalance", "stage", "source", "split", "label")  # splits large partitions over tasks
        .write.partitionBy("stage", "source", "split", "label")
        .parquet(target)
    )
    written = spark.read.parquet(target)
    return fo.partition_report(written).select(
        "stage", F.col("source").cast("string"), F.col("split").cast("string"), "label", "files", "total_length"
    )


def ingest_image_folders(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ingest the raw tree into the catalog store in ``out``, and report each file's status."""
    store = open_store(spark, data_dir, out)
    return ingest_into_store(spark, _files(spark, data_dir), store, f"{store.root}/rejects").select(*STATUS_COLUMNS)


def ingest_run_stats(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Files seen, inserted, skipped, rejected and ignored by an ingest that runs once a UTC day on
    that day's files. The counts are kept in ``out``, a new folder.

    A source key goes to its first file by day, then path, so one pass gives what the runs
    would give one after the other.
    """
    files = _files(spark, data_dir).withColumn("run_date", F.to_date("modification_time"))
    statuses = ingest_statuses(files, read_table(spark, data_dir, "image_catalog"), order=("run_date", "path"))
    path = out or scratch_path(spark, "ingest-runs")
    status_counts(statuses.groupBy("run_date")).write.parquet(path)
    return spark.read.parquet(path)


def ingest_into_store(spark: SparkSession, files: DataFrame, store: CatalogStore, rejects_path: str | None = None) -> DataFrame:
    """Run a folder ingest into a stored catalog: append inserted rows with new ids,
    quarantine rejected files with their reason, add the run's counts to ``ingest_counts`` beside
    the catalog, and return the per-file statuses.

    A second run over the same files inserts nothing, because every inserted path is
    then in the catalog.
    """
    current = store.read()
    _, high = store.state()
    statuses = cut_lineage(ingest_statuses(files, current))
    store.append(cut_lineage(new_catalog_rows(statuses, max_issued_id(current, high))), kind="ingest")
    status_counts(statuses.groupBy()).withColumn("ingested_at", F.current_timestamp()).write.mode("append").parquet(f"{store.root}/ingest_counts")
    if rejects_path:
        statuses.where(F.col("status") == "rejected").select(
            "path", F.lit(UNREADABLE).alias("reason"), "image_hash", "length"
        ).write.mode("append").parquet(rejects_path)
    return statuses


def admit_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upload form's gate on each uploaded file: extension and 5 MB limit."""
    subs = read_table(spark, data_dir, "submissions").where(F.col("upload_bytes").isNotNull())
    return subs.select("submission_id", io.admitted("upload_name", "upload_length").alias("admitted"))


def resolve_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each submitted image's format: detected, else PNG for frames, else the upload suffix."""
    subs = io.chosen_image(read_table(spark, data_dir, "submissions")).where(F.col("input_method").isNotNull())
    prof = io.with_profile(subs, content="image_bytes", length=None, path=None)
    return prof.select("submission_id", io.resolved_format("image_format", "input_method", "upload_name").alias("image_format"))


def profile_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile camera frames. Hash and size describe a lossless re-encode of the decoded
    frame when a decoder is installed; otherwise the submitted bytes, as ``hash_basis`` says."""
    from strumline.operators.frames import frame_profiles

    subs = read_table(spark, data_dir, "submissions").where(F.col("camera_bytes").isNotNull())
    return frame_profiles(subs)


def preprocess_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete image as the classifier's 3x224x224 input tensor, or why it has none."""
    return input_tensors(read_table(spark, data_dir, "whole_images"))


def group_near_copies(spark: SparkSession, pictures: DataFrame) -> DataFrame:
    """Groups of resized or re-encoded copies among ``pictures`` (``image_id``, ``variant``, ``content``), of which
    the largest is kept, originals first."""
    prepare_session(spark)
    found = grouped_copies(pictures, prefer=[F.col("variant") != "original", F.col("image_id")])
    return found.select("image_id", "variant", "width", "height", "group_id", "keep")


def read_image_folders(spark: SparkSession, folder: str, root: str = schemas.IMAGE_ROOT, out: str | None = None) -> DataFrame:
    """Read the folder tree of images into the image file table, stored in ``out``, a new folder.
    Paths are recorded as if the tree lay at ``root``."""
    path = out or scratch_path(spark, "image-files")
    relative = F.substring(F.col("path"), len(folder.rstrip("/")) + 1, 1 << 30)
    read_tree(prepare_session(spark), folder).withColumn("path", F.concat(F.lit(root), relative)).write.parquet(path)
    return spark.read.schema(schemas.FILES).parquet(path)
