"""Catalog jobs: merging collector batches, strict appends, deletes, lookups, counts, pages.

Jobs that change the catalog do so in a store in the folder ``out``, a new scratch folder by
default; a store that is still empty first loads the given catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strumline import schemas
from strumline.functions.paths import stage_path as build_stage_path
from strumline.operators import catalog as cat
from strumline.operators.moves import follow_moves
from strumline.session import cut_lineage, prepare_session, scratch_path
from strumline.sources.catalog import CatalogStore, read_catalog as read_catalog_path
from strumline.sources.sinks import append_new_records
from strumline.sources.tables import read_table, table_path


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_catalog")


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_candidates")


def open_store(spark: SparkSession, data_dir: str, out: str | None = None) -> CatalogStore:
    """The catalog store in the folder ``out``, loaded with the given catalog if it is empty."""
    store = CatalogStore(spark, out or scratch_path(spark, "catalog"))
    if store.state()[0] == 0:
        store.append(_catalog(spark, data_dir), kind="load")
    return store


def validate_catalog(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Check each candidate record's required fields, enums, UUID form and ISO times, and store
    the invalid ones with their errors in ``out``."""
    candidates = _candidates(spark, data_dir)
    append_new_records(cat.invalid_candidates(candidates), out or scratch_path(spark, "invalid-candidates"))
    checked = cat.validate_candidates(candidates)
    return checked.select("seq", "valid", "errors", "acquired_utc", "ingested_utc")


def with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates with missing ``internal_id`` filled by a stable, content-derived UUID."""
    return cat.fill_internal_ids(_candidates(spark, data_dir)).select("seq", "internal_id")


def merge_candidates_into_catalog(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Greedy two-key merge of a collector batch: one status (and new id) per candidate."""
    merged = merge_into_store(spark, _candidates(spark, data_dir), open_store(spark, data_dir, out))
    return merged.select("seq", "status", F.col("id").cast("long").alias("id"))


def merge_into_store(spark: SparkSession, candidates: DataFrame, store: CatalogStore) -> DataFrame:
    """Merge a batch into a stored catalog, append the inserted rows and return the report.

    Beside the catalog, ``rejects`` keeps the invalid candidates with their errors and
    ``merge_counts`` the counts of each run. Re-running the same batch inserts nothing: every
    valid row is then held by the catalog under its id or source key.
    """
    _, high = store.state()
    merged = cut_lineage(cat.merge_candidates(candidates, store.read(), high_water=high))
    append_new_records(cat.invalid_candidates(candidates), f"{store.root}/rejects")
    store.append(cat.as_catalog_rows(merged), kind="merge")
    cat.insert_counts(merged).withColumn("merged_at", F.current_timestamp()).write.mode("append").parquet(f"{store.root}/merge_counts")
    return merged


def insert_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many candidates a merge inserted, skipped for conflicts, and rejected."""
    merged = cat.merge_candidates(_candidates(spark, data_dir), _catalog(spark, data_dir))
    return cat.insert_counts(merged)


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate in ``seq`` order gets the next id after the highest catalog id."""
    catalog = _catalog(spark, data_dir)
    rows = _candidates(spark, data_dir).select("seq")
    return cat.assign_ids(rows, cat.max_issued_id(catalog)).select("seq", F.col("id").cast("long"))


def append_strict(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Append the whole batch, or nothing if any row conflicts; return the conflicting rows."""
    return append_strict_into_store(spark, _candidates(spark, data_dir), open_store(spark, data_dir, out))


def append_strict_into_store(spark: SparkSession, candidates: DataFrame, store: CatalogStore) -> DataFrame:
    """Append the whole valid batch, or nothing when any row conflicts; returns the conflicts."""
    current = store.read()
    conflicts = cut_lineage(cat.strict_conflicts(candidates, current))
    if conflicts.isEmpty():
        _, high = store.state()
        rows = cut_lineage(cat.strict_batch(candidates, current, high_water=high))
        store.append(cat.as_catalog_rows(rows), kind="strict")
    return conflicts


def delete_records(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Delete the requested internal ids and report for each whether a catalog row had it."""
    return delete_from_store(spark, _candidates(spark, data_dir), open_store(spark, data_dir, out))


def delete_from_store(spark: SparkSession, requests: DataFrame, store: CatalogStore) -> DataFrame:
    """Delete rows by internal id into a new table version; the high-water id is kept."""
    current = store.read()
    report = cut_lineage(cat.delete_report(current, requests))
    store.replace(cat.without_ids(current, requests), kind="delete")
    return report


def sync_moved_files(spark: SparkSession, catalog: DataFrame, files: DataFrame, out: str | None = None) -> DataFrame:
    """Bring a catalog up to date after images were moved between label folders by hand. ``out``, a new
    folder, gets the whole catalog with the present paths and labels. Returns each row's status."""
    path = out or scratch_path(prepare_session(spark), "synced-catalog")
    followed = cut_lineage(follow_moves(catalog, files))
    followed.drop("status").write.parquet(path)
    return followed.where("path is not null").select("id", "status", "path", "label")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored catalog as typed records; an absent table reads as an empty frame."""
    return read_catalog_path(spark, table_path(data_dir, "image_catalog"))


def filter_catalog(spark: SparkSession, data_dir: str, source: str | None = "UNSPLASH", label: str | None = "acoustic") -> DataFrame:
    """Catalog rows with the given source and label (``None`` = any)."""
    return cat.filter_catalog(_catalog(spark, data_dir), source, label).select("id", "source", "label")


def page_catalog(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    label: str | None = "electric",
    limit: int | None = 1000,
    offset: int = 100,
) -> DataFrame:
    """One page of catalog rows, newest first."""
    rows = cat.filter_catalog(_catalog(spark, data_dir), source, label)
    return cat.page(rows, limit=limit, offset=offset).select("id", "ingested_at", "position")


def newest_images_page(
    spark: SparkSession,
    data_dir: str,
    source: str = "UNSPLASH",
    label: str = "acoustic",
    limit: int = 50,
    offset: int = 2,
) -> DataFrame:
    """After merging the candidate batch, the newest images of one source and label."""
    catalog = _catalog(spark, data_dir)
    merged = cat.merge_candidates(_candidates(spark, data_dir), catalog)
    cols = ["id", "internal_id", "source", "label", "ingested_at"]
    after = catalog.select(cols).unionByName(
        merged.where(F.col("status") == "inserted").select(
            F.col("id").cast("long"), "internal_id", "source", "label", "ingested_at"
        )
    )
    rows = cat.filter_catalog(after, source, label)
    return cat.page(rows, limit=limit, offset=offset).select("id", "internal_id", "ingested_at", "position")


COUNT_REQUESTS = [(None, None), ("UNSPLASH", None), (None, "acoustic"), ("MYSELF", "electric"), ("FLICKR", None)]


def count_images(spark: SparkSession, data_dir: str, requests=COUNT_REQUESTS) -> DataFrame:
    """Image counts for (source, label) filters where NULL means any."""
    req = spark.createDataFrame(list(requests), "source string, label string")
    return cat.count_requests(_catalog(spark, data_dir), req)


def count_images_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per (source, label), per source, per label and overall, in one pass."""
    return cat.count_cube(_catalog(spark, data_dir)).select("source", "label", "images")


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records for the candidates' internal ids."""
    found = cat.lookup_by_internal_id(_catalog(spark, data_dir), _candidates(spark, data_dir))
    return found.select("internal_id", "id", "source", "label")


def lookup_by_source_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records for the candidates' (source, source_id) pairs."""
    found = cat.lookup_by_source_key(_catalog(spark, data_dir), _candidates(spark, data_dir))
    return found.select("source", "source_id", "id")


def stage_path(spark: SparkSession, data_dir: str, root: str = schemas.IMAGE_ROOT) -> DataFrame:
    """Each catalogued image's path in the raw and curated folders."""
    c = _catalog(spark, data_dir)
    return c.select(
        "id",
        build_stage_path(root, "raw", F.lower("source"), "label", "original_filename").alias("raw_path"),
        build_stage_path(root, "curated", "label", "original_filename").alias("curated_path"),
    )
