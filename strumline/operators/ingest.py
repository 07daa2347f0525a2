"""Folder ingest: turn the raw labelled folder tree into new catalog rows.

Each file directly inside ``raw/<source>/<label>/`` gets one status:

* ``ignored``  - its last suffix is not an image extension;
* ``rejected`` - its header is unreadable, or its width or height is 0;
* ``skipped``  - its path is already catalogued, or its ``(source, source_id)`` is held
  by the catalog or by an earlier inserted file;
* ``inserted`` - otherwise.

Only ``UNSPLASH`` files carry a ``source_id`` (the stock-photo id in the name), so the
only in-batch conflict is on that one key: within each key group the earliest file
that is not already blocked by the catalog wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from strumline import schemas
from strumline.functions.ids import stable_uuid
from strumline.functions.paths import extract_source_id, has_extension
from strumline.operators.catalog import assign_ids
from strumline.operators.files import scan_stage
from strumline.operators.images import with_profile

UNREADABLE = "unreadable or empty image header"
STATUS_COLUMNS = ["path", "status", "source_id", "width", "height", "image_hash"]


def ingest_statuses(
    files: DataFrame,
    catalog: DataFrame,
    order: Sequence[str] = ("path",),
    root: str = schemas.IMAGE_ROOT,
) -> DataFrame:
    """One row per raw file: status, header size, hash and the row's catalog fields.

    ``order`` names the columns that decide which file of a key group comes first
    (folder path order by default; arrival order for streams).
    """
    raw = scan_stage(files, "raw", root=root)
    is_image = has_extension(F.col("file_name"), list(schemas.IMAGE_EXTENSIONS))
    prof = with_profile(raw.withColumn("_image", is_image), path=None).drop("content")
    readable = F.col("image_format").isNotNull()
    status = (
        F.when(~F.col("_image"), "ignored")
        .when(~readable | (F.col("width_px") == 0) | (F.col("height_px") == 0), "rejected")
    )
    prof = (
        prof.withColumn("_pre", status)
        .withColumn("source_id", F.when(F.col("_pre").isNull() & (F.col("source") == "UNSPLASH"), extract_source_id("file_name")))
        .withColumn("width", F.when(F.col("_image") & readable, F.col("width_px")))
        .withColumn("height", F.when(F.col("_image") & readable, F.col("height_px")))
    )
    valid = prof.where(F.col("_pre").isNull())
    cat_paths = catalog.select("path").where(F.col("path").isNotNull()).distinct()
    cat_keys = catalog.select("source", "source_id").where(F.col("source_id").isNotNull()).distinct()
    open_rows = valid.join(cat_paths, "path", "left_anti").join(cat_keys, ["source", "source_id"], "left_anti")
    order_key = F.struct(*[F.col(c) for c in order])
    keyed = open_rows.where(F.col("source_id").isNotNull())
    winners = keyed.groupBy("source", "source_id").agg(F.min(order_key).alias("_first")).select(
        F.col("_first.path").alias("path")
    )
    free = open_rows.where(F.col("source_id").isNull()).select("path")
    inserted = winners.unionByName(free).withColumn("_inserted", F.lit(True))
    return (
        prof.join(inserted, "path", "left")
        .withColumn(
            "status",
            F.coalesce(F.col("_pre"), F.when(F.col("_inserted"), "inserted").otherwise("skipped")),
        )
        .drop("_pre", "_inserted", "_image")
    )


def status_counts(runs: GroupedData) -> DataFrame:
    """Files seen by each run, and how many got each status."""
    statuses = ("inserted", "skipped", "rejected", "ignored")
    return runs.agg(F.count(F.lit(1)).alias("seen"), *(F.count_if(F.col("status") == s).alias(s) for s in statuses))


def new_catalog_rows(statuses: DataFrame, after_id: int, order: Sequence[str] = ("path",), image_url_template: str | None = None) -> DataFrame:
    """Catalog records for the inserted files, with ids after ``after_id`` in ``order``.

    ``internal_id`` is derived from source and path, so a retried job writes the same
    ids; ``acquired_at`` is the file time and ``ingested_at`` the run time.
    """
    rows = statuses.where(F.col("status") == "inserted")
    order_cols = list(order)
    ranked = assign_ids(rows, after_id, order=order_cols[0]) if len(order_cols) == 1 else _assign_multi(rows, after_id, order_cols)
    url = F.lit(None).cast("string")
    if image_url_template:
        url = F.when(
            F.col("source_id").isNotNull(),
            F.format_string(image_url_template, F.lower("source"), F.col("source_id")),
        )
    return ranked.select(
        F.col("id").cast("long"),
        stable_uuid("catalog-file", "source", "path").alias("internal_id"),
        "source",
        "label",
        "source_id",
        url.alias("image_url"),
        F.col("file_name").alias("original_filename"),
        F.lit(None).cast("string").alias("search_query"),
        F.col("modification_time").alias("acquired_at"),
        F.current_timestamp().alias("ingested_at"),
        F.lit(None).cast("string").alias("license"),
        F.col("width").cast("int"),
        F.col("height").cast("int"),
        F.col("length").cast("long").alias("filesize_bytes"),
        "path",
        "image_hash",
    )


def _assign_multi(rows: DataFrame, after_id: int, order_cols: list[str]) -> DataFrame:
    from strumline.operators.ranking import with_global_rank

    ranked = with_global_rank(rows, [F.col(c) for c in order_cols], "_rank")
    return ranked.withColumn("id", F.lit(after_id) + F.col("_rank")).drop("_rank")
