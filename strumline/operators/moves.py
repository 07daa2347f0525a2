"""Follow catalogued images that were moved between the label folders of their source."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strumline import schemas
from strumline.functions.images import image_hash
from strumline.functions.paths import file_name
from strumline.session import cut_lineage


def follow_moves(catalog: DataFrame, files: DataFrame, root: str = schemas.IMAGE_ROOT) -> DataFrame:
    """The catalog with the present ``path`` and ``label`` of moved images, and each row's ``status``.

    ``kept``: the file is where the catalog says, with the recorded content if a hash is recorded.
    ``changed``: another content lies there. ``moved``: a file of the same name and content lies in a
    label folder of the row's source, at a path that the catalog does not hold. ``missing``: neither.
    Rows without a path have no status. Rows that fit the same files get them in order, one each.
    """
    rows = cut_lineage(catalog.withColumn("_row", F.monotonically_increasing_id()))
    # A listing holds a path once; a repeated one would otherwise repeat catalog rows.
    stored = files.select(F.col("path"), image_hash("content").alias("_stored")).groupBy("path").agg(F.min("_stored").alias("_stored"))
    stored = cut_lineage(stored.withColumn("_there", F.lit(True)))
    placed = rows.join(stored, "path", "left")
    same = F.col("image_hash").isNull() | F.col("image_hash").eqNullSafe(F.col("_stored"))
    found = F.when(F.col("_there"), F.when(same, "kept").otherwise("changed"))
    placed = cut_lineage(placed.withColumn("status", found).select("_row", "status", "id", "path", "source", "image_hash"))

    folder = rf"^{re.escape(root)}/raw/([^/]+)/({'|'.join(schemas.CLASSES)})/[^/]+\z"
    part = lambda group: F.regexp_extract("path", folder, group)
    free = stored.where(F.col("path").rlike(folder)).join(rows.select("path").where("path is not null").distinct(), "path", "left_anti")
    free = free.select(part(1).alias("_source"), file_name("path").alias("_name"), "_stored", F.col("path").alias("_path"), part(2).alias("_label"))
    lost = placed.where("status is null and path is not null and image_hash is not null").select(
        F.lower("source").alias("_source"), file_name("path").alias("_name"), F.col("image_hash").alias("_stored"), "id", "path", "_row"
    )
    key = ["_source", "_name", "_stored"]
    # As many files as there are label folders can fit, so only that many rows of each key are ranked.
    first = lambda df, *order: df.withColumn("_turn", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("_turn") <= len(schemas.CLASSES))
    moved = first(lost, "id", "path", "_row").join(first(free, "_path"), [*key, "_turn"]).select("_row", "_path", "_label")

    status = placed.join(moved, "_row", "left").select(
        "_row", "_path", "_label", F.coalesce("status", F.when(F.col("_path").isNotNull(), "moved"), F.when(F.col("path").isNotNull(), "missing")).alias("status")
    )
    joined = rows.join(status, "_row")
    present = {"path": F.coalesce("_path", "path"), "label": F.coalesce("_label", "label")}
    return joined.select(*(present.get(c, F.col(c)).alias(c) for c in catalog.columns), "status")
