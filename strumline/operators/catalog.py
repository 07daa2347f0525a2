"""Catalog operators: validation, greedy two-key merge, strict append, deletes, lookups,
counts and paging.

The catalog keeps two uniqueness rules: ``internal_id`` is unique, and
``(source, source_id)`` is unique where ``source_id`` is not NULL. Uniqueness is enforced
with joins against the stored keys instead of a database index.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strumline import schemas
from strumline.functions.ids import stable_uuid
from strumline.functions.times import parse_iso_utc_default
from strumline.operators.ranking import with_global_rank
from strumline.session import cut_lineage

UUID_TEXT = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
REQUIRED = ("original_filename", "width", "height", "filesize_bytes")


def _errors(checks: Sequence[tuple[str, Column]]) -> Column:
    """Sorted, distinct names of the failing checks (each check is True when it passes)."""
    flagged = F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks])
    return F.array_sort(F.array_distinct(F.array_compact(flagged)))


def validate_candidates(candidates: DataFrame) -> DataFrame:
    """Add ``valid``, ``errors``, ``acquired_utc`` and ``ingested_utc`` to raw candidate rows.

    Enums are exact (no trimming or case folding); the four size and name fields must be
    present but are not range-checked; times are ISO-8601 with zone-less text read as UTC.
    A NULL ``internal_id`` is allowed (it is filled later); a present one must look like a UUID.
    """
    acquired = parse_iso_utc_default("acquired_at")
    ingested = parse_iso_utc_default("ingested_at")
    checks = [
        ("internal_id", F.col("internal_id").isNull() | F.col("internal_id").rlike(UUID_TEXT)),
        ("source", F.col("source").isin(list(schemas.SOURCES))),
        ("label", F.col("label").isin(list(schemas.CLASSES))),
    ]
    checks += [(c, F.col(c).isNotNull()) for c in REQUIRED]
    checks += [("acquired_at", acquired.isNotNull()), ("ingested_at", ingested.isNotNull())]
    return (
        candidates.withColumn("acquired_utc", acquired)
        .withColumn("ingested_utc", ingested)
        .withColumn("errors", _errors(checks))
        .withColumn("valid", F.size("errors") == 0)
    )


def fill_internal_ids(candidates: DataFrame) -> DataFrame:
    """Replace NULL ``internal_id`` with a UUID derived from the row's own fields.

    The id depends only on the row (its ``seq`` and content), never on time, order or
    partitioning, so re-running a batch or retrying a task yields the same ids.
    """
    fields = [c for c in candidates.columns if c in {f.name for f in schemas.CANDIDATES.fields}]
    return candidates.withColumn(
        "internal_id", F.coalesce(F.col("internal_id"), stable_uuid("catalog-record", *fields))
    )


def _key_present(df: DataFrame) -> Column:
    return F.col("source_id").isNotNull() & F.col("source").isNotNull()


def not_held_by(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose ``internal_id`` and non-NULL ``(source, source_id)`` the catalog does not hold."""
    ids = catalog.select("internal_id").where(F.col("internal_id").isNotNull())
    keys = catalog.select("source", "source_id").where(_key_present(catalog))
    return rows.join(ids, "internal_id", "left_anti").join(keys, ["source", "source_id"], "left_anti")


def greedy_accept(pending: DataFrame) -> DataFrame:
    """Sequential first-wins acceptance over two keys, computed in parallel rounds.

    Input rows ``(seq, internal_id, source, source_id)`` are taken in ``seq`` order; a row
    is accepted unless an earlier *accepted* row has its ``internal_id`` or its non-NULL
    ``(source, source_id)``. Skipped rows block nothing.

    Each round accepts every undecided row that is the earliest undecided row of both
    of its key groups (all earlier rows in those groups are already decided, and none of
    them was accepted, or this row would have been dropped), then drops the rows that
    share a key with a newly accepted row. The earliest undecided row is always accepted,
    so the rounds end. Group minima are partial aggregates, and the joins back use
    ``(key, seq)`` pairs, so a hot key never lands in one task. Each round's state is
    checkpointed to keep the plan short.

    Returns the accepted rows' ``seq`` values.
    """
    undecided = cut_lineage(pending.select("seq", "internal_id", "source", "source_id"))
    accepted_parts: list[DataFrame] = []
    while not undecided.isEmpty():
        id_heads = undecided.groupBy("internal_id").agg(F.min("seq").alias("seq"))
        key_heads = (
            undecided.where(_key_present(undecided))
            .groupBy("source", "source_id")
            .agg(F.min("seq").alias("seq"))
            .withColumn("_key_head", F.lit(True))
        )
        accepted = (
            undecided.join(id_heads, ["internal_id", "seq"], "left_semi")
            .join(key_heads, ["source", "source_id", "seq"], "left")
            .where(F.col("source_id").isNull() | F.col("source").isNull() | F.col("_key_head"))
            .drop("_key_head")
        )
        accepted = cut_lineage(accepted)
        accepted_parts.append(accepted.select("seq"))
        rest = (
            undecided.join(accepted.select("internal_id"), "internal_id", "left_anti")
            .join(accepted.where(_key_present(accepted)).select("source", "source_id"), ["source", "source_id"], "left_anti")
        )
        undecided = cut_lineage(rest)
    spark = pending.sparkSession
    if not accepted_parts:
        return spark.createDataFrame([], "seq bigint")
    out = accepted_parts[0]
    for part in accepted_parts[1:]:
        out = out.unionByName(part)
    return out


def max_issued_id(catalog: DataFrame, floor: int | None = None) -> int:
    """The highest row id ever issued: the stored maximum, or a larger kept high-water mark."""
    stored = catalog.agg(F.max("id")).first()[0]
    values = [v for v in (stored, floor) if v is not None]
    return max(values) if values else 0


def assign_ids(rows: DataFrame, after_id: int, order: str = "seq") -> DataFrame:
    """Give rows ids ``after_id + 1, after_id + 2, ...`` in ``order`` order."""
    ranked = with_global_rank(rows, order, "_rank")
    return ranked.withColumn("id", F.lit(after_id) + F.col("_rank")).drop("_rank")


def merge_candidates(candidates: DataFrame, catalog: DataFrame, high_water: int | None = None) -> DataFrame:
    """Validate candidates and merge them greedily into the catalog.

    Returns every candidate with ``status`` ('inserted', 'skipped', 'rejected'),
    ``errors``, ``id`` (new row id, NULL unless inserted) and the typed record columns
    ready to append (``acquired_at``/``ingested_at`` as UTC instants).
    """
    checked = fill_internal_ids(validate_candidates(candidates))
    checked = cut_lineage(checked)
    valid = checked.where("valid")
    pending = not_held_by(valid.select("seq", "internal_id", "source", "source_id"), catalog)
    accepted = greedy_accept(pending)
    inserted = assign_ids(accepted, max_issued_id(catalog, high_water))
    return (
        checked.join(inserted, "seq", "left")
        .withColumn(
            "status",
            F.when(~F.col("valid"), "rejected").when(F.col("id").isNotNull(), "inserted").otherwise("skipped"),
        )
        .withColumn("acquired_at", F.col("acquired_utc"))
        .withColumn("ingested_at", F.col("ingested_utc"))
        .drop("acquired_utc", "ingested_utc")
    )


def invalid_candidates(candidates: DataFrame) -> DataFrame:
    """The candidates that break a rule, as they came, with their ``errors``."""
    return validate_candidates(candidates).where(~F.col("valid")).select(*candidates.columns, "errors")


def as_catalog_rows(merged: DataFrame) -> DataFrame:
    """The inserted rows of a merge in the catalog's column order."""
    rows = merged.where(F.col("status") == "inserted")
    if "path" not in rows.columns:
        rows = rows.withColumn("path", F.lit(None).cast("string"))
    return rows.select([F.col(f.name).cast(f.dataType) for f in schemas.CATALOG.fields])


def insert_counts(merged: DataFrame) -> DataFrame:
    """One row: batch size and how many rows were inserted, skipped and rejected."""
    return merged.agg(
        F.count(F.lit(1)).alias("batch"),
        F.count_if(F.col("status") == "inserted").alias("inserted"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
    )


def strict_conflicts(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Conflicting rows of an all-or-nothing batch: ``seq``, ``conflict``.

    The batch is the valid candidates with a non-NULL ``internal_id``. A row conflicts on
    ``internal_id`` when the catalog or another batch row has the same text, and on
    ``source_key`` likewise for a non-NULL ``(source, source_id)``. Duplicate counts are
    partial aggregates joined back, so a hot key does not pile into one task.
    """
    batch = validate_candidates(candidates).where(
        F.col("valid") & F.col("internal_id").isNotNull()
    ).select("seq", "internal_id", "source", "source_id")
    id_counts = batch.groupBy("internal_id").agg(F.count(F.lit(1)).alias("_id_n"))
    key_counts = batch.where(_key_present(batch)).groupBy("source", "source_id").agg(F.count(F.lit(1)).alias("_key_n"))
    stored_ids = catalog.select("internal_id").distinct().withColumn("_id_stored", F.lit(True))
    stored_keys = (
        catalog.where(_key_present(catalog)).select("source", "source_id").distinct().withColumn("_key_stored", F.lit(True))
    )
    flagged = (
        batch.join(id_counts, "internal_id", "left")
        .join(key_counts, ["source", "source_id"], "left")
        .join(stored_ids, "internal_id", "left")
        .join(stored_keys, ["source", "source_id"], "left")
        .withColumn("_by_id", (F.col("_id_n") > 1) | F.coalesce("_id_stored", F.lit(False)))
        .withColumn(
            "_by_key",
            _key_present(batch) & ((F.coalesce("_key_n", F.lit(0)) > 1) | F.coalesce("_key_stored", F.lit(False))),
        )
    )
    return flagged.where(F.col("_by_id") | F.col("_by_key")).select(
        "seq",
        F.when(F.col("_by_id") & F.col("_by_key"), "both").when(F.col("_by_id"), "internal_id").otherwise("source_key").alias("conflict"),
    )


def strict_batch(candidates: DataFrame, catalog: DataFrame, high_water: int | None = None) -> DataFrame:
    """The rows an all-or-nothing insert writes when it has no conflicts, with new ids."""
    batch = validate_candidates(candidates).where(
        F.col("valid") & F.col("internal_id").isNotNull()
    )
    with_ids = assign_ids(batch, max_issued_id(catalog, high_water))
    return (
        with_ids.withColumn("acquired_at", F.col("acquired_utc"))
        .withColumn("ingested_at", F.col("ingested_utc"))
        .withColumn("status", F.lit("inserted"))
    )


def requested_ids(requests: DataFrame) -> DataFrame:
    return requests.select("internal_id").where(F.col("internal_id").isNotNull()).distinct()


def delete_report(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """For each distinct requested ``internal_id``: whether a catalog row had it."""
    present = catalog.select("internal_id").distinct().withColumn("_hit", F.lit(True))
    return requested_ids(requests).join(present, "internal_id", "left").select(
        "internal_id", F.coalesce("_hit", F.lit(False)).alias("deleted")
    )


def without_ids(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """The catalog minus the rows whose ``internal_id`` was requested."""
    return catalog.join(requested_ids(requests), "internal_id", "left_anti").select(catalog.columns)


def filter_catalog(catalog: DataFrame, source: str | None = None, label: str | None = None) -> DataFrame:
    """Rows whose source and label equal the given values exactly; ``None`` means any."""
    cond = F.lit(True)
    if source is not None:
        cond = cond & (F.col("source") == F.lit(source))
    if label is not None:
        cond = cond & (F.col("label") == F.lit(label))
    return catalog.where(cond)


def lookup_by_internal_id(catalog: DataFrame, keys: DataFrame) -> DataFrame:
    """Catalog rows for a table of ``internal_id`` keys (zero or one row per key)."""
    return catalog.join(requested_ids(keys), "internal_id", "inner")


def lookup_by_source_key(catalog: DataFrame, keys: DataFrame) -> DataFrame:
    """Catalog rows for ``(source, source_id)`` keys; a NULL part never matches."""
    wanted = keys.select("source", "source_id").where(_key_present(keys)).distinct()
    return catalog.join(wanted, ["source", "source_id"], "inner")


def count_cube(catalog: DataFrame) -> DataFrame:
    """Image counts for every (source, label), each source, each label and overall."""
    return catalog.cube("source", "label").agg(
        F.count(F.lit(1)).alias("images"), F.grouping_id().alias("_gid")
    )


def count_requests(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Counts for ``(source, label)`` requests where NULL means any; 0 when nothing matches.

    The catalog is scanned once into its cube (a handful of rows), which each request
    looks up by value and by which parts it leaves open.
    """
    cube = count_cube(catalog)
    req = requests.withColumn(
        "_gid", (F.col("source").isNull().cast("int") * 2 + F.col("label").isNull().cast("int"))
    )
    cube = cube.withColumnRenamed("_gid", "_gid_c").withColumnRenamed("source", "_s").withColumnRenamed("label", "_l")
    joined = req.join(
        cube,
        (req["_gid"] == cube["_gid_c"]) & req["source"].eqNullSafe(cube["_s"]) & req["label"].eqNullSafe(cube["_l"]),
        "left",
    )
    return joined.select("source", "label", F.coalesce("images", F.lit(0)).cast("long").alias("images"))


def newest_first() -> list[Column]:
    """Catalog page order: newest ``ingested_at`` first, ties by larger id."""
    return [F.desc("ingested_at"), F.desc("id")]

# Pages that end within this many rows are cut with a top-k; later ones rank the whole table.
_TOPK_LIMIT = 100_000


def page(catalog: DataFrame, limit: int | None = None, offset: int = 0, order: Iterable[Column] | None = None) -> DataFrame:
    """One page newest first, with ``position`` = 1-based place in the page.

    ``offset <= 0`` skips nothing; ``limit`` 0 returns nothing; ``None`` or negative
    returns all remaining rows.
    """
    order = list(order) if order is not None else newest_first()
    skip = max(offset or 0, 0)
    if limit is not None and limit < 0:
        limit = None
    if limit is not None and skip + limit <= _TOPK_LIMIT:
        if limit == 0:
            return catalog.limit(0).withColumn("position", F.lit(0).cast("long"))
        top = catalog.orderBy(*order).offset(skip).limit(limit) if skip else catalog.orderBy(*order).limit(limit)
        return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    ranked = with_global_rank(catalog, order, "_rank")
    cond = F.col("_rank") > skip
    if limit is not None:
        cond = cond & (F.col("_rank") <= skip + limit)
    return ranked.where(cond).withColumn("position", (F.col("_rank") - skip).cast("long")).drop("_rank")
