"""Dataset jobs: curation, splits, data versions, the linear head, evaluation and
catalog audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strumline.functions.paths import extract_source_id
from strumline.operators import datasets as ds
from strumline.operators.clusters import connected_components
from strumline.session import cut_lineage, scratch_path
from strumline.sources.tables import read_table


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_catalog")


def curate_images(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One catalog row per content hash, with copy counts and label conflicts, stored in ``out``,
    a new folder."""
    path = out or scratch_path(spark, "curated")
    ds.curate(_catalog(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def split_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable train/val/test assignment of the conflict-free curated images."""
    return ds.splits(ds.curate(_catalog(spark, data_dir)))


def export_splits(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The split manifest. ``out``, a new folder, gets a CSV manifest per split
    (``part=<split>/``) of image_url, label and split."""
    manifest = cut_lineage(split_manifest(spark, data_dir))
    rows = manifest.select("image_url", "label", "split", F.col("split").alias("part"))
    rows.hint("rebalance", "part").write.partitionBy("part").option("header", "true").csv(out or scratch_path(spark, "splits"))
    return manifest


def dataset_changes(spark: SparkSession, data_dir: str, since: str = "2024-03-01T00:00:00Z") -> DataFrame:
    """Images that the catalog rows ingested from ``since`` on add to the split manifests, or
    remove from them by contradicting a label."""
    catalog = _catalog(spark, data_dir)
    before = catalog.where(F.col("ingested_at") < F.lit(since).cast("timestamp"))
    return ds.manifest_changes(ds.splits(ds.curate(before)), ds.splits(ds.curate(catalog)))


def dataset_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-independent fingerprint of the split manifests, per split and overall."""
    return ds.fingerprint(split_manifest(spark, data_dir))


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and shares within each split."""
    return ds.class_balance(split_manifest(spark, data_dir))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_features")


def train_head(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fit the classifier's final linear layer on the training features. ``out``, a new folder,
    gets the weights with the version of the data they were fitted on."""
    train = cut_lineage(ds.head_training_rows(_features(spark, data_dir)))
    weights = spark.createDataFrame(ds.head_weights(ds.fit_head(train)), "term string, weight double")
    stored = weights.withColumn("data_version", F.lit(ds.data_version(train)))
    stored.write.parquet(out or scratch_path(spark, "head"))
    return weights


def track_training_runs(
    spark: SparkSession, data_dir: str, penalties: Sequence[float] = (0.0005, 0.005, 0.05, 0.5), out: str | None = None
) -> DataFrame:
    """Train the head with each penalty and compare the runs on the validation split. ``out``, a
    new folder, gets every run with its precision, recall and confusion counts."""
    features = _features(spark, data_dir)
    train = cut_lineage(ds.head_training_rows(features))
    val = cut_lineage(ds.head_training_rows(features, split="val"))
    path = out or scratch_path(spark, "training-runs")
    ds.training_runs(train, val, penalties).write.parquet(path)
    columns = ["penalty", "train_rows", "val_rows", "val_log_loss", "val_accuracy", "best", "data_version"]
    return spark.read.parquet(path).select(columns)


def predict_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the trained head on the val and test images' features."""
    features = _features(spark, data_dir)
    model = ds.fit_head(ds.head_training_rows(features))
    return ds.apply_head(model, ds.heldout_rows(features))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.labelled_scores(read_table(spark, data_dir, "eval_scores"), _features(spark, data_dir))


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evaluation run and class: accuracy, precision, recall and log loss."""
    return ds.evaluation(_labelled(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evaluation run: true label against predicted class counts."""
    return ds.confusion(_labelled(spark, data_dir))


def calibrate_confidence(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per evaluation run: how well the model's confidence matches its accuracy, and the temperature that
    corrects it. The runs are stored in ``out``, a new folder."""
    path = out or scratch_path(spark, "calibration")
    ds.calibration(_labelled(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def compare_eval_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evaluation run: the images it fixed and broke against the run before it."""
    return ds.run_changes(read_table(spark, data_dir, "eval_scores"), _labelled(spark, data_dir))


def duplicate_images_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pictures (by hash) catalogued under two or more sources."""
    rows = _catalog(spark, data_dir).where(F.col("image_hash").isNotNull())
    return (
        rows.groupBy("image_hash")
        .agg(F.array_sort(F.collect_set("source")).alias("sources"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("sources") >= 2)
    )


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashes whose copies carry different labels across the catalog and the features."""
    cat = _catalog(spark, data_dir).select("image_hash", "label", F.lit("c").alias("t"))
    feat = _features(spark, data_dir).select("image_hash", "label", F.lit("f").alias("t"))
    both = cat.unionByName(feat).where(F.col("image_hash").isNotNull() & F.col("label").isNotNull()).distinct()
    return (
        both.groupBy("image_hash")
        .agg(
            F.array_sort(F.collect_set(F.when(F.col("t") == "c", F.col("label")))).alias("catalog_labels"),
            F.array_sort(F.collect_set(F.when(F.col("t") == "f", F.col("label")))).alias("feature_labels"),
            F.count_distinct("label").alias("_n"),
        )
        .where(F.col("_n") > 1)
        .drop("_n")
    )


def source_id_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-photo rows whose stored source id differs from the id in their file name."""
    rows = _catalog(spark, data_dir).where(F.col("source") == "UNSPLASH")
    rows = rows.withColumn("extracted", extract_source_id("original_filename"))
    return rows.where(F.col("source_id").isNull() | (F.col("source_id") != F.col("extracted"))).select(
        "id", "original_filename", "source_id", "extracted"
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows and candidates linked through a shared id, source key or hash."""
    cat = _catalog(spark, data_dir).select(
        F.lit(0).alias("k"), F.lit("catalog").alias("kind"), F.col("id").alias("key"), "internal_id", "source", "source_id", "image_hash"
    )
    cand = read_table(spark, data_dir, "ingest_candidates").select(
        F.lit(1).alias("k"), F.lit("candidate").alias("kind"), F.col("seq").alias("key"), "internal_id", "source", "source_id", "image_hash"
    )
    recs = cat.unionByName(cand).withColumn("node", F.struct("k", "key"))
    attrs = F.array(
        F.when(F.col("internal_id").isNotNull(), F.concat(F.lit("i:"), "internal_id")),
        F.when(F.col("source_id").isNotNull(), F.concat(F.lit("k:"), F.to_json(F.struct("source", "source_id")))),
        F.when(F.col("image_hash").isNotNull(), F.concat(F.lit("h:"), "image_hash")),
    )
    edges = recs.select("node", F.explode(F.array_compact(attrs)).alias("attr"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = comp.join(sizes, "component").where(F.col("cluster_size") >= 2)
    kinds = F.when(F.col("node.k") == 0, "catalog").otherwise("candidate")
    ckinds = F.when(F.col("component.k") == 0, "catalog").otherwise("candidate")
    return out.select(
        kinds.alias("kind"),
        F.col("node.key").cast("long").alias("record_key"),
        ckinds.alias("cluster_kind"),
        F.col("component.key").cast("long").alias("cluster_key"),
        "cluster_size",
    )


def review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training images whose label is missing, conflicting or contradicted by the most similar images."""
    return ds.label_reviews(read_table(spark, data_dir, "image_features"))
