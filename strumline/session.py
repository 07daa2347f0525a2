"""Session helpers shared by every job."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


_SHIPPED: set[str] = set()
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers (once per application).

    Jobs with pandas UDFs or ``mapInPandas`` run package code on executors; when the
    package is not installed there, a zip of it is added with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = Path(__file__).resolve().parent
    staging = tempfile.mkdtemp(prefix="strumline-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "strumline"), "zip", root_dir=pkg_dir.parent, base_dir=pkg_dir.name)
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Prepare a session for these jobs.

    * UTC time zone: every timestamp rule here is defined in UTC.
    * No constraint propagation: the validators build wide CASE/array expressions, and
      inferring constraints from them made planning take seconds per query while
      adding no useful filter.
    * JSON objects that repeat a name keep its last value instead of being malformed.
    * The package is shipped to the Python workers.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.constraintPropagation.enabled", "true") != "false":
        spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys") != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    ship_package(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job state.

    A cluster names it in ``spark.checkpoint.dir`` (or ``setCheckpointDir``). Only a
    local-mode session without that setting gets a fresh private folder, because a
    machine-local folder would not survive the loss of an executor on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster job needs a shared folder for checkpoints"
            )
        configured = tempfile.mkdtemp(prefix="strumline-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for tables a job writes for itself."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return the re-read frame.

    Spark removes the shuffle files of this step once it is stored, since nothing reads them again.
    Those of other frames, which may run more than once, stay.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        step = df.select("*")  # a frame takes the setting when it is made
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)
    return step.checkpoint(eager=True)
