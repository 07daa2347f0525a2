"""Read a real folder tree into a table, whatever its files are called.

Spark's own file readers skip files that are hidden or start with an underscore. Here executors list
the folders, one level of the tree after the other, and then read the files, so neither the driver
nor a single task sees the whole tree. Every executor must reach the folder by the same path.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strumline.session import cut_lineage

_BATCH_BYTES = 32 << 20  # of file contents that a task holds at a time
_TASK_BYTES = 256 << 20  # of files that one task reads, about

_ENTRY = "path string, is_folder boolean, length long, modified double"
_FILE = "path string, modification_time timestamp, length long, content binary"


def _listed(batches):
    for batch in batches:
        for folder in batch.column(0).to_pylist():
            rows = []
            with os.scandir(folder) as entries:
                for entry in entries:
                    if entry.is_dir(follow_symlinks=False) or entry.is_file():
                        found = entry.stat()
                        rows.append((entry.path, entry.is_dir(follow_symlinks=False), found.st_size, found.st_mtime))
            names, kinds = ("path", "is_folder", "length", "modified"), (pa.string(), pa.bool_(), pa.int64(), pa.float64())
            columns = zip(*rows) if rows else ([] for _ in names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _with_content(batches):
    rows, held = [], 0

    def full():
        kinds = (pa.string(), pa.timestamp("us", "UTC"), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["path", "modification_time", "length", "content"])

    for batch in batches:
        for path, modified in zip(batch.column("path").to_pylist(), batch.column("modified").to_pylist()):
            with open(path, "rb") as file:
                content = file.read()
            rows.append((path, datetime.fromtimestamp(modified, timezone.utc), len(content), content))
            held += len(content)
            if held >= _BATCH_BYTES:
                yield full()
                rows, held = [], 0
    if rows:
        yield full()


def read_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` at any depth, once: ``path``, ``modification_time``, ``length`` and
    ``content``. Links to files count as files; links to folders are not followed. A file that
    can't be read fails the job."""
    level = spark.createDataFrame([(folder.rstrip("/") or "/",)], "path string")
    files = None
    while True:
        entries = cut_lineage(level.mapInArrow(_listed, _ENTRY))
        found = entries.where(~F.col("is_folder")).select("path", "length", "modified")
        files = found if files is None else files.unionByName(found)
        folders = entries.where("is_folder").select("path")
        count = folders.count()
        if not count:
            break
        level = folders.repartition(min(count, spark.sparkContext.defaultParallelism * 4))
    total = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, total // _TASK_BYTES)
    return files.repartition(tasks).select("path", "modified").mapInArrow(_with_content, _FILE)
