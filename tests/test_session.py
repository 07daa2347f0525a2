"""What stored steps leave behind on disk."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from strumline.session import cut_lineage


def shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {p.name for folder in disk.localDirsString() for p in Path(folder).rglob("shuffle_*")}


def test_a_stored_step_leaves_no_shuffle_files(spark):
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    assert counts.count() == 7
    before = shuffle_files(spark)
    stored = cut_lineage(counts)
    for _ in range(100):  # Spark removes them in the background
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert stored.count() == counts.count() == 7  # the frame itself can still run
