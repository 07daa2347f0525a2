"""Global 1-based ranks without funnelling the rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single task. Here
rows are range-partitioned and sorted by the ordering key, numbered inside each
partition, and shifted by the row counts of the partitions before them. Only the
per-partition counts (one row per partition, a bound set by the partition count) are
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strumline.session import cut_lineage

_POS_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def with_global_rank(df: DataFrame, order, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row under ``order``.

    ``order`` is a column name or a list of sort Columns (e.g. ``F.desc("ts")``); it must
    be a total order for the ranks to be reproducible.
    """
    order = [order] if isinstance(order, str) else list(order)
    staged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_rowpos", F.monotonically_increasing_id())
    )
    # Freeze the positions: a recomputed shuffle must not renumber rows.
    staged = cut_lineage(staged)
    staged = staged.withColumn("_part", F.shiftright("_rowpos", _POS_BITS)).withColumn(
        "_local", F.col("_rowpos").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    )
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        staged.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.col("_local") + F.col("_offset") + 1)
        .drop("_rowpos", "_part", "_local", "_offset")
    )
