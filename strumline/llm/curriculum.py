"""Mix sources to target weights that change over training time.

Each source has a weight schedule: straight lines between knots over training time 0 to 1.
Its integral is the source's share of the mix. A share is capped at ``max_repeats`` times the
source's size, and what is cut off is shared among the others by weight.

A source is read as an endless stream of its documents in a fixed pseudo-random order, and the
mix takes the stream's first ``target`` words. The document at stream offset ``x`` is due when
the source's cumulative demand, the integral of its schedule up to that time, reaches ``x``;
inverting the integral gives its training position. Sorting by position gives the curriculum.

Stream offsets are sums over the documents before, taken in two steps: within narrow ranges of
the pseudo-random order, then over the ranges of a source. No task holds a whole source.

Defined results: null and empty texts have size 0 and are never taken; the null source is a
source and comes last; rows that repeat in full are interchangeable; sources without words have
target 0; an empty table gives an empty result. Columns that the operator adds replace others
of the same name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strumline.llm.common import SPACED_WORD, with_size_hint
from strumline.session import cut_lineage

#: Rows that one task sorts at a time; it changes no result.
ROWS_PER_RANGE = 200_000

ADDED = ["size", "source_size", "target", "taken", "passes", "position", "order_hash"]


def rotating_weights(rank: Column) -> Column:
    """Schedule of the source at 0-based ``rank``: mean weights 1, 2, 3 in turn, rising for
    every other source and falling for the rest."""
    mean = (rank % 3 + 1).cast("double")
    first = mean * F.when(rank % 2 == 0, 0.5).otherwise(1.5)
    knot = lambda t, w: F.struct(F.lit(t).alias("t"), w.alias("w"))
    return F.array(knot(0.0, first), knot(1.0, 2 * mean - first))


def _segments(knots: Column) -> Column:
    """The straight pieces of a schedule, each with the integral ``a`` before it."""
    piece = lambda k, i: F.struct(
        k["t"].alias("t"),
        (F.get(knots, i + 1)["t"] - k["t"]).alias("dt"),
        k["w"].alias("w"),
        (F.get(knots, i + 1)["w"] - k["w"]).alias("dw"),
    )
    pieces = F.transform(F.slice(knots, 1, F.size(knots) - 1), piece)
    return F.transform(pieces, lambda p, i: p.withField("a", _area(F.slice(pieces, 1, i))))


def _area(pieces: Column) -> Column:
    return F.aggregate(pieces, F.lit(0.0), lambda a, p: a + p["dt"] * (p["w"] + p["dw"] / 2))


def source_targets(sizes: DataFrame, schedule: Callable[[Column], Column], max_repeats: float) -> DataFrame:
    """From (source, source_size), one row per source, to its target and schedule pieces."""
    # One row per source: the ranking is over sources, never over documents.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = (
        sizes.withColumn("_rank", F.row_number().over(order) - 1)
        .withColumn("_knots", schedule(F.col("_rank")))
        .withColumn("_pieces", _segments(F.col("_knots")))
        .withColumn("weight", _area(F.col("_pieces")))
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats)))
        .drop("_rank", "_knots")
    )
    ranked = cut_lineage(ranked)
    level, capped = 0.0, F.col("_cap") < 0
    while True:  # each turn caps at least one more source
        row = ranked.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(capped, F.col("_cap")).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))).alias("free"),
        ).first()
        if not row["total"] or not row["free"]:
            break
        above = max(level, (row["total"] - row["fixed"]) / row["free"])
        if above == level:
            break
        level, capped = above, F.col("_cap") < above * F.col("weight")
    return ranked.withColumn("target", F.least(F.col("_cap"), F.col("weight") * F.lit(level))).drop("_cap")


def _position(offset: Column) -> Column:
    """Training time at which the source's demand reaches ``offset`` words of its target."""
    due = F.least(offset / F.col("target"), F.lit(1.0)) * F.col("weight")
    found = F.element_at(F.filter("_pieces", lambda p: p["a"] <= due), -1)
    rest = F.greatest(due - found["a"], F.lit(0.0))
    # dt * (w u + dw u^2 / 2) = rest, solved for u in the form that also holds for dw = 0
    root = F.sqrt(F.greatest(found["w"] * found["w"] + 2 * found["dw"] * rest / found["dt"], F.lit(0.0)))
    step = F.coalesce(F.try_divide(2 * rest / found["dt"], found["w"] + root), F.lit(0.0))
    return found["t"] + found["dt"] * F.least(step, F.lit(1.0))


def mix_sources(
    docs: DataFrame,
    schedule: Callable[[Column], Column] = rotating_weights,
    max_repeats: float = 3.0,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """One row per document of (key, source) with its size, its source's size and target, the
    words the mix takes from it over all passes, and ``passes``: for each time it is read, the
    words taken and the training position. Rows are range-sorted by the position at which the
    document is first read; those that are never read come last."""
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(SPACED_WORD)), F.lit(0)).cast("long")
    sized = cut_lineage(
        docs.select(
            F.col(key).alias("_key"),
            F.col(source).alias("source"),
            size.alias("size"),
            F.xxhash64(F.col(key), F.col(text)).alias("_order"),
        )
    )
    stats = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_n"))
    stats = cut_lineage(stats)
    targets = source_targets(stats.drop("_n"), schedule, max_repeats)
    largest = stats.agg(F.max("_n")).first()[0] or 1
    bits = max(1, (largest // ROWS_PER_RANGE).bit_length() + 1)
    ranged = sized.withColumn("_range", F.shiftright("_order", 64 - bits))
    per_range = ranged.groupBy(F.col("source").alias("_s"), F.col("_range").alias("_r")).agg(F.sum("size").alias("_sum"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    starts = per_range.withColumn(
        "_start", F.coalesce(F.sum("_sum").over(before(Window.partitionBy("_s").orderBy("_r"))), F.lit(0))
    ).drop("_sum")
    targets = targets.withColumnRenamed("source", "_t")
    placed = (
        ranged.withColumn(
            "_within",
            F.coalesce(
                F.sum("size").over(before(Window.partitionBy("source", "_range").orderBy("_order", "_key", "size"))),
                F.lit(0),
            ),
        )
        .join(with_size_hint(cut_lineage(starts)), F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
        .join(with_size_hint(targets), F.col("source").eqNullSafe(F.col("_t")))
        .withColumn("_offset", F.col("_start") + F.col("_within"))
    )
    # The stream's first round(target) words: whole passes over the source, then a part of one.
    wanted = F.round("target").cast("long")
    n_passes = F.ceil(F.try_divide(wanted, F.col("source_size"))).cast("int")
    offset = lambda p: F.col("_offset") + p * F.col("source_size")
    words = lambda p: F.greatest(F.least(wanted - offset(p), F.col("size")), F.lit(0))
    one_pass = lambda p: F.struct(words(p).alias("words"), _position(offset(p)).alias("position"))
    passes = F.when(
        (F.col("size") > 0) & (n_passes > 0),
        F.filter(F.transform(F.sequence(F.lit(0), n_passes - 1), one_pass), lambda x: x["words"] > 0),
    ).otherwise(F.array())
    return (
        placed.withColumn("passes", passes)
        .withColumn("taken", F.aggregate("passes", F.lit(0).cast("long"), lambda a, p: a + p["words"]))
        .withColumn("position", F.get("passes", F.lit(0))["position"])
        .withColumnRenamed("_order", "order_hash")
        .select(F.col("_key").alias(key), "source", *ADDED)
        .orderBy(F.col("position").asc_nulls_last(), key)
    )


def curriculum(docs: DataFrame, mixed: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The training order: ``docs`` with ``position`` and ``taken``, a row for every time a
    document is read, range-sorted by position. ``taken`` is less than the document's size
    where a source's share ends inside it. Rows that repeat key and text are one document,
    read as often as all of them."""
    reads = mixed.groupBy(F.col(key).alias("_key"), "order_hash").agg(F.flatten(F.collect_list("passes")).alias("_reads"))
    once = (
        docs.drop("position", "taken")
        .withColumn("_hash", F.xxhash64(F.col(key), F.col(text)))
        .dropDuplicates([key, "_hash"])
    )
    return (
        once.join(reads, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_hash") == F.col("order_hash")))
        .withColumn("_read", F.explode("_reads"))
        .withColumns({"taken": F.col("_read")["words"], "position": F.col("_read")["position"]})
        .drop("_key", "_hash", "order_hash", "_reads", "_read")
        .orderBy("position", key)
    )
