"""Link documents whose word shingles have a Jaccard similarity of at least ``percent`` / 100.

The join is exact. It narrows down the pairs in three steps:

* Shingles are ordered by rarity. Two sets that link share one of the first few of each, so only
  these are shuffled. Texts that share one form a bucket.
* Small buckets are compared in full; in larger ones, each text with one of them. Buckets that
  become one component are done. Parity signatures bound from below in how many shingles two texts
  differ, so few pairs have to be read.
* What is left is partitioned into groups of texts that share buckets. A token-group matrix holds
  the union of each group's shingles, and how many of its texts have each. It bounds a text's
  overlap with all others of its group: shingles that nobody else has can't be shared. Only texts
  whose bound allows a link are opened, first against the text with the fewest shingles of its own,
  then, where components still meet in a bucket, against each other if both bounds allow it.

So groups of near copies never expand into all their pairs, and no link between components is lost.
Rarity is the count of one of 262,144 hash buckets; any fixed order gives the same result.

Defined results: texts of fewer than ``SHINGLE_WORDS`` words have one shingle, all their words;
null texts and texts without words have none and link with nothing; rows that repeat a key are
separate documents; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strumline.llm.common import with_size_hint
from strumline.llm.words import IS_PRINTED, Words, texts
from strumline.operators.clusters import linked_components
from strumline.session import cut_lineage, ship_package

SHINGLE_WORDS = 5
PERCENT = 80

_BUCKETS = 1 << 18
_HELD = 1 << 20  # shingles that a task holds before it counts them
_SMALL = 8  # texts in a bucket whose pairs are all compared
_PARITIES = [f"q{i}" for i in range(8)]  # columns of 64 bits


def _shingles(raw: np.ndarray) -> np.ndarray:
    words = Words(raw, IS_PRINTED)
    return words.runs(min(SHINGLE_WORDS, len(words))) if len(words) else np.zeros(0, np.uint64)


def _bucket_counts(docs: DataFrame, text: str) -> np.ndarray:
    """How many shingles of the corpus fall in each hash bucket."""

    def count(batches):
        held, size = [], 0

        def counted():
            found = np.bincount((np.concatenate(held) & np.uint64(_BUCKETS - 1)).astype(np.int64), minlength=_BUCKETS)
            some = np.flatnonzero(found)
            return pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["bucket", "n"])

        for batch in batches:
            for raw in texts(batch.column(0)):
                held.append(_shingles(raw))
                size += len(held[-1])
                if size > _HELD:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    found = docs.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_BUCKETS, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def _prefixes(counts, percent: int):
    """An Arrow function from texts to the number of their shingles, whether that number is odd in each
    of 512 hash buckets, and the rarest ones, at least one of which every linked text shares."""

    @F.arrow_udf(", ".join(["n int", *(f"{q} long" for q in _PARITIES), "rarest array<long>"]))
    def prefix(column: pa.Array) -> pa.Array:
        sizes, odd, rarest = [], [], [np.zeros(0, np.uint64)]
        for raw in texts(column):
            own = np.unique(_shingles(raw))
            n = len(own)
            length = n + percent * -n // 100 + 1 if n else 0
            common = counts.value[(own & np.uint64(_BUCKETS - 1)).astype(np.int64)]
            sizes.append(n)
            odd.append(np.bincount((own >> np.uint64(55)).astype(np.int64), minlength=512) & 1)
            rarest.append(own[np.lexsort((own, common))[:length]])
        ends = pa.array(np.cumsum([len(r) for r in rarest]).astype(np.int32))
        lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(rarest).astype(np.int64)))
        parities = np.packbits(np.array(odd, np.uint8).reshape(-1, 512), axis=1).view(np.int64)
        columns = [pa.array(sizes, pa.int32()), *(pa.array(q) for q in parities.T), lists]
        return pa.StructArray.from_arrays(columns, ["n", *_PARITIES, "rarest"])

    return prefix


@F.arrow_udf(T.BinaryType())
def _whole_set(column: pa.Array) -> pa.Array:
    return pa.array([np.unique(_shingles(raw)).tobytes() for raw in texts(column)], pa.binary())


@F.arrow_udf(T.ArrayType(T.LongType()))
def _listed(column: pa.Array) -> pa.Array:
    return pa.array([np.frombuffer(v.as_buffer(), np.int64) for v in column], pa.list_(pa.int64()))


@F.arrow_udf(T.IntegerType())
def _common(left: pa.Array, right: pa.Array) -> pa.Array:
    sets = (tuple(np.frombuffer(v.as_buffer(), np.uint64) for v in pair) for pair in zip(left, right))
    return pa.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in sets], pa.int32())


def _own_shingles(buckets: DataFrame, sets_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """For each text, how many of its shingles no other text of its group has (``own``)."""
    heads = buckets.groupBy("key").agg(F.min("id").alias("a"))
    groups = linked_components(buckets.join(heads, "key").select("a", F.col("id").alias("b")))
    groups = cut_lineage(groups.select(F.col("node").alias("id"), F.col("component").alias("group")))
    members = sets_of(groups.select("id")).join(with_size_hint(groups), "id")
    matrix = members.select("group", "id", F.explode(_listed("shingles")).alias("token")).groupBy("group", "token")
    single = matrix.agg(F.count(F.lit(1)).alias("texts"), F.min("id").alias("id")).where("texts = 1")
    return single.groupBy("id").agg(F.count(F.lit(1)).alias("own"))


def _linked_texts(nodes: DataFrame, docs: DataFrame, text: str, percent: int) -> DataFrame:
    """The components (node, component) of distinct texts, given by id, number and rarest shingles."""
    postings = nodes.select("id", F.explode("rarest").alias("key")).repartition("key")
    buckets = cut_lineage(postings.join(postings.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"), "key"))
    facts = nodes.join(buckets.select("id").distinct(), "id", "left_semi").select("id", "n", *_PARITIES)
    facts = with_size_hint(cut_lineage(facts))

    def sets_of(ids: DataFrame) -> DataFrame:
        """The whole shingle sets of these texts, read from one copy of each."""
        wanted = with_size_hint(cut_lineage(nodes.select("id", "md5").join(ids, "id")))
        sources = docs.select(F.unhex(F.md5(F.col(text))).alias("md5"), F.col(text).alias("_text")).join(wanted, "md5")
        return cut_lineage(sources.dropDuplicates(["id"]).select("id", _whole_set("_text").alias("shingles")))

    def enough(common: Column, n: Column) -> Column:
        """Whether two texts of ``n`` shingles in total link if they share ``common``."""
        return (100 + percent) * common >= percent * n

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that may be similar, with the verdict on their whole sets."""
        fact = lambda c: facts.select(F.col("id").alias(c), *(F.col(x).alias(f"{x}_{c}") for x in ("n", *_PARITIES)))
        both = pairs.distinct().join(fact("a"), "a").join(fact("b"), "b").withColumn("n", F.col("n_a") + F.col("n_b"))
        differ = reduce(Column.__add__, (F.bit_count(F.col(f"{q}_a").bitwiseXOR(F.col(f"{q}_b"))) for q in _PARITIES))
        both = both.where(enough(F.least("n_a", "n_b"), F.col("n")) & enough((F.col("n") - differ) / 2, F.col("n"))).select("a", "b", "n")
        both = cut_lineage(both)
        ids = both.select(F.col("a").alias("id")).unionByName(both.select(F.col("b").alias("id"))).distinct()
        needed = sets_of(ids)
        side = lambda c: needed.select(F.col("id").alias(c), F.col("shingles").alias(f"s_{c}"))
        both = both.join(side("a"), "a").join(side("b"), "b")
        return cut_lineage(both.select("a", "b", enough(_common("s_a", "s_b"), F.col("n")).alias("linked")))

    pair = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))

    def with_centre(rows: DataFrame, rank: Column) -> DataFrame:
        """Each text of a bucket with the bucket's first by ``rank``."""
        centre = rows.groupBy("key").agg(F.min_by("id", rank).alias("centre"))
        return rows.select("key", "id").join(centre, "key").where("id != centre").select(*pair("id", "centre"))

    def still_mixed(compared: DataFrame) -> DataFrame:
        """The large buckets that hold several components."""
        components = linked_components(compared.where("linked").select("a", "b"))
        labelled = large.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
        mixed = labelled.groupBy("key").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).where("_a < _b")
        return cut_lineage(labelled.join(mixed.select("key"), "key", "left_semi"))

    small, large = buckets.where(F.col("texts") <= _SMALL), buckets.where(F.col("texts") > _SMALL)
    within = small.select("key", F.col("id").alias("a")).join(small.select("key", F.col("id").alias("b")), "key").where("a < b").select("a", "b")
    compared = verified(within.unionByName(with_centre(large, F.xxhash64("id"))))
    left = still_mixed(compared)
    if left.limit(1).count():
        own = _own_shingles(left, sets_of).join(nodes.select("id", "n"), "id", "right").withColumn("own", F.coalesce("own", F.lit(0)))
        own = own.join(left.select("id").distinct(), "id", "left_semi").where((100 - percent) * F.col("n") >= 100 * F.col("own"))
        opened = with_size_hint(cut_lineage(own))
        pairs = with_centre(left.join(opened, "id"), F.struct(F.col("own") / F.col("n"), F.xxhash64("id")))
        compared = compared.unionByName(verified(pairs.join(compared, ["a", "b"], "left_anti")))

        rest = still_mixed(compared).join(opened, "id").select("key", "component", F.struct("id", "n", "own").alias("x"))
        other = rest.select("key", F.col("component").alias("_other"), F.col("x").alias("y"))
        n = F.col("x.n") + F.col("y.n")
        fits = enough(F.least("x.n", "y.n"), n) & enough((n - F.col("x.own") - F.col("y.own")) / 2, n)
        pairs = rest.join(other, "key").where((F.col("component") < F.col("_other")) & fits).select(*pair("x.id", "y.id"))
        compared = compared.unionByName(verified(pairs.join(compared, ["a", "b"], "left_anti")))
    return linked_components(compared.where("linked").select("a", "b"))


def shingle_components(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = PERCENT) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``, the smallest key that links lead to."""
    spark = docs.sparkSession
    ship_package(spark)
    counts = spark.sparkContext.broadcast(_bucket_counts(docs, text))
    md5 = F.unhex(F.md5(F.col(text)))
    rows = docs.select(F.col(key).alias("k"), md5.alias("md5"), _prefixes(counts, percent)(F.col(text)).alias("s"))
    rows = cut_lineage(rows.select("k", "md5", "s.*"))
    nodes = rows.where("n > 0").groupBy("md5").agg(
        *(F.first(c).alias(c) for c in ("n", *_PARITIES, "rarest")), F.min("k").alias("first"), F.count(F.lit(1)).alias("copies")
    )
    nodes = cut_lineage(nodes.withColumn("id", F.monotonically_increasing_id()))
    components = _linked_texts(nodes, docs, text, percent)

    found = nodes.select("id", "md5", "first", "copies").join(components.withColumnRenamed("node", "id"), "id", "left")
    found = found.where("component is not null or copies > 1").withColumn("component", F.coalesce("component", "id"))
    smallest = found.groupBy("component").agg(F.min("first").alias("component_id"))
    named = with_size_hint(cut_lineage(found.join(smallest, "component").select("md5", "component_id")))
    return rows.select("k", "md5", "n").join(named, "md5", "left").select(
        F.col("k").alias(key), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "k").alias("component_id")
    )
