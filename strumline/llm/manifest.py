"""Merkle manifest of a dataset: a digest for every document, source and the whole table.

A document's digest covers its fields. The digests of each group are the leaves of a tree, in key
order: every ``fan_out`` consecutive nodes become one parent, the digest of theirs, until a single
node is left. These subroots, in the order of their groups, are the leaves of one more tree, whose
top is the dataset's root. The siblings on the way from a document to the root prove that it
belongs to the dataset, without any other document.

Siblings meet by equijoins of each level with itself: a node's index and its slot in the run give
the indices of its siblings. On the way up, the node in slot zero gets the digests of its run and
emits the parent; on the way down, every node finds its siblings at slot zero, with the parent's
proof. A group of the join is one run, whatever the size of the dataset.

Defined results: nulls differ from every value; a null group comes first; rows that repeat a key
are separate leaves, ordered by their digest; a lone leaf is its group's subroot and a lone subroot
is the root; an empty table gives an empty result. Other columns are kept, but for those that have
an added column's name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strumline.llm.common import with_size_hint
from strumline.operators.ranking import with_global_rank
from strumline.session import cut_lineage

FAN_OUT = 16

_STEP = "array<struct<before:string,after:string>>"


def digest_of(*fields: Column) -> Column:
    """SHA-256 of the fields. Each is written with its length, so no two lists of values look alike."""
    written = [F.coalesce(F.concat(F.octet_length(f.cast("string")), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*written), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _levels(leaves: DataFrame, fan_out: int) -> list[tuple[DataFrame, DataFrame | None]]:
    """From the leaves to the tops of all trees: the nodes (tree, index, number of nodes in the
    tree's level, digest), and the runs (index of the first node, digests) that become parents."""
    nodes, levels = leaves, []
    first = F.col("i") - F.col("i") % fan_out
    while nodes.where("n > 1").limit(1).count():
        several = nodes.where("n > 1").select("tree", "i", "n", "digest")
        sent = several.select("tree", first.alias("first"), F.struct("i", "digest").alias("x"))
        met = sent.groupBy("tree", "first").agg(F.sort_array(F.collect_list("x")).alias("run")).withColumnRenamed("first", "i")
        runs = several.where(F.col("i") == first).drop("digest").join(met, ["tree", "i"])
        runs = cut_lineage(runs.withColumn("run", F.transform("run", lambda x: x["digest"])))
        levels.append((nodes, runs))
        up = lambda number: F.expr(f"({number} + {fan_out - 1}) div {fan_out}")
        nodes = runs.select("tree", up("i").alias("i"), up("n").alias("n"), F.sha2(F.array_join("run", ""), 256).alias("digest"))
    return [*levels, (nodes, None)]


def _proofs(levels: list[tuple[DataFrame, DataFrame | None]], tops: DataFrame, fan_out: int) -> DataFrame:
    """``subroot`` and ``proof`` for each leaf, given those of each tree's top node. A leaf's ``row``
    is kept."""
    slot = (F.col("i") % fan_out).cast("int")
    above = None
    for nodes, runs in reversed(levels):
        own = ["tree", "i", *(c for c in nodes.columns if c == "row")]
        found = nodes.where("n = 1").join(tops, "tree").select(*own, "subroot", "proof")
        if runs is not None:
            parent = above.select("tree", (F.col("i") * fan_out).alias("first"), "subroot", "proof")
            runs = runs.select("tree", F.col("i").alias("first"), "run").join(parent, ["tree", "first"])
            inner = nodes.where("n > 1").withColumn("first", F.col("i") - slot).join(runs, ["tree", "first"])
            before, after = F.slice("run", F.lit(1), slot), F.slice("run", slot + 2, F.lit(fan_out))
            step = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
            found = found.unionByName(inner.select(*own, "subroot", F.concat(F.array(step), "proof").alias("proof")))
        above = found if nodes is levels[0][0] else cut_lineage(found)
    return above


def with_proofs(leaves: DataFrame, key: str, group: str, leaf: str = "leaf", fan_out: int = FAN_OUT) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof``: for each level from the leaf to the root, the joined
    digests of the siblings before and after."""
    rows = leaves.drop("subroot", "root", "proof")
    rows = rows.select(F.struct("*").alias("row"), F.col(group).alias("g"), F.col(key).alias("k"), F.col(leaf).alias("digest"))
    ranked = cut_lineage(with_global_rank(cut_lineage(rows), ["g", "k", "digest"]).drop("k"))
    groups = with_size_hint(cut_lineage(ranked.groupBy("g").agg(F.min("rank").alias("tree"), F.count(F.lit(1)).alias("n"))))
    placed = ranked.join(groups.withColumnRenamed("g", "_g"), F.col("g").eqNullSafe(F.col("_g")))
    placed = placed.select("tree", (F.col("rank") - F.col("tree")).alias("i"), "n", "digest", "row")

    levels = _levels(placed, fan_out)
    subroots = reduce(DataFrame.unionByName, (nodes.where("n = 1").select("tree", "digest") for nodes, _ in levels))
    # Trees are numbered in the order of their groups.
    subroots = cut_lineage(with_global_rank(subroots, "tree"))
    count = subroots.count()
    upper = subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("rank") - 1).alias("i"), F.lit(count).cast("long").alias("n"), "digest")
    upper_levels = _levels(upper, fan_out)
    top_nodes = upper_levels[-1][0]
    top = top_nodes.first()
    root = F.lit(top["digest"] if top else None).cast("string")
    start = top_nodes.select("tree", F.col("digest").alias("subroot"), F.array().cast(_STEP).alias("proof"))
    ends = _proofs(upper_levels, start, fan_out).select((F.col("i") + 1).alias("rank"), "proof")
    tops = cut_lineage(subroots.join(ends, "rank").select("tree", F.col("digest").alias("subroot"), "proof"))

    return _proofs(levels, tops, fan_out).select("row.*", "subroot", root.alias("root"), "proof")
