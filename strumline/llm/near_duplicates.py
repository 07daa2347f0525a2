"""Near-duplicate documents by order MinHash and banded alignment.

A sketch of a text takes, for each of ``n_sketches`` hash functions, the two smallest of its
five-word shingles, each labelled with how often it occurred before, and keeps them in text
order. Texts that share many shingles in the same order are likely to share a sketch.
Candidates are verified by aligning their words within a band that no alignment good enough
can leave: the aligned words must be at least ``similarity`` of the longer text's.

Before that, the texts' lengths and a 512-bit parity signature of their words rule out pairs that
differ in too many words, such as texts that only share a passage.

Texts that share a sketch form a bucket. Its texts are first compared with one of them, then with
others, and those that match become one component. Only buckets that still hold several
components are compared in full, between components, so groups of copies never expand into all their pairs
and no link between different groups is lost.

Defined results: exact copies always share a class; a null text is a class of its own; texts
without words match exact copies only; texts of fewer than five words match texts of the same
words; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strumline.llm.common import with_size_hint
from strumline.llm.words import Words, mix, texts
from strumline.operators.clusters import linked_components
from strumline.session import cut_lineage, ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 60

_PARITIES = [f"q{i}" for i in range(8)]  # columns of 64 bits
_CELLS = 1 << 20  # hash values held at a time while a sketch is made


def _labelled(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by the number of equal ones before them."""
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    first = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    if first.all():
        return shingles
    at = np.arange(len(ranked))
    count = np.empty(len(ranked), dtype=np.uint64)
    count[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return np.where(count > 0, mix(shingles + count * np.uint64(0x9E3779B97F4A7C15)), shingles)


def order_minhash(words: Words, n_sketches: int) -> np.ndarray:
    """One key per hash function, from the two smallest labelled shingles in text order."""
    if not len(words):
        return np.zeros(0, dtype=np.int64)
    labelled = _labelled(words.runs(min(SHINGLE_WORDS, len(words))))
    seeds = mix(np.arange(1, n_sketches + 1, dtype=np.uint64)) | np.uint64(1)
    keys, step = [], max(1, _CELLS // len(labelled))
    for k in range(0, n_sketches, step):
        some = seeds[k : k + step]
        values, rows = labelled[None, :] * some[:, None], np.arange(len(some))
        one = values.argmin(axis=1)
        values[rows, one] = np.iinfo(np.uint64).max
        two = values.argmin(axis=1)
        early, late = labelled[np.minimum(one, two)], labelled[np.maximum(one, two)]
        keys.append(mix(mix(early + some) + late))
    return np.concatenate(keys).astype(np.int64)


def parity_signature(words: Words) -> np.ndarray:
    """512 bits as a row of numbers: whether the number of words in each hash bucket is odd.
    Two signatures differ in at most as many bits as words are left over when the texts align."""
    odd = np.bincount((words.hashes & np.uint64(511)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)[None, :]


def aligned_words(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Words that align in order, where no two aligned positions are further apart than ``band``
    (a little more is allowed). One bit per word of ``a`` holds a row of the alignment matrix."""

    def shared(x: np.ndarray, y: np.ndarray) -> int:
        n = min(len(x), len(y))
        differ = x[:n] != y[:n]
        return int(differ.argmax()) if differ.any() else n

    head = shared(a, b)
    a, b = a[head:], b[head:]
    tail = shared(a[::-1], b[::-1])
    left, right = a[: len(a) - tail].tolist(), b[: len(b) - tail].tolist()
    total, open_bits, low, high = head + tail, 0, 0, 0
    step = max(64, band)
    for row in range(0, len(right), step):
        new_low, new_high = max(0, row - band), min(len(left), row + step + band)
        gone = max(0, new_low - low)  # columns that the band has left
        total += gone - (open_bits & ((1 << gone) - 1)).bit_count()
        open_bits >>= gone
        open_bits |= ((1 << (new_high - high)) - 1) << (high - new_low)
        low, high = new_low, new_high
        full, at = (1 << (high - low)) - 1, {}
        for k, word in enumerate(left[low:high]):
            at[word] = at.get(word, 0) | (1 << k)
        for word in right[row : row + step]:
            if word in at:
                hit = open_bits & at[word]
                open_bits = ((open_bits + hit) | (open_bits - hit)) & full
    return total + (high - low) - open_bits.bit_count()


def _sketcher(n_sketches: int):
    @F.arrow_udf(", ".join(["n int", *(f"{q} long" for q in _PARITIES), "keys array<long>"]))
    def sketch(column: pa.Array) -> pa.Array:
        counts, keys, parities = [], [], [np.zeros((0, len(_PARITIES)), np.int64)]
        for raw in texts(column):
            words = Words(raw)
            counts.append(len(words))
            keys.append(order_minhash(words, n_sketches))
            parities.append(parity_signature(words))
        ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        flat = np.concatenate([*keys, np.zeros(0, np.int64)])
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
        parity = [pa.array(q) for q in np.concatenate(parities).T]
        return pa.StructArray.from_arrays([pa.array(counts, pa.int32()), *parity, lists], ["n", *_PARITIES, "keys"])

    return sketch


@F.arrow_udf(T.BinaryType())
def _encoded(column: pa.Array) -> pa.Array:
    """The words as 32-bit hashes, all that an alignment needs."""
    return pa.array([(Words(raw).hashes >> np.uint64(32)).astype(np.uint32).tobytes() for raw in texts(column)], pa.binary())


def _matcher(similarity: float):
    @F.arrow_udf("boolean")
    def match(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint32) for v in (a, b))
            longer = max(len(x), len(y))
            out.append(aligned_words(x, y, int((1 - similarity) * longer) + 1) >= similarity * longer)
        return pa.array(out, pa.bool_())

    return match


def _possible(similarity: float) -> Column:
    """Whether texts a and b can align in ``similarity`` of the longer one's words."""
    longer = F.greatest("n_a", "n_b")
    differ = reduce(Column.__add__, (F.bit_count(F.col(f"{q}_a").bitwiseXOR(F.col(f"{q}_b"))) for q in _PARITIES))
    return (F.least("n_a", "n_b") >= similarity * longer) & (differ <= F.col("n_a") + F.col("n_b") - 2 * similarity * longer + 1e-6)


def _grouped(docs: DataFrame, text: str, key: str, similarity: float = SIMILARITY, n_sketches: int = SKETCHES) -> DataFrame:
    """One row per document: ``key``, ``text_md5`` and ``_group``, a name that its class shares."""
    ship_package(docs.sparkSession)
    digest = F.unhex(F.md5(F.col(text)))
    members = docs.select(F.col(key), digest.alias("text_md5"))

    # Each distinct text is a node; its sketches are its postings.
    sketched = docs.where(F.col(text).isNotNull()).select(digest.alias("text_md5"), _sketcher(n_sketches)(F.col(text)).alias("s"))
    nodes = cut_lineage(sketched.groupBy("text_md5").agg(F.first("s").alias("s")).withColumn("id", F.monotonically_increasing_id()))
    postings = nodes.select("id", F.explode("s.keys").alias("key")).repartition("key")
    heads = postings.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    shared = cut_lineage(postings.join(heads.select("key"), "key"))

    candidates = nodes.join(shared.select("id").distinct(), "id", "left_semi")
    candidates = with_size_hint(cut_lineage(candidates.select("text_md5", "id", "s.n", *(f"s.{q}" for q in _PARITIES))))
    facts = lambda side: candidates.select(F.col("id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("n", *_PARITIES)))
    encoded = (
        docs.select(digest.alias("text_md5"), F.col(text).alias("_text"))
        .join(candidates.select("text_md5", "id"), "text_md5")
        .dropDuplicates(["id"])
        .select("id", _encoded(F.col("_text")).alias("words"))
    )
    encoded = cut_lineage(encoded)

    def verified(pairs: DataFrame) -> DataFrame:
        side = lambda c: encoded.select(F.col("id").alias(c), F.col("words").alias(f"w{c}"))
        both = pairs.join(side("a"), "a").join(side("b"), "b")
        return cut_lineage(both.withColumn("same", _matcher(similarity)(F.col("wa"), F.col("wb"))).select("a", "b", "same"))

    def fits(pairs: DataFrame) -> DataFrame:
        return pairs.distinct().join(facts("a"), "a").join(facts("b"), "b").where(_possible(similarity)).select("a", "b")

    # Compare each bucket with one of its texts, and drop buckets that became one component.
    # Repeat with other texts for as long as that mostly finds links.
    compared, components, turn = None, None, 0
    labelled = shared.select("key", "id", F.col("id").alias("component"))
    while True:
        centre = F.min_by(F.struct("id", "component"), F.xxhash64("id", F.lit(turn))).alias("centre")
        pairs = labelled.join(labelled.groupBy("key").agg(centre), "key").where("component != centre.component")
        pairs = fits(pairs.select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")))
        found = verified(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"))
        compared = found if compared is None else compared.unionByName(found)
        components = linked_components(compared.where("same").select("a", "b"))
        labelled = shared.join(components, F.col("id") == F.col("node"), "left").select(
            "key", "id", F.coalesce("component", "id").alias("component")
        )
        mixed = labelled.groupBy("key").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).where("_a < _b")
        labelled = cut_lineage(labelled.join(mixed.select("key"), "key", "left_semi"))
        tried, linked = found.agg(F.count(F.lit(1)), F.count_if("same")).first()
        turn += 1
        if 2 * linked <= tried:
            break

    # What is left: the texts of different components in a bucket.
    groups = labelled.select("key", "component").distinct()
    member = lambda side: labelled.select("key", F.col("component").alias(f"c{side}"), F.col("id").alias(side)).join(facts(side), side)
    across = (
        groups.withColumnRenamed("component", "ca")
        .join(groups.withColumnRenamed("component", "cb"), "key")
        .where("ca < cb")
        .join(member("a"), ["key", "ca"])
        .join(member("b"), ["key", "cb"])
        .where(_possible(similarity))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    more = verified(across.join(compared, ["a", "b"], "left_anti"))
    components = linked_components(compared.unionByName(more).where("same").select("a", "b"))

    # Back to documents: a text outside every component is a class with its copies.
    named = nodes.join(components, F.col("id") == F.col("node")).select("text_md5", "component")
    group = F.coalesce(F.col("component").cast("string"), F.hex("text_md5"), F.concat(F.lit("null "), F.col(key)), F.lit("null"))
    return cut_lineage(members.join(named, "text_md5", "left").select(key, "text_md5", group.alias("_group")))


def near_duplicate_classes(docs: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """One row per document: ``key``, ``text_md5`` and ``class_id``, the smallest key of its class."""
    grouped = _grouped(docs, text, key, **options)
    smallest = grouped.groupBy("_group").agg(F.min(key).alias("class_id"))
    return grouped.join(smallest, "_group").drop("_group")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest key. Documents of different
    classes stay, also if they have the same key or none."""
    first = _grouped(docs, text, key, **options).groupBy("_group").agg(F.min(F.struct(F.col(key).alias("k"), "text_md5")).alias("x"))
    first = first.select("_group", F.col("x.k").alias("_k"), F.col("x.text_md5").alias("_md5"))
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("k"), F.unhex(F.md5(F.col(text))).alias("md5"))
    kept = rows.join(first, F.col("k").eqNullSafe(F.col("_k")) & F.col("md5").eqNullSafe(F.col("_md5")))
    return kept.dropDuplicates(["_group"]).select("row.*")
