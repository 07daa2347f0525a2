"""Find and remove benchmark passages in training documents.

The benchmark's windows of ``window`` normalised words are hashed and sent to every task as a
sorted array. Each document is hashed once, its windows are looked up, and every hit is
verified against the window's words. Benchmarks of more than ``block_rows`` windows are
scanned in several passes with that many windows each, so what is broadcast stays bounded.

Defined results: null and empty texts have no words and no hits; a benchmark item of fewer words
than a window is a single shorter window, one without words is ignored; items that repeat an id
count once, items with a null id mark words but are not listed; repeated documents are
each judged; an empty benchmark hits nothing. Added columns replace others of the same name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strumline.llm.words import Words, texts
from strumline.session import cut_lineage, ship_package

WINDOW_WORDS = 10
BLOCK_ROWS = 2_000_000

_WINDOWS = "hash long, size int, phrase binary, item string"
_FOUND = "n_words long, starts array<int>, ends array<int>, items array<string>"


def benchmark_windows(benchmark: DataFrame, window: int, text: str, item: str) -> DataFrame:
    """One row per distinct window and item: its hash, word count, words and item id."""

    def cut(batches):
        for batch in batches:
            out: dict[str, list] = {"hash": [], "size": [], "phrase": [], "item": []}
            for name, raw in zip(batch.column("item").to_pylist(), texts(batch.column("text"))):
                words = Words(raw)
                size = min(window, len(words))
                for i, h in enumerate(words.runs(size).astype(np.int64).tolist() if size else []):
                    for column, value in zip(out.values(), (h, size, words.phrase(i, size), name)):
                        column.append(value)
            kinds = (pa.int64(), pa.int32(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out.values(), kinds)], list(out))

    items = benchmark.select(F.col(text).cast("string").alias("text"), F.col(item).cast("string").alias("item"))
    return items.mapInArrow(cut, _WINDOWS).distinct()


class _Lookup:
    """Windows of one block by hash, with a bit table that rules out nearly all others."""

    def __init__(self, table: pa.Table):
        hashes = table.column("hash").to_numpy().astype(np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        sizes = table.column("size").to_numpy()
        self.sizes = np.unique(sizes).tolist()
        self.phrases = table.column("phrase").take(pa.array(order)).to_pylist()
        self.items = table.column("item").take(pa.array(order)).to_pylist()
        bits = max(16, len(hashes).bit_length() + 6)
        self.shift = np.uint64(64 - bits)
        self.table = np.zeros(1 << bits, dtype=bool)
        self.table[self.hashes >> self.shift] = True

    def scan(self, words: Words) -> tuple[list[int], list[int], set[str]]:
        starts, ends, items = [], [], set()
        for size in self.sizes:
            runs = words.runs(size)
            maybe = np.flatnonzero(self.table[runs >> self.shift])
            if not len(maybe):
                continue
            low = np.searchsorted(self.hashes, runs[maybe], "left")
            high = np.searchsorted(self.hashes, runs[maybe], "right")
            for at, a, b in zip(maybe.tolist(), low.tolist(), high.tolist()):
                if a == b:
                    continue
                phrase = words.phrase(at, size)
                same = [k for k in range(a, b) if self.phrases[k] == phrase]
                if same:
                    items.update(self.items[k] for k in same if self.items[k] is not None)
                    if starts and starts[-1] <= at <= ends[-1]:
                        ends[-1] = max(ends[-1], at + size)
                    else:
                        starts.append(at)
                        ends.append(at + size)
        return starts, ends, items


def _scanner(block):
    """An Arrow function from texts to their word count and hits within one broadcast block."""

    @F.arrow_udf(_FOUND)
    def scan(column: pa.Array) -> pa.Array:
        lookup = getattr(block, "lookup", None)
        if lookup is None:
            lookup = block.lookup = _Lookup(block.value)
        counts, found = [], ([], [], [])
        for raw in texts(column):
            words = Words(raw)
            counts.append(len(words))
            starts, ends, items = lookup.scan(words)
            for column_, value in zip(found, (starts, ends, sorted(items))):
                column_.append(value)
        kinds = (pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.string()))
        arrays = [pa.array(counts, pa.int64()), *(pa.array(v, k) for v, k in zip(found, kinds))]
        return pa.StructArray.from_arrays(arrays, ["n_words", "starts", "ends", "items"])

    return scan


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_rows: int = BLOCK_ROWS,
    text: str = "text",
    item: str = "item_id",
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (disjoint, in words, end excluded), ``n_hit`` and
    ``items`` (ids of the benchmark items with a window in the text)."""
    spark = docs.sparkSession
    ship_package(spark)
    windows = cut_lineage(benchmark_windows(benchmark, window, text, item))
    total = windows.count()
    blocks = max(1, -(-total // block_rows))
    found = docs.drop("n_words", "hit_spans", "n_hit", "items")
    names = []
    for k in range(blocks):
        block = windows.where(F.pmod(F.xxhash64("hash"), F.lit(blocks)) == k)
        names.append(f"_found{k}")
        found = found.withColumn(names[-1], _scanner(spark.sparkContext.broadcast(block.toArrow()))(F.col(text)))
    spans = F.concat(
        *(F.arrays_zip(F.col(n)["starts"].alias("starts"), F.col(n)["ends"].alias("ends")) for n in names)
    )
    # Spans sorted by start count from where the furthest earlier one ended.
    merged = F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("n")),
        lambda s, x: F.struct(
            F.greatest(s["reach"], x["ends"]).alias("reach"),
            (s["n"] + F.greatest(x["ends"] - F.greatest(s["reach"], x["starts"]), F.lit(0))).alias("n"),
        ),
    )
    return found.withColumns(
        {
            "n_words": F.col(names[0])["n_words"],
            "hit_spans": F.array_sort(spans),
            "n_hit": merged["n"],
            "items": F.array_distinct(F.concat(*(F.col(n)["items"] for n in names))),
        }
    ).drop(*names)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that contain a benchmark window."""
    found = find_benchmark_passages(docs, benchmark, **options)
    return found.where(F.col("n_hit") == 0).select(*docs.columns)


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with every hit word, and what stands between hit words, cut from the text."""
    found = find_benchmark_passages(docs, benchmark, text=text, **options)

    @F.arrow_udf("string")
    def cut(column: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for raw, hits in zip(texts(column), spans.to_pylist()):
            keep, words = np.ones(len(raw), dtype=bool), Words(raw)
            for hit in hits:
                keep[words.starts[hit["starts"]] : words.ends[hit["ends"] - 1]] = False
            out.append(raw[keep].tobytes().decode("utf-8"))
        return pa.array(out, pa.string())

    cleaned = F.when(F.col("n_hit") > 0, cut(F.col(text), F.col("hit_spans"))).otherwise(F.col(text))
    return found.withColumn(text, cleaned).select(*docs.columns)
