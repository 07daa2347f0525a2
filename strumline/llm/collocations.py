"""Phrases whose words occur together far more often than apart, for each language.

Every run of words has a Rabin-Karp fingerprint: the difference of two prefix sums of a polynomial
over the words' hashes. Tasks count fingerprints, keep a pointer to an occurrence of each, and
shuffle only the counts. Longer phrases are counted only where all their shorter parts are
frequent, which a bit table of bounded size tells every task; it may let others pass, never less.

Only frequent phrases become text. The last scan reads each one at its pointer and compares its
other occurrences with it, word by word and byte by byte; those that merely share a fingerprint
are counted as phrases of their own. So the final counts are those of texts, not of fingerprints.

A phrase of up to ``max_words`` words that occurs ``min_count`` times or more is a candidate. Its
score compares its count with that of the two parts of its weakest cut. A candidate inside a longer
one that is as frequent says nothing new and is dropped.

Defined results: A-Z count as a-z; a null text is empty; a null language is ``und``; phrases don't
reach over punctuation or line ends; repeated rows count each time; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strumline.llm.words import Words, mix, powers
from strumline.session import cut_lineage, ship_package

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IN_WORD = ~_BREAKS & ~np.isin(np.arange(256), list(b" \t"))
_CHUNK = 1 << 16  # bytes of text hashed at a time
_LONG = 1 << 22  # texts of more bytes are cut between phrases
_HELD = 1 << 21  # fingerprints that a task holds before it sends their counts
_KEY_BITS = 48  # of a fingerprint, while phrases are narrowed down
_BITS = 26  # the bit table of frequent fingerprints has 2**_BITS bits

_BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_UP, _DOWN = powers(_BASE, _CHUNK), powers(_INVERSE, _CHUNK)


class _Piece:
    """Some text of one language: its words, which of them a phrase can join, and fingerprints."""

    def __init__(self, lang: str, data: bytes):
        raw = np.frombuffer(data, np.uint8)
        self.lang, self.words = lang, Words(raw, _IN_WORD)
        n = len(self.words)
        self.part = np.cumsum(_BREAKS[raw], dtype=np.int32)[self.words.starts] if n else np.zeros(0, np.int32)
        seed = np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), np.uint64)
        codes = mix(self.words.hashes ^ seed)
        self.sums = np.zeros(n + 1, np.uint64)
        up, self.shift = (_UP, _DOWN) if n <= len(_UP) else (powers(_BASE, n), powers(_INVERSE, n))
        np.cumsum(codes * up[:n], out=self.sums[1:])

    def phrases(self, size: int) -> np.ndarray:
        """The first words of all phrases of ``size`` words."""
        last = len(self.words) - size + 1
        return np.flatnonzero(self.part[:last] == self.part[size - 1 :]) if last > 0 else np.zeros(0, np.int64)

    def fingerprints(self, first: np.ndarray, size: int) -> np.ndarray:
        return mix((self.sums[first + size] - self.sums[first]) * self.shift[first] + np.uint64(size))

    def text(self, first: int, size: int) -> str:
        return self.words.phrase(first, size).decode("utf-8")


def _cut(data: bytes) -> Iterator[bytes]:
    """``data`` in parts of about _LONG bytes that end where no phrase goes on."""
    while len(data) > _LONG:
        ends = np.flatnonzero(_BREAKS[np.frombuffer(data, np.uint8)[_LONG:]])
        end = _LONG + int(ends[0]) + 1 if len(ends) else len(data)
        yield data[:end]
        data = data[end:]
    yield data


def _pieces(batches) -> Iterator[_Piece]:
    """The texts in pieces of one language each. Short texts are joined at line ends."""
    held: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for data in _cut(text.as_buffer().to_pybytes() if text.is_valid else b""):
                if size.get(lang, 0) + len(data) >= _CHUNK and held.get(lang):
                    yield _Piece(lang, b"\n".join(held.pop(lang)))
                    size[lang] = 0
                held.setdefault(lang, []).append(data)
                size[lang] = size.get(lang, 0) + len(data) + 1
    for lang, rest in held.items():
        yield _Piece(lang, b"\n".join(rest))


class _Frequent:
    """Which fingerprints may be frequent."""

    def __init__(self, table):
        self.table = table

    def __call__(self, fingerprints: np.ndarray) -> np.ndarray:
        at = fingerprints >> np.uint64(64 - _BITS)
        return (self.table.value[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _promising(piece: _Piece, size: int, frequent: dict[int, _Frequent]) -> np.ndarray:
    """The first words of those phrases of ``size`` words whose parts may all be frequent. Parts of
    the longest size that has been counted say most."""
    first = piece.phrases(size)
    part = max((s for s in frequent if s < size), default=0)
    if part and len(first):
        fine = np.zeros(len(piece.words) + 1, np.int32)
        starts = piece.phrases(part)
        fine[starts + 1] = frequent[part](piece.fingerprints(starts, part))
        total, steps = np.cumsum(fine), size - part + 1
        first = first[total[first + steps] - total[first] == steps]
    return first


def _counted(docs: DataFrame, sizes: list[int], frequent: dict[int, _Frequent]) -> DataFrame:
    """The number of occurrences of each fingerprint of these sizes."""

    def count(batches):
        held, size = [], 0

        def merged():
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n)], ["fingerprint", "n"])

        for piece in _pieces(batches):
            for words in sizes:
                held.append(piece.fingerprints(_promising(piece, words, frequent), words) >> np.uint64(64 - _KEY_BITS))
                size += len(held[-1])
            if size > _HELD:
                yield merged()
                held, size = [], 0
        if held:
            yield merged()

    return docs.mapInArrow(count, "fingerprint long, n long").groupBy("fingerprint").agg(F.sum("n").alias("n"))


def _table(counts: DataFrame, min_count: int) -> _Frequent:
    """The bit table of the frequent fingerprints: at most 2**_BITS / 64 rows reach the driver."""
    at = F.shiftright("fingerprint", _KEY_BITS - _BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int"))
    rows = counts.where(F.col("n") >= min_count).groupBy(F.shiftright(at, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(1 << (_BITS - 6), np.int64)
    words[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return _Frequent(counts.sparkSession.sparkContext.broadcast(words.view(np.uint8)))


def _same_text(words: Words, pointer: np.ndarray) -> np.ndarray:
    """Whether each word has the very bytes of the word that its pointer names."""
    length = words.ends - words.starts
    same = length == length[pointer]
    length = np.where(same, length, 0)
    inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    differ = words.data[np.repeat(words.starts, length) + inside] != words.data[np.repeat(words.starts[pointer], length) + inside]
    same[np.repeat(np.arange(len(words)), length)[differ]] = False
    return same


def _phrases_at(piece: _Piece, size: int, first: np.ndarray) -> Iterator[tuple[str, int]]:
    """The phrases that start at ``first`` and how often each occurs there, verified against the text."""
    _, pointer, which, n = np.unique(piece.fingerprints(first, size), return_index=True, return_inverse=True, return_counts=True)
    pointed = first[pointer][which]
    hashes = piece.words.hashes
    same = reduce(np.logical_and, (piece.same[first + k] & (hashes[first + k] == hashes[pointed + k]) for k in range(size)), True)
    n = n - np.bincount(which[~same], minlength=len(n))
    yield from ((piece.text(at, size), int(count)) for at, count in zip(first[pointer], n) if count)
    yield from ((piece.text(at, size), 1) for at in first[~same])


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """All phrases of up to ``max_words`` words that occur ``min_count`` times or more: ``lang``,
    ``size``, ``phrase``, ``n``. The row of size 0 has the number of all words of the language."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")), F.col(text).cast("string"))
    frequent: dict[int, _Frequent] = {}
    for sizes in ([1], [2], list(range(3, max_words + 1))):
        sizes = [s for s in sizes if s <= max_words]
        if sizes:
            table = _table(_counted(docs, sizes, dict(frequent)), min_count)
            frequent |= {s: table for s in sizes}

    def materialise(batches):
        found: dict[tuple[str, int, str], int] = {}

        def rows():
            names, kinds = ("lang", "size", "phrase", "n"), (pa.string(), pa.int32(), pa.string(), pa.int64())
            columns = zip(*((*key, n) for key, n in found.items()))
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for piece in _pieces(batches):
            total = len(piece.words)
            if not total:
                continue
            found[piece.lang, 0, ""] = found.get((piece.lang, 0, ""), 0) + total
            _, pointer, which = np.unique(piece.words.hashes, return_index=True, return_inverse=True)
            piece.same = _same_text(piece.words, pointer[which])
            for size, known in frequent.items():
                first = piece.phrases(size)
                for phrase, n in _phrases_at(piece, size, first[known(piece.fingerprints(first, size))]):
                    key = piece.lang, size, phrase
                    found[key] = found.get(key, 0) + n
            if len(found) > _HELD // 8:
                yield rows()
                found.clear()
        if found:
            yield rows()

    counted = docs.mapInArrow(materialise, "lang string, size int, phrase string, n long").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= min_count) | (F.col("size") == 0))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, its count ``a``, those
    of the parts of its weakest cut ``l`` and ``r``, the language's words ``n``, and ``score``, the
    thousandfold of how much more often the parts meet than by chance, rounded down."""
    counts = cut_lineage(phrase_counts(docs, text, lang, max_words, min_count))
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))

    # A longer phrase hides those of its parts that occur as often.
    inner = F.explode(F.sequence(F.lit(2), F.col("size") - 1))
    parts = phrases.where("size > 2").select("lang", "phrase", "size", "a", inner.alias("length"))
    parts = parts.select("lang", "a", "phrase", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    hiding = parts.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    shown = phrases.join(hiding, ["lang", "phrase"], "left").where("longer is null or longer < a")

    cuts = shown.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"_left": part(F.lit(1), F.col("k")), "_right": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    known = lambda name, count: counts.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    total = counts.where("size = 0").select("lang", "n")
    cuts = cuts.join(known("_left", "l"), ["lang", "_left"]).join(known("_right", "r"), ["lang", "_right"]).join(total, "lang")
    # Whole numbers of up to 38 digits: the product less its remainder is a multiple of the divisor.
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    product, divisor = F.lit(1000).cast("decimal(4,0)") * F.col("a").cast("decimal(14,0)") * whole("n"), whole("l") * whole("r")
    cuts = cuts.withColumns({"_product": product.cast("decimal(38,0)"), "_divisor": divisor.cast("decimal(38,0)")})
    cuts = cuts.withColumn("score", F.expr("_product div _divisor"))
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("x"))
    rows = weakest.select("lang", "phrase", "a", "x.l", "x.r", "n", "x.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
