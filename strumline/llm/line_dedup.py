"""Remove lines that repeat earlier lines, by an exact set-similarity join.

A line is its set of lower-cased words, without punctuation. Two lines match if the Jaccard
similarity of their sets is at least ``similarity``, and the later line of a match (by document key, then line) is removed.
Only built-in functions are used:

* Words are ordered by rarity in the corpus. Two sets that match must share a word among the
  first few of each (prefix filter), at positions that leave enough words after them
  (positional filter), and must have similar sizes (length filter).
* Parity signatures bound from below in how many words two lines differ, which rules out most
  pairs that share a prefix word by chance: first 64 bits in the join, then 256 for each pair.
* Lines of equal sets are reduced to the first before the join.
* If only removals are wanted, all lines that share one of their rarest words are first compared
  with the earliest of them, which settles groups of near copies without expanding their pairs.
  Only lines that are still there are then compared with all earlier ones. To count every match,
  all pairs are compared at once.
* A short line alone says too little to be removed. It goes if a line next to it is removed and
  both together repeat an earlier pair: the short line's words are the same and the other line
  matches. This goes on along a passage; lines without words between do not matter.
* What the filters leave is verified on the lines' full word sets.

Rarity is the word count of one of 16,384 hash buckets. Any fixed order gives the same result; a
rare word in a busy bucket only costs time.

Defined results: null and empty texts have no lines to remove; lines without words are left
alone; lines shorter than ``min_chars`` characters go only with a repeated passage; rows that repeat key and text are one document and
share its verdict; null keys come first; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strumline.llm.common import PLAIN_WORD, with_size_hint
from strumline.session import cut_lineage

SIMILARITY = 0.8
MIN_CHARS = 20

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BUCKETS = 1 << 14
_QUARTERS = ["q0", "q1", "q2", "q3"]
_BUSY = 1000  # lines of one prefix word that a task compares with all others of the word
_FIRST_WORDS = 6  # prefix words that the comparison with the earliest line uses


def _words(line: Column) -> Column:
    # A split at one character needs no pattern, which makes two steps faster than one.
    return F.array_remove(F.split(F.regexp_replace(F.lower(line), _BETWEEN_WORDS, " "), " "), "")


def _rarity(docs: DataFrame, text: str) -> Column:
    """For each hash bucket, 4 log2 of the number of words in it, as one constant array."""
    words = docs.select(F.explode(_words(F.col(text))).alias("w"))
    counts = words.groupBy(F.pmod(F.xxhash64("w"), F.lit(_BUCKETS)).alias("b")).count().collect()  # at most _BUCKETS rows
    levels = [0] * _BUCKETS
    for row in counts:
        levels[row["b"]] = min(126, int(4 * math.log2(row["count"] + 1)))
    return F.split(F.lit(",".join(map(str, levels))), ",").cast("array<bigint>")


def _rare_first(line: Column, beside: Column, rarity: Column) -> Column:
    """The line's distinct words as numbers that sort by rarity: its level, then 56 hash bits. Next
    to another short line they are other numbers."""
    mark = F.when(beside.isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(beside))

    def code(word: Column) -> Column:
        h = F.xxhash64(word)
        level = F.get(rarity, F.pmod(h, F.lit(_BUCKETS)))
        return F.shiftleft(level, 56).bitwiseOR(F.shiftrightunsigned(h.bitwiseXOR(mark), 8))

    return F.sort_array(F.array_distinct(F.transform(_words(line), code)))


def _parity(codes: Column, quarter: int) -> Column:
    """Bit i tells whether the number of words is odd whose hash ends in i and has ``quarter`` in the
    two bits above. Two lines' signatures differ in at most as many bits as their sets in words."""
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), c.bitwiseAND(F.lit(63)).cast("int"))
    mine = F.filter(codes, lambda c: F.shiftright(c, 6).bitwiseAND(F.lit(3)) == quarter)
    return F.aggregate(mine, F.lit(0).cast("long"), lambda a, c: a.bitwiseXOR(bit(c)))


def _worded(text: Column, min_chars: int) -> Column:
    """The text's lines with words: number, line and whether it is short."""
    lines = F.transform(F.split(text, "\n"), lambda x, i: F.struct(i.alias("l"), x.alias("line"), (F.length(x) < min_chars).alias("short")))
    return F.filter(lines, lambda x: x["line"].rlike(PLAIN_WORD))


def _lines(docs: DataFrame, text: str, key: str, min_chars: int) -> DataFrame:
    """What is compared: where it stands (``at``), its text and the short line ``beside`` it.

    These are the long lines, at twice their number, and at odd places the pairs of a line with
    words and the next one if either is short. Of a pair, one line is compared, and only with lines
    that have the same short line on the same side."""
    worded = docs.select(F.col(key).alias("k"), F.hash(F.col(text)).alias("h"), _worded(F.col(text), min_chars).alias("own"))
    previous = F.concat(F.array(F.lit(None)), F.col("own"))
    steps = worded.select("k", "h", F.explode(F.arrays_zip("own", previous.alias("previous"))).alias("x"))
    steps = steps.select("k", "h", F.col("x.own").alias("x"), F.col("x.previous").alias("y")).where(F.col("x").isNotNull())
    words = lambda line: F.array_join(F.array_sort(F.array_distinct(_words(line))), " ")
    unit = lambda l, line, beside: F.struct(l.cast("int").alias("l"), line.alias("line"), beside.cast("string").alias("beside"))
    x, y = F.col("x"), F.col("y")
    alone = F.when(~x["short"], unit(2 * x["l"], x["line"], F.lit(None)))
    after = F.when(x["short"], unit(2 * x["l"] + 1, y["line"], F.concat(F.lit("> "), words(x["line"]))))
    before = F.when(y["short"], unit(2 * x["l"] + 1, x["line"], F.concat(F.lit("< "), words(y["line"]))))
    pair = F.when(y.isNotNull(), F.coalesce(after, before))
    units = steps.select("k", "h", F.explode(F.array_compact(F.array(alone, pair))).alias("u"))
    return units.select(F.struct("k", "h", "u.l").alias("at"), "u.line", "u.beside")


def _with_short(worded: Column, long: Column, pairs: Column) -> Column:
    """The removed ``long`` lines and the short ones that repeated ``pairs`` link to them. All are
    sorted as numbers whose last two bits tell a break between lines (0), a short line (1) and a removed one (2)."""
    numbers = F.transform(worded, lambda x: x["l"])
    short = F.transform(F.filter(worded, lambda x: x["short"]), lambda x: x["l"])
    marked = F.concat(
        F.transform(F.array_except(numbers, pairs), lambda l: 4 * l),
        F.transform(short, lambda l: 4 * l + 1),
        F.transform(long, lambda l: 4 * l + 2),
    )
    sign = lambda v: F.when(v % 4 == 0, "|").otherwise(F.concat(F.lit(" "), F.floor(v / 4).cast("string"), F.when(v % 4 == 2, "!").otherwise("")))
    runs = F.split(F.array_join(F.transform(F.array_sort(marked), sign), ""), "\\|")
    gone = F.array_join(F.filter(runs, lambda run: run.contains("!")), "")
    return F.transform(F.regexp_extract_all(gone, F.lit("[0-9]+"), F.lit(0)), lambda l: l.cast("int"))


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, text: str, key: str, min_chars: int, similarity: float) -> DataFrame:
    """The pairs (early, late) whose lines have the similarity, judged on their words."""
    pairs = cut_lineage(pairs)
    ids = pairs.select(F.col("early").alias("id")).unionByName(pairs.select(F.col("late").alias("id"))).distinct()
    wanted = with_size_hint(cut_lineage(sets.select("id", "at").join(ids, "id")))
    texts = wanted.select(F.col("at.k").alias("_k"), F.col("at.h").alias("_h")).distinct()
    sources = docs.select(F.col(key), F.col(text)).join(
        with_size_hint(cut_lineage(texts)), F.col(key).eqNullSafe(F.col("_k")) & (F.hash(F.col(text)) == F.col("_h")), "left_semi"
    )
    lines = _lines(sources, text, key, min_chars).join(wanted, "at").dropDuplicates(["id"])
    words = cut_lineage(lines.select("id", "beside", F.array_distinct(_words(F.col("line"))).alias("words")))
    side = lambda name: words.select(F.col("id").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("beside", "words")))
    both = pairs.join(side("early"), "early").join(side("late"), "late")
    both = both.withColumn("common", F.size(F.array_intersect("early_words", "late_words")))
    union = F.size("early_words") + F.size("late_words") - F.col("common")
    both = both.where(F.col("early_beside").eqNullSafe(F.col("late_beside")))
    return cut_lineage(both.where(F.col("common") >= similarity * union).select("early", "late"))


def _postings(sets: DataFrame) -> DataFrame:
    """A row for each line and prefix word."""
    return sets.select("id", "n", "sig", F.posexplode("prefix").alias("p", "word"))


def _all_candidates(postings: DataFrame, similarity: float) -> DataFrame:
    """The candidates among all postings. Both sides of the join read one shuffle, except for words that
    many lines share: their left postings are dealt over several salts, each of which meets all right ones."""
    busy = postings.groupBy("word").count().where(F.col("count") > _BUSY)
    busy = with_size_hint(cut_lineage(busy.select("word", F.ceil(F.col("count") / _BUSY).cast("int").alias("salts"))))
    quiet, shared = postings.join(busy, "word", "left_anti"), postings.join(busy, "word")
    left = shared.withColumn("salt", F.pmod(F.hash("id"), F.col("salts")))
    right = shared.withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
    return _candidates(quiet, quiet, similarity).unionByName(_candidates(left, right, similarity)).distinct()


def _candidates(left: DataFrame, right: DataFrame, similarity: float) -> DataFrame:
    """Pairs of postings of one word (and salt, if dealt) that pass the length and positional filters."""
    shared = [c for c in ("word", "salt") if c in left.columns]
    side = lambda rows, name: rows.select(*shared, *(F.col(c).alias(f"{c}_{name}") for c in ("id", "n", "sig", "p")))
    a, b = side(left, "a"), side(right, "b")
    needed = similarity / (1 + similarity) * (F.col("n_a") + F.col("n_b")) - 1e-9
    possible = F.least(F.col("n_a") - F.col("p_a"), F.col("n_b") - F.col("p_b"))
    differ = F.bit_count(F.col("sig_a").bitwiseXOR(F.col("sig_b")))
    fits = (
        (F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b") - 1e-9)
        & (possible >= needed)
        & (differ <= F.col("n_a") + F.col("n_b") - 2 * needed)
    )
    pairs = a.join(b, shared).where((F.col("id_a") < F.col("id_b")) & fits)
    return pairs.select(F.col("id_a").alias("early"), F.col("id_b").alias("late")).distinct()


def _plausible(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose long signatures allow the similarity."""
    side = lambda name: sets.select(F.col("id").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("n", *_QUARTERS)))
    both = pairs.join(side("early"), "early").join(side("late"), "late")
    differ = reduce(Column.__add__, (F.bit_count(F.col(f"early_{q}").bitwiseXOR(F.col(f"late_{q}"))) for q in _QUARTERS))
    most = (1 - similarity) / (1 + similarity) * (F.col("early_n") + F.col("late_n")) + 1e-9
    return both.where(differ <= most).select("early", "late")


def repeated_lines(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    similarity: float = SIMILARITY,
    min_chars: int = MIN_CHARS,
    count_links: bool = True,
) -> DataFrame:
    """One row per document: ``key``, ``text_hash``, ``n_lines``, ``removed`` (0-based numbers of
    the lines that repeat an earlier one) and ``n_links`` (all matches of its lines with lines of
    other words, where lines of equal words count as one, at the first). Without ``count_links``
    only the matches that the removals need are looked for, and ``n_links`` is null."""
    rarity = _rarity(docs, text)
    n = F.size("words")
    lines = (
        _lines(docs, text, key, min_chars)
        .withColumn("words", _rare_first(F.col("line"), F.col("beside"), rarity))
        .select(
            "at",
            n.alias("n"),
            *(_parity(F.col("words"), k).alias(q) for k, q in enumerate(_QUARTERS)),
            # 32 bits of a word suffice to bring lines together.
            F.transform(F.slice("words", F.lit(1), n - F.ceil(similarity * n - F.lit(1e-9)).cast("int") + 1), lambda w: F.hash(w)).alias("prefix"),
            F.xxhash64("words").alias("s1"),
            F.xxhash64(F.lit(1), "words").alias("s2"),
        )
    )
    sets = lines.groupBy("s1", "s2").agg(F.min(F.struct("at", "n", *_QUARTERS, "prefix")).alias("x")).select("x.*")
    # Numbers in the lines' order stand for their places in all joins.
    sets = cut_lineage(sets.orderBy("at.k", "at.h", "at.l").withColumn("id", F.monotonically_increasing_id()))
    # The quarters' combined parities are those of all words.
    sets = sets.withColumn("sig", reduce(Column.bitwiseXOR, map(F.col, _QUARTERS)))

    verify = lambda pairs: _verified(_plausible(pairs, sets, similarity), sets, docs, text, key, min_chars, similarity)
    if count_links:
        links = verify(_all_candidates(_postings(sets), similarity))
    else:
        rarest = _postings(sets.withColumn("prefix", F.slice("prefix", 1, _FIRST_WORDS))).repartition("word")
        heads = rarest.groupBy("word").agg(F.min(F.struct("id", "n", "sig", "p")).alias("x"), F.max("id").alias("last"))
        heads = heads.where(F.col("x.id") < F.col("last")).select("word", "x.*")
        first = verify(_candidates(heads, rarest, similarity))
        settled = with_size_hint(cut_lineage(first.select(F.col("late").alias("id")).distinct()))
        still = _postings(sets.join(settled, "id", "left_anti"))
        second = verify(_candidates(_postings(sets), still, similarity).join(first, ["early", "late"], "left_anti"))
        links = first.unionByName(second)

    late = links.select(F.col("late").alias("id")).distinct()
    kept = sets.select("id", "at").join(late, "id", "left_anti").groupBy("at.k", "at.h").agg(F.collect_list("at.l").alias("kept"))
    ends = links.select(F.col("early").alias("id")).unionByName(links.select(F.col("late").alias("id")))
    ends = ends.groupBy("id").agg(F.count(F.lit(1)).alias("ends")).join(sets.select("id", "at"), "id")
    linked = ends.where("at.l % 2 = 0").groupBy("at.k", "at.h").agg(F.sum("ends").alias("n_links"))

    found = docs.select(
        F.col(key),
        F.hash(F.col(text)).alias("text_hash"),
        F.coalesce(F.size(F.split(F.col(text), "\n")), F.lit(0)).alias("n_lines"),
        F.transform(_worded(F.col(text), min_chars), lambda x: F.struct(x["l"], x["short"])).alias("_worded"),
    )
    this = lambda other: F.col(key).eqNullSafe(other["k"]) & (F.col("text_hash") == other["h"])
    found = found.join(kept, this(kept), "left").drop("k", "h")
    found = found.join(linked, this(linked), "left").drop("k", "h")
    none = F.array().cast("array<int>")
    kept_at = lambda odd: F.transform(F.filter(F.coalesce("kept", none), lambda l: l % 2 == odd), lambda l: F.floor(l / 2).cast("int"))
    long = F.transform(F.filter("_worded", lambda x: ~x["short"]), lambda x: x["l"])
    paired = F.filter("_worded", lambda x, i: (i > 0) & (x["short"] | F.get("_worded", i - 1)["short"]))
    found = found.withColumn("_long", F.array_except(long, kept_at(0)))
    found = found.withColumn("_pairs", F.array_except(F.transform(paired, lambda x: x["l"]), kept_at(1)))
    partly = (F.size("_long") > 0) & (F.size("_pairs") > 0)
    removed = F.coalesce(F.when(partly, _with_short(F.col("_worded"), F.col("_long"), F.col("_pairs"))).otherwise(F.col("_long")), none)
    n_links = F.coalesce("n_links", F.lit(0)) if count_links else F.lit(None)
    return found.select(key, "text_hash", "n_lines", removed.alias("removed"), n_links.cast("long").alias("n_links"))


def drop_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """``docs`` without their repeated lines; documents of which no word is left go."""
    found = repeated_lines(docs, text, key, count_links=False, **options).where(F.size("removed") > 0)
    found = found.select(F.col(key).alias("_k"), F.col("text_hash").alias("_h"), "removed").dropDuplicates(["_k", "_h"])
    found = with_size_hint(cut_lineage(found))
    same = F.col(key).eqNullSafe(F.col("_k")) & (F.hash(F.col(text)) == F.col("_h"))
    rest = F.filter(F.split(F.col(text), "\n"), lambda x, i: ~F.array_contains("removed", i))
    joined = docs.join(found, same, "left").withColumn(text, F.when(F.col("removed").isNull(), F.col(text)).otherwise(F.array_join(rest, "\n")))
    return joined.where(F.col("removed").isNull() | F.col(text).rlike(PLAIN_WORD)).select(*docs.columns)
