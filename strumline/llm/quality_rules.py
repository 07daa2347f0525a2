"""Quality rules whose cutoffs follow each language and source.

Every document is measured with built-in functions. The shares that the rules look at are
summarised in mergeable KLL quantile sketches, one per language and source; merging those
gives the sketches of each language and of the whole corpus. A group's cutoff lies a number
of interquartile ranges beyond its quartile, so a source of tables or code is judged by its
own habits. Documents then meet their group's cutoffs in a join.

Defined results: null and empty texts have no words and fail the base rule; null languages
and sources are groups of their own; groups of fewer than ``min_group`` documents use the
cutoffs of their language, or of the corpus if that is small too; repeated rows count and are
returned each; an empty table gives an empty result. The operator adds the columns of
``METRICS``, ``base_failed``, ``failed_rules`` and ``kept``, and replaces columns of these names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strumline.llm.common import let, with_size_hint
from strumline.session import cut_lineage

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Rule: the least interquartile range that counts. It keeps a group of near-identical
#: shares from turning one symbol or capital into an outlier.
RULES = {
    "symbol_share": 0.02,
    "capital_share": 0.05,
    "bang_share": 0.02,
    "lone_symbol_share": 0.03,
    "dup_line_share": 0.20,
    "repeat_share": 0.10,
}


def _repeated_words(words: Column) -> Column:
    """Words inside windows of WINDOW words that occur twice or more in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(p: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(p, k)["h"] == x["h"], F.lit(False))
            return F.array_sort(F.transform(F.filter(p, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

        def length(at: Column) -> Column:
            steps = F.transform(at, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return let(let(placed, repeated), length)

    def count(ws: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(ws) - (WINDOW - 1))
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(ws, i, WINDOW)))
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))

    return F.when(F.size(words) > WINDOW, let(words, count)).otherwise(0).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the METRICS and the shares that RULES judge."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = (
        docs.withColumn("_words", F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), ""))
        .withColumn("_lines", lines)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": _repeated_words(F.col("_words")),
                "_n_lines": F.size("_lines"),
                "_capitals": F.regexp_count(body, F.lit("[A-Z]")),
                "_bangs": F.regexp_count(body, F.lit("[!?]{2,}")),
                "_lone": F.size(F.filter("_words", lambda w: (F.length(w) == 1) & w.rlike(r"[#*$%&|<>]"))),
            }
        )
    )
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return measured.withColumns(
        {
            "symbol_share": share("n_symbols", "word_chars"),
            "capital_share": share("_capitals", "word_chars"),
            "bang_share": share("_bangs", "n_words"),
            "lone_symbol_share": share("_lone", "n_words"),
            "dup_line_share": share("n_dup_lines", "_n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"),
        }
    ).drop("_words", "_lines", "_n_lines", "_capitals", "_bangs", "_lone")


def cutoffs(measured: DataFrame, lang: str, source: str, reach: float, min_group: int, sketch_k: int) -> DataFrame:
    """One row per language and source: ``max_<rule>`` for each of RULES."""
    judged = measured.where((F.col("n_words") >= MIN_WORDS))
    per_source = judged.groupBy(F.col(lang).alias("_lang"), F.col(source).alias("_source")).agg(
        F.count(F.lit(1)).alias("_n"), *(F.kll_sketch_agg_double(r, sketch_k).alias(r) for r in RULES)
    )
    per_source = cut_lineage(per_source)
    merged = [F.sum("_n").alias("_n"), *(F.kll_merge_agg_double(r, sketch_k).alias(r) for r in RULES)]

    def fences(sketches: DataFrame, prefix: str) -> DataFrame:
        def fence(rule: str, least: float) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(rule, F.lit(q)) for q in (0.25, 0.75))
            return (high + reach * F.greatest(high - low, F.lit(least))).alias(f"{prefix}{rule}")

        keys = [c for c in ("_lang", "_source") if c in sketches.columns]
        return sketches.select(*keys, F.col("_n").alias(f"{prefix}n"), *(fence(r, least) for r, least in RULES.items()))

    own = fences(per_source, "s_")
    by_lang = fences(per_source.groupBy("_lang").agg(*merged), "l_").withColumnRenamed("_lang", "_l")
    corpus = fences(per_source.agg(*merged).where("_n > 0"), "").first() or dict.fromkeys(RULES)
    joined = own.join(by_lang, F.col("_lang").eqNullSafe(F.col("_l")), "left")
    pick = lambda r: (
        F.when(F.col("s_n") >= min_group, F.col(f"s_{r}"))
        .when(F.col("l_n") >= min_group, F.col(f"l_{r}"))
        .otherwise(F.lit(corpus[r]).cast("double"))
    )
    return cut_lineage(joined.select("_lang", "_source", *(pick(r).alias(f"max_{r}") for r in RULES)))


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    keep_text: bool = True,
    reach: float = 3.0,
    min_group: int = 50,
    sketch_k: int = 2000,
) -> DataFrame:
    """Measure and judge every document; ``kept`` says whether it passes all rules.

    The measured rows are stored once, because both the sketches and the verdicts need them.
    ``keep_text=False`` leaves the text out of them for callers that only want the verdicts.
    """
    added = [*METRICS, *RULES, "base_failed", "failed_rules", "kept"]
    clash = [c for c in docs.columns if c.lower() in added and c not in (text, lang, source)]
    measured = measure(docs.drop(*clash), text)
    measured = cut_lineage(measured if keep_text else measured.drop(text))
    limits = with_size_hint(cutoffs(measured, lang, source, reach, min_group, sketch_k))
    same = F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    failed = F.array_compact(F.array(*(F.when(F.col(r) > F.col(f"max_{r}"), F.lit(r)) for r in RULES)))
    return (
        measured.join(limits, same, "left")
        .withColumn("base_failed", base_failed)
        .withColumn("failed_rules", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("_lang", "_source", *(f"max_{r}" for r in RULES))
    )
