"""Manifest, shingle links and collocations against plain Python. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strumline.llm.collocations import collocations
from strumline.llm.manifest import digest_of, folded, with_proofs
from strumline.llm.shingle_join import shingle_components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, root string, n int, id string"


def prose(n, seed, words=400):
    return " ".join(f"w{random.Random(seed + k / n).randrange(words)}" for k in range(n))


def docs_of(spark, texts, langs=("en",)):
    rows = [(k, t, langs[i % len(langs)], f"s{k % 3}" if k and k % 7 else None, "x", i, "y") for i, (k, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("fan_out", [2, 16])
def test_manifest_equals_a_tree_built_by_hand(spark, fan_out):
    texts = [(k, None if k % 5 == 0 else f"Täxt {k}\n") for k in range(1, 60)] + [(3, "again"), (100, "")]
    docs = docs_of(spark, texts)
    leaves = docs.select("*", digest_of(F.col("doc_id"), F.col("text")).alias("leaf"))
    got = with_proofs(leaves, "doc_id", "source", fan_out=fan_out).withColumn("up", folded(F.col("leaf"), F.col("proof"))).collect()

    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_source = defaultdict(list)
    for r in got:
        assert r["leaf"] == digest(written(r["doc_id"]) + written(r["text"]))
        by_source[r["source"]].append((r["doc_id"], r["leaf"]))

    def top(nodes):
        while len(nodes) > 1:
            nodes = [digest("".join(nodes[k : k + fan_out])) for k in range(0, len(nodes), fan_out)]
        return nodes[0]

    subroots = {s: top([d for _, d in sorted(rows)]) for s, rows in by_source.items()}
    root = top([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, s))])
    assert len(got) == len(texts) and {r["id"] for r in got} == {"y"}
    assert all((r["subroot"], r["root"], r["up"]) == (subroots[r["source"]], root, root) for r in got)


def test_manifest_of_one_or_no_document(spark):
    one = docs_of(spark, [(1, "a")]).withColumn("leaf", F.lit("ab"))
    row = with_proofs(one, "doc_id", "source").first()
    assert (row["subroot"], row["root"], row["proof"]) == ("ab", "ab", [])
    assert with_proofs(one.limit(0), "doc_id", "source").count() == 0


def linked(texts, percent=80):
    """Components by comparing every two texts."""
    sets = {}
    for k, t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {k: k for k in sets}
    for _ in sets:  # as often as the longest chain may need
        before = dict(component)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if component == before:
            break
    return {k: (len(s), component[k]) for k, s in sets.items()}


def test_shingle_links_equal_pairwise_comparison(spark):
    base, r = prose(150, 1), random.Random(4)
    texts = [(1000 - k, t) for k, t in enumerate([base, base.upper(), None, None, "", "  \n", "one", "One", "four words are here", prose(3000, 2)])]
    for k in range(60):  # near copies with up to seven changed words, some of which link only through others
        words = base.split()
        for _ in range(r.randrange(8)):
            words[r.randrange(150)] = f"new{r.randrange(9999)}"
        texts.append((k, " ".join(words)))
    texts += [(200 + k, f"{prose(40 + k, 50 + k)} {' '.join(base.split()[:40])}") for k in range(12)]  # share a passage
    got = shingle_components(docs_of(spark, texts)).collect()
    expected = linked(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == expected
    assert len({c for _, c in expected.values()}) > 25
    assert shingle_components(docs_of(spark, texts).limit(0)).count() == 0


def test_collocations_equal_a_full_count(spark):
    r = random.Random(8)
    words = ["the", "a", "New", "york", "City", "été", "of", "it's"]
    texts = [(k, "".join(r.choice(words) + r.choice([" ", " ", " ", "  ", "\t", ", ", "\n"]) for _ in range(80)) + "New York City hall") for k in range(40)]
    texts += [(50, None), (51, ""), (52, "?!"), (53, "new york city hall. " * 30)]
    langs = ("en", None, "fr")
    least, top = 12, 25
    got = collocations(docs_of(spark, texts, langs), min_count=least, top=top).collect()

    f, n = Counter(), Counter()
    for i, (_, text) in enumerate(texts):
        lang = langs[i % 3] or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            own = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(own)
            f.update((lang, tuple(own[i : i + s])) for s in range(1, 6) for i in range(len(own) - s + 1))
    candidates = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= least}
    hidden = {(lang, p[i : i + s]) for (lang, p), a in candidates.items() for s in range(2, len(p)) for i in range(len(p) - s + 1) if a >= f[lang, p[i : i + s]]}
    expected = defaultdict(list)
    for (lang, p), a in candidates.items():
        if (lang, p) not in hidden:
            cuts = [(f[lang, p[:k]], f[lang, p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((1000 * a * n[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            expected[lang].append((-score, -a, " ".join(p).encode(), left, right))
    rows = {(lang, i + 1, p.decode(), -a, x, y, n[lang], -s) for lang, found in expected.items() for i, (s, a, p, x, y) in enumerate(sorted(found)[:top])}
    assert {tuple(r) for r in got} == rows and len(rows) > 30


def test_collocation_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    many = 3_000_000_000_000
    rows = [("en", 0, "", many * 9), ("en", 1, "a", many + 1), ("en", 1, "b", many), ("en", 2, "a b", many - 7)]
    counts = spark.createDataFrame(rows, "lang string, size int, phrase string, n long")
    monkeypatch.setattr("strumline.llm.collocations.phrase_counts", lambda *_: counts)
    assert collocations(counts).first()["score"] == 1000 * (many - 7) * many * 9 // ((many + 1) * many)
