"""Corpus operators against plain Python on small rows. All texts are made up for the tests."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from strumline.llm.contamination import find_benchmark_passages, remove_contaminated, remove_passages
from strumline.llm.curriculum import curriculum, mix_sources
from strumline.llm.licenses import GATES, rules, scan_licenses
from strumline.llm.line_dedup import _candidates, _postings, drop_repeated_lines, repeated_lines
from strumline.llm.near_duplicates import aligned_words, drop_near_duplicates, near_duplicate_classes
from strumline.llm.quality_model import fit_quality_model, score_quality
from strumline.llm.quality_rules import apply_quality_rules
from strumline.llm.quotes import rebuild_conversations
from strumline.llm.token_counts import count_tokens
from strumline.llm.warc import normalise_archives, read_records, record_key, write_stream_archives

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, kept string"
rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(900)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def rows():
    """Clean texts, copies, near copies, junk, and rows with nulls, repeats and clashing columns."""
    base = prose(200, 1)
    words = base.split()
    words[50], words[120] = "changed", "altered"
    texts = [base, base, " ".join(words), prose(180, 2), prose(5000, 3), None, "", " \n ", "one", "one", "Only four words here", "# $ % & | " * 30]
    out = [(i, t, "en", f"s{i % 3}" if i != 3 else None, "x", None) for i, t in enumerate(texts)]
    return [*out, out[3], (None, prose(40, 4), None, "s0", None, "y")]


@pytest.fixture
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables_give_empty_results(spark, empty):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        apply_quality_rules(empty),
        drop_repeated_lines(empty),
        drop_near_duplicates(empty),
        remove_contaminated(empty, benchmark),
        mix_sources(empty),
        scan_licenses(empty),
    ):
        assert result.count() == 0


def test_quality_rules_keep_clean_texts(docs, rows):
    got = apply_quality_rules(docs)
    assert got.count() == len(rows)
    verdicts = {r["doc_id"]: (r["kept"], r["n_words"]) for r in got.collect()}
    assert verdicts[0] == (True, 200) and verdicts[4] == (True, 5000) and verdicts[None] == (True, 40)
    assert [verdicts[i] for i in (5, 6, 7, 8)] == [(False, 0), (False, 0), (False, 0), (False, 1)]
    assert not verdicts[11][0]


def test_repeated_words_are_those_of_repeated_windows(spark):
    phrase = prose(12, 9)
    texts = {1: f"{phrase} x {phrase}", 2: "a " * 20, 3: prose(30, 8)}
    got = apply_quality_rules(spark.createDataFrame([(k, t, "en", "s") for k, t in texts.items()], "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"]: r["n_repeat_words"] for r in got.collect()} == {1: 24, 2: 20, 3: 0}


def test_line_dedup_equals_pairwise_comparison(spark):
    lines = [prose(n, n) for n in range(5, 45)]
    edited = [" ".join(w for i, w in enumerate(line.split()) if i != 3) for line in lines]
    texts = {1: "\n".join(lines[:20]), 2: "\n".join(edited[:30]), 3: "\n".join(lines[10:] + ["short", ""]), 4: None, 5: ""}
    earlier, expected = [], {}
    for key, text in texts.items():
        expected[key] = []
        for i, line in enumerate((text or "").split("\n")):
            words = set(line.split())
            if len(line) < 20:
                continue
            if any(len(words & e) / len(words | e) >= 0.8 for e in earlier):
                expected[key].append(i)
            earlier.append(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r["doc_id"]: sorted(r["removed"]) for r in repeated_lines(docs).collect()} == expected
    kept = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()}
    assert kept[1] == texts[1] and kept[3].split("\n")[-2:] == ["short", ""] and kept[4] is None


def test_line_dedup_ignores_punctuation(spark):
    line = "the old harbour wall was rebuilt after the long winter storm"
    texts = {1: line, 2: line.replace(" ", ", ").upper() + "!", 3: line.replace(" ", "\t") + "\r", 4: f"({line.replace(' ', '-')})"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r["doc_id"]: r["removed"] for r in repeated_lines(docs).collect()} == {1: [], 2: [0], 3: [0], 4: [0]}


def test_line_dedup_counts_every_match(spark, monkeypatch):
    words = prose(60, 77).split()
    texts = {k: " ".join(w for i, w in enumerate(words) if i != k) for k in range(12)}  # every two of them match
    docs = spark.createDataFrame([*texts.items(), (50, texts[3]), (51, prose(30, 78))], "doc_id long, text string")
    expected = {k: len({frozenset(t.split()) for t in texts.values()}) - 1 for k in texts} | {50: 0, 51: 0}
    for busy in (1000, 3):
        monkeypatch.setattr("strumline.llm.line_dedup._BUSY", busy)
        got = repeated_lines(docs).collect()
        assert {r["doc_id"]: r["n_links"] for r in got} == expected
    alone = repeated_lines(docs, count_links=False).collect()
    assert {r["doc_id"]: r["removed"] for r in alone} == {r["doc_id"]: r["removed"] for r in got}


def test_line_dedup_shuffles_prefix_words_once(spark):
    rows = [(k, 10, k, [k % 5, 7]) for k in range(20)]
    postings = _postings(spark.createDataFrame(rows, "id long, n int, sig long, prefix array<int>").localCheckpoint())
    adaptive, broadcast = "spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold"
    before = {name: spark.conf.get(name) for name in (adaptive, broadcast)}
    spark.conf.set(adaptive, "false")
    spark.conf.set(broadcast, "-1")
    try:
        plan = _candidates(postings, postings, 0.8)._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "ReusedExchange" in plan


def test_line_dedup_removes_whole_passages(spark):
    line = prose(20, 60)
    near = " ".join(line.split()[1:])
    texts = {
        1: f"Opening\n{line}\nIt ends.\n\nFor good.\nOther",
        2: f"{prose(20, 61)}\nOPENING\n{line}\nIt ends\n\nFor good!\nUnlike",  # short lines on both sides
        3: f"{near}\nIt ends.\nUnlike",  # next to a line that nearly matches
        4: f"{prose(20, 62)}\nIt ends.\n{prose(20, 63)}",  # alone
        5: f"{line}\nFor good.",  # not next to each other before
        6: "It ends.\n\nFor good.",  # no longer line
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = {1: [], 2: [1, 2, 3, 5], 3: [0, 1], 4: [], 5: [0], 6: []}
    for count_links in (True, False):
        assert {r["doc_id"]: r["removed"] for r in repeated_lines(docs, count_links=count_links).collect()} == expected


def test_alignment_equals_the_full_matrix():
    import numpy as np

    for seed in range(60):
        r = np.random.default_rng(seed)
        a = r.integers(0, 9, r.integers(0, 90)).astype(np.uint32)
        b = np.delete(a, r.integers(0, len(a), 5)) if len(a) > 5 else r.integers(0, 9, 7).astype(np.uint32)
        previous = [0] * (len(b) + 1)
        for x in a:
            row = [0]
            for j, y in enumerate(b):
                row.append(previous[j] + 1 if x == y else max(previous[j + 1], row[-1]))
            previous = row
        assert aligned_words(a, b, max(len(a), len(b))) == previous[-1]


def test_near_duplicates_share_a_class(docs, rows):
    got = near_duplicate_classes(docs)
    assert got.count() == len(rows)
    classes = {r["doc_id"]: r["class_id"] for r in got.collect()}
    assert classes == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11, None: None}
    kept = [r["doc_id"] for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([0, 3, 4, 5, 6, 7, 8, 10, 11, None], key=str)


def test_near_duplicate_removal_keeps_documents_without_own_keys(spark):
    rows = [(k, prose(60, 300 + i), i) for i, k in enumerate([None, None, None, 7, 7, 8])]
    docs = spark.createDataFrame([*rows, (None, rows[5][1], 6)], "doc_id long, text string, class_id int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["class_id"] for r in kept.collect()) in ([0, 1, 2, 3, 4, 5], [0, 1, 2, 3, 4, 6])


def test_contamination_marks_every_word_of_a_window(spark):
    item, short = prose(25, 20), "tiny benchmark item"
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, short), (3, None), (4, "?!"), (None, prose(12, 21))], "item_id long, text string")
    texts = {1: f"Start, {item.upper()} end", 2: "a Tiny, benchmark -- item b", 3: " ".join(item.split()[:9]), 4: None, 5: prose(12, 21)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for options in ({}, {"block_rows": 5}):  # one pass, and several
        got = {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(r["items"])) for r in find_benchmark_passages(docs, benchmark, **options).collect()}
        assert got == {1: (27, 25, ["1"]), 2: (5, 3, ["2"]), 3: (9, 0, []), 4: (0, 0, []), 5: (12, 12, [])}
    assert sorted(r["doc_id"] for r in remove_contaminated(docs, benchmark).collect()) == [3, 4]
    assert {r["doc_id"]: r["text"] for r in remove_passages(docs, benchmark).collect()}[1] == "Start,  end"


def test_mix_meets_targets(docs):
    mixed = mix_sources(docs).collect()
    total = sum(r["size"] for r in mixed)
    by_source = {}
    for r in mixed:
        assert r["taken"] <= 3 * r["size"] and r["taken"] == sum(p["words"] for p in r["passes"])
        assert all(0 <= p["position"] <= 1 for p in r["passes"])
        by_source.setdefault(r["source"], []).append(r)
    for group in by_source.values():
        assert abs(sum(r["taken"] for r in group) - group[0]["target"]) <= 1
        assert group[0]["target"] <= 3 * group[0]["source_size"] + 1e-6
    assert abs(sum(g[0]["target"] for g in by_source.values()) - total) < 1e-3
    order = [r["position"] for r in curriculum(docs, mix_sources(docs)).collect()]
    assert order == sorted(order) and len(order) == sum(len(r["passes"]) for r in mixed)


def test_mix_is_in_training_order(docs, rows):
    first = [r["position"] for r in mix_sources(docs).collect()]
    read = [p for p in first if p is not None]
    assert len(first) == len(rows) and len(read) > 5
    assert first == sorted(read) + [None] * (len(first) - len(read))


def test_licences_suppress_contained_rules(spark):
    texts = {
        1: "Licensed under the Apache License, Version 2.0.",
        2: "GNU Lesser General Public License version 2.1 and the MIT license, MIT License",
        3: "SPDX-License-Identifier: BSD-3-Clause",
        4: None,
        5: "no licence at all, acc bypass",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["labels"], r["n_base"], r["first_word"], r["last_word"]) for r in scan_licenses(docs).collect()}
    assert got == {
        1: ("Apache-2.0,apache", 1, 3, 3),
        2: ("LGPL-2.1,MIT,mit", 2, 10, 12),
        3: ("BSD-3-Clause", 0, None, None),
        4: ("", 0, None, None),
        5: ("", 0, None, None),
    }
    assert len(rules()) > 200 and all(re.compile(pattern) for _, _, pattern, _, _ in rules())


def wordings(pattern):
    """Every text that a licence rule's pattern matches: it has words, groups, choices and options."""
    done, rest = [""], pattern
    while rest:
        if rest.startswith("(?:"):
            depth, cuts = 0, [3]
            for end, c in enumerate(rest):
                depth += (c == "(") - (c == ")")
                if c == "|" and depth == 1:
                    cuts.append(end + 1)
                if depth == 0:
                    break
            choices = [w for a, b in zip(cuts, [*(c - 1 for c in cuts[1:]), end]) for w in wordings(rest[a:b])]
            rest = rest[end + 1 :]
        elif rest[0] == "[":
            inner, rest = rest[1:].split("]", 1)
            choices = list(inner)
        else:
            choices, rest = [rest[0]], rest[1:]
        if rest.startswith("?"):
            choices, rest = ["", *choices], rest[1:]
        done = [d + c for d in done for c in choices]
    return done


def test_licence_rules_pass_their_prefilters():
    for label, keyword, pattern, _, _ in rules():
        for text in wordings(pattern):
            assert re.fullmatch(pattern, text), (label, text)
            assert f" {keyword} " in f" {text} ", (label, keyword, text)
            assert any(gate in f" {text} " for gate in GATES), (label, text)


def test_licences_are_found_in_every_wording(spark):
    texts = {
        "CC-BY-4.0": "licensed under a Creative Commons Attribution 4.0 International License",
        "CC-BY-SA": "Creative Commons Attribution Share Alike",
        "MIT": "Expat License",
        "BSD-2-Clause": "FreeBSD license",
        "0BSD": "0BSD license",
        "Public-Domain": "released into the public\ndomain",
    }
    docs = spark.createDataFrame(list(texts.items()), "expected string, text string")
    assert {r["expected"]: r["labels"] for r in scan_licenses(docs).collect()} == {k: k for k in texts}


def test_licence_labels_give_the_version_that_the_text_states(spark):
    texts = {
        "GNU Free Documentation License, Version 1.2": "GFDL-1.2",
        "Creative Commons Attribution-ShareAlike 3.0": "CC-BY-SA-3.0",
        "Apache License 1.0": "Apache-1.0,apache",
        "The Apache License": "Apache,apache",
        "GNU Lesser General Public License version 2": "LGPL-2.0",
        "GPLv3": "GPL-3.0",
        "licensed under GPL v2": "GPL-2.0",
        "CC BY 2.5": "CC-BY-2.5,cc-by",
        "see https://creativecommons.org/licenses/by-sa/4.0/": "CC-BY-SA-4.0",
        "Mozilla Public License v. 2.0": "MPL-2.0",
        "EUPL": "",
    }
    docs = spark.createDataFrame(list(texts.items()), "text string, expected string")
    assert {r["text"]: r["labels"] for r in scan_licenses(docs).collect()} == texts


def test_licence_texts_are_found_without_their_names(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights"
    bsd = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that"
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."
    gpl = "under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or"
    texts = {"MIT": grant, "BSD": bsd, "ISC": isc, "GPL-3.0,gpl": gpl, "": "They gave permission to use the hall."}
    docs = spark.createDataFrame(list(texts.items()), "expected string, text string")
    assert {r["expected"]: r["labels"] for r in scan_licenses(docs).collect()} == {k: k for k in texts}


def test_token_counts_equal_the_library(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = ["It's <|endoftext|> 12½ é́ ΑΣ", "\x1c a\u0085b", "日本 text"]
    extra = docs.sparkSession.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    got = count_tokens(docs.select("doc_id", "text").unionByName(extra), path).collect()
    assert len(got) == len(rows) + len(odd)
    for r in got:
        assert r["n_tokens"] == len(library.encode(r["text"] or "", add_special_tokens=False).ids)


def test_quality_model_separates_held_out_texts(spark):
    good = [(i, prose(60, 100 + i), 1) for i in range(160)]
    bad = [(1000 + i, " ".join(w + "$$$" for w in prose(60, 900 + i).split()), 0) for i in range(160)]
    table = spark.createDataFrame([*good, *bad, (5000, None, None), (5001, "", None)], "doc_id long, text string, quality int")
    labels = table.where("doc_id % 4 <> 0 and quality is not null").select("doc_id", "quality")
    model = fit_quality_model(table.drop("quality"), labels)
    scored = score_quality(table, model).collect()
    held_out = [r for r in scored if r["doc_id"] % 4 == 0 and r["quality"] is not None]
    assert sum((r["score"] >= 0.3) == (r["quality"] == 1) for r in held_out) >= 0.95 * len(held_out)
    assert len(scored) == 322 and all(0 <= r["score"] <= 1 for r in scored)


def test_archives_round_trip(spark, scratch):
    tricky = "x\r\n\r\nWARC/1.1\r\n\r\n" * 9 + "\r\n"
    pages = [(1, "http://a.example/ b", tricky), (2, None, tricky), (3, "u", None), (4, "u", ""), (5, "ü", "é" * 70), (6, "u", "small"), (7, "u", "small")]
    write_stream_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/streams")
    index = normalise_archives(spark, f"{scratch}/streams", f"file://{scratch}/records")
    got = {r["id"]: r for r in read_records(index, f"file://{scratch}/records").withColumn("id", record_key("record_id")).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7]
    for key, _, html in pages:
        body = (html or "").encode()
        assert (got[key]["payload_bytes"], got[key]["payload_digest"]) == (len(body), hashlib.sha256(body).hexdigest())
        assert got[key]["record_type"] == ("revisit" if key == 2 else "response")
        assert got[key]["payload"] == (None if key == 2 else body)
    assert got[2]["refers_to"] == got[1]["record_id"]


def test_conversations_follow_quotes(spark):
    first, second = "Where is the spare key kept now?\nI looked everywhere at home.", "It is under the old flower pot."
    nested = f"Thanks, found it there.\n\nOn Monday, Bo wrote:\n> {second}\n>\n> On Sunday, Al wrote:\n> > WHERE is the spare key kept now?\n> > I looked everywhere at home."
    wrapped = "Not in the shed, then?\n> Where is the spare key\n> kept now? I looked everywhere\n> at home."
    messages = [("a", 1, 1, first), ("b", 1, 2, f"{second}\n> {first.splitlines()[0]}"), ("c", 1, 3, nested), ("d", 1, 4, wrapped), ("e", 2, 5, f"Other list.\n> {second}"), ("f", 1, 6, None)]
    got = rebuild_conversations(spark.createDataFrame(messages, "message_id string, channel long, sent long, text string")).collect()
    found = {r["message_id"]: (r["conversation_id"], r["reply_to"], r["depth"], r["position"]) for r in got}
    assert found == {"a": ("a", None, 0, 0), "b": ("a", "a", 1, 1), "c": ("a", "b", 2, 2), "d": ("a", "a", 1, 3), "e": ("e", None, 0, 0), "f": ("f", None, 0, 0)}
    assert {r["message_id"]: r["body"] for r in got}["c"] == "Thanks, found it there."
