"""Count the tokens of texts with a whole-token shortcut.

A word-level BPE tokenizer splits a text into pre-tokens and merges each on its own. Many of its
vocabulary strings come out as one token when encoded alone; ``whole_tokens`` proves for each
which do. Such pre-tokens count as one without running the merges, and only the rest go through
the library, once for each distinct string a worker remembers.

The counts equal the library's. Texts that hold one of the tokenizer's special strings, or
characters outside Latin-1 or control characters, whose splitting depends on Unicode versions, are
counted by the library as a whole.

Defined results: null and empty texts have 0 tokens; repeated rows are counted each; an empty
table gives an empty result.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from strumline.session import ship_package

#: Distinct strings whose counts a worker remembers at a time.
REMEMBERED = 1_000_000

_ODD = re.compile(r"[^\t-\r\x20-\x7E\xA0-\xFF]")


def load_tokenizer(path: str) -> Tokenizer:
    """A word-level BPE tokenizer file, checked to be of the kind this module can split."""
    tokenizer = Tokenizer.from_file(path)
    _pattern(tokenizer)
    return tokenizer


def _pattern(tokenizer: Tokenizer) -> str:
    config = json.loads(tokenizer.to_str())
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    lowers = {"type": "Lowercase"} in (config["normalizer"] or {}).get("normalizers", [])
    if not (lowers and steps and steps[0]["type"] == "Split" and steps[0]["invert"] and config["model"]["end_of_word_suffix"]):
        raise ValueError("a tokenizer that lower-cases, splits by a pattern and marks word ends is needed")
    return steps[0]["pattern"]["Regex"]


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary strings that encode alone as exactly one token."""
    suffix = json.loads(tokenizer.to_str())["model"]["end_of_word_suffix"]
    decoder = decoders.ByteLevel()
    strings = [decoder.decode([t.removesuffix(suffix)]) for t in tokenizer.get_vocab() if t.endswith(suffix)]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return sorted({s for s, e in zip(strings, encoded) if len(e.ids) == 1})


class TokenCounter:
    """Token counts of texts, equal to ``len(tokenizer.encode(text, add_special_tokens=False))``."""

    def __init__(self, tokenizer: Tokenizer, whole: list[str]):
        self.tokenizer, self.whole = tokenizer, dict.fromkeys(whole, 1)
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.known = dict(self.whole)
        pattern = _pattern(tokenizer)
        for kind in "LN":  # the Latin-1 characters of each Unicode property
            members = "".join(c for c in map(chr, range(256)) if unicodedata.category(c)[0] == kind)
            pattern = pattern.replace(rf"\p{{{kind}}}", members)
        self.split = re.compile(pattern).findall

    def count(self, texts: list[str | None]) -> list[int]:
        counts, words = [0] * len(texts), {}
        for i, text in enumerate(texts):
            if text and (_ODD.search(text) or any(s in text for s in self.special)):
                counts[i] = len(self.tokenizer.encode(text, add_special_tokens=False).ids)
            elif text:
                words[i] = self.split(text.lower())
        if len(self.known) > REMEMBERED:
            self.known = dict(self.whole)
        new = list(set().union(*words.values()).difference(self.known))
        merged = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update((w, len(e.ids)) for w, e in zip(new, merged))
        for i, found in words.items():
            counts[i] = sum(map(self.known.__getitem__, found))
        return counts


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add ``name``, the number of tokens of each whole text."""
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer = load_tokenizer(tokenizer_file)
    # The tokenizer file and its vocabulary have a fixed size.
    shared = spark.sparkContext.broadcast((tokenizer.to_str(), whole_tokens(tokenizer)))

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core for each task
        counter = getattr(shared, "counter", None)
        if counter is None:
            definition, whole = shared.value
            counter = shared.counter = TokenCounter(Tokenizer.from_str(definition), whole)
        counts: list[int] = []
        for at in range(0, len(column), 500):
            counts += counter.count(column.slice(at, 500).to_pylist())
        return pa.array(counts, pa.int64())

    return docs.withColumn(name, count(F.col(text)))
