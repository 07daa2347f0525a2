"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Java pattern of a word between ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
#: Java pattern of a run of letters, digits and non-ASCII characters.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A table of at most this many narrow rows is sent to every task; larger ones are joined by shuffle.
BROADCAST_ROWS = 200_000


def with_size_hint(small: DataFrame) -> DataFrame:
    """Mark a stored, narrow table for broadcast if its row count is within BROADCAST_ROWS."""
    within = small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return F.broadcast(small) if within else small


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def fresh(df: DataFrame, name: str) -> str:
    """``name``, extended until no column of ``df`` is called so (names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
