"""Rebuild conversations from messages that quote each other.

Mail and forum messages repeat what they answer as quoted lines ("> ", "> > "). Each message is
parsed into its own text and its quoted passages by nesting level. Passages are normalised, so
that case, punctuation and line wrapping don't matter, hashed, and joined to the earliest message
of the same channel that wrote them. A message answers the author of its outermost quotes; where
those match nothing, as after an edit, the next level decides.

Links always point to earlier messages. Each message finds its conversation's first message by
doubling steps, so long threads take few rounds, and conversations are numbered so that every
message comes after the one it answers.

Defined results: null and empty messages have no text and answer nobody; quotes of unknown passages
stay unlinked; messages of equal order are taken by id; rows that repeat an id count as one; null
channels are a channel; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strumline.operators.ranking import with_global_rank
from strumline.session import cut_lineage, ship_package

#: Single lines count as passages from this many words on; shorter ones repeat by chance.
MIN_LINE_WORDS = 4

_QUOTED = re.compile(r"^((?: ?>)+) ?(.*)$")
_INTRO = re.compile(r"^(?:on\b.*\bwrote|le\b.*\ba écrit|am\b.*\bschrieb.*|el\b.*\bescribió) ?:$", re.IGNORECASE)
_PARSED = "body string, own array<binary>, quoted array<struct<level:int,passage:binary>>"


def _digest(words: list[str]) -> bytes:
    return hashlib.blake2b(" ".join(words).encode(), digest_size=16).digest()


def _passages(lines: list[str]) -> set[bytes]:
    """Hashes of the block as a whole and of each of its longer lines."""
    split = [re.findall(r"\w+", line.lower()) for line in lines]
    whole = [w for words in split for w in words]
    return {_digest(words) for words in split if len(words) >= MIN_LINE_WORDS} | ({_digest(whole)} if whole else set())


def parse_message(text: str | None) -> tuple[str, set[bytes], set[tuple[int, bytes]]]:
    """The message's own text, the hashes of its passages, and (level, hash) of quoted ones."""
    blocks: list[tuple[int, list[str]]] = []
    for line in (text or "").splitlines():
        match = _QUOTED.match(line)
        level, rest = (match[1].count(">"), match[2]) if match else (0, line)
        if not blocks or blocks[-1][0] != level:
            blocks.append((level, []))
        blocks[-1][1].append(rest)
    for (level, lines), (below, _) in zip(blocks, blocks[1:]):
        while below > level and lines and (not lines[-1].strip() or _INTRO.match(lines[-1].strip())):
            lines.pop()  # "On Monday, Ann wrote:" belongs to the quote below it
    body = "\n".join(line for level, lines in blocks if level == 0 for line in lines).strip()
    quoted = {(level, p) for level, lines in blocks if level for p in _passages(lines)}
    return body, _passages(body.splitlines()), quoted


def _parser():
    @F.arrow_udf(_PARSED)
    def parse(column: pa.Array) -> pa.Array:
        parsed = [parse_message(text) for text in column.to_pylist()]
        item = pa.struct([("level", pa.int32()), ("passage", pa.binary())])
        quoted = [[{"level": n, "passage": p} for n, p in sorted(q)] for _, _, q in parsed]
        arrays = [pa.array([p[0] for p in parsed], pa.string()), pa.array([sorted(p[1]) for p in parsed], pa.list_(pa.binary()))]
        return pa.StructArray.from_arrays([*arrays, pa.array(quoted, pa.list_(item))], ["body", "own", "quoted"])

    return parse


def _threads(replies: DataFrame) -> DataFrame:
    """From (id, reply_to) to each message's first message (``up``) and its distance ``depth``."""
    answers = F.col("reply_to").isNotNull()
    state = cut_lineage(replies.select("id", F.coalesce("reply_to", "id").alias("up"), answers.cast("int").alias("depth"), answers.alias("open")))
    while not state.where("open").isEmpty():
        # Take the steps of the message above; if that had reached the first one, so has this.
        above = state.select(F.col("id").alias("up"), F.col("up").alias("top"), F.col("depth").alias("more"), F.col("open").alias("going"))
        moved = state.where("open").drop("open").join(above, "up")
        moved = moved.select("id", F.col("top").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), F.col("going").alias("open"))
        state = cut_lineage(state.where("not open").unionByName(moved))
    return state.drop("open")


def rebuild_conversations(
    messages: DataFrame, key: str = "message_id", channel: str = "channel", order: str = "sent", text: str = "text"
) -> DataFrame:
    """One row per message: ``message_id``, ``conversation_id`` (its first message), ``reply_to``,
    ``depth`` (answers between the two), ``position`` in the conversation, and ``body``."""
    ship_package(messages.sparkSession)
    rows = messages.where(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.col(channel).alias("channel"), F.struct(F.col(order).alias("sent"), F.col(key).alias("id")).alias("at"),
        _parser()(F.col(text)).alias("parsed"),
    )
    parsed = cut_lineage(rows.select("id", "channel", "at", "parsed.*").dropDuplicates(["id"]))
    written = parsed.select("channel", F.explode("own").alias("passage"), "at").groupBy("channel", "passage").agg(F.min("at").alias("source"))
    written = written.withColumnRenamed("channel", "_channel")
    quoted = parsed.select("id", "channel", "at", F.explode("quoted").alias("q")).select("id", "channel", "at", "q.*")
    found = quoted.join(written, (quoted.passage == written.passage) & F.col("channel").eqNullSafe(F.col("_channel")))
    found = found.where(F.col("source") < F.col("at"))
    # The outermost level first, then the latest message quoted on it.
    answered = found.groupBy("id").agg(F.max(F.struct((-F.col("level")).alias("level"), "source")).alias("best"))
    replies = cut_lineage(
        parsed.select("id", "at", "body").join(answered, "id", "left").select("id", "at", "body", F.col("best.source.id").alias("reply_to"))
    )
    threads = _threads(replies).withColumnRenamed("up", "conversation_id")
    placed = with_global_rank(replies.join(threads, "id"), [F.col("conversation_id"), F.col("at")], "_rank")
    firsts = placed.groupBy("conversation_id").agg(F.min("_rank").alias("_first"))
    return placed.join(firsts, "conversation_id").select(
        F.col("id").alias("message_id"),
        "conversation_id",
        "reply_to",
        "depth",
        (F.col("_rank") - F.col("_first")).alias("position"),
        "body",
    )
