"""Conversations from mail-like messages, linked by the passages that replies quote.

Quoted lines carry one mark per level.  Every quoted passage is normalised and
hashed, and finds the message that last wrote it; the outermost level names
the message answered.  The result has each message's own words in reply order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.llm.workspace import Workspace

MARKS = re.compile(r"^(?:[ \t]?>)+")
HEADING = re.compile(r"^\s*(?:on\b.*\bwrote|am\b.*\bschrieb.*|le\b.*\ba écrit|el\b.*\bescribió)\s*:\s*$", re.IGNORECASE)
"""Lines that mail programs put above a quotation."""

SENTENCE_END = re.compile(r"(?<=[.!?])\s+|(?<=[。！？])\s*")


def quote_passages(text: str) -> list[tuple[int, str]]:
    """``(level, passage)`` of a message: runs of lines of one quote level, split at blank lines.

    Level 0 is the writer's own text.  Lines that only announce a quotation are left out.
    """
    passages: list[tuple[int, list[str]]] = []
    running = -1
    for line in text.splitlines():
        marks = MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        words = line[marks.end() if marks else 0 :]
        if not words.strip() or HEADING.match(words):
            running = -1
            continue
        if level != running:
            passages.append((level, []))
            running = level
        passages[-1][1].append(words.strip())
    return [(level, "\n".join(lines)) for level, lines in passages]


def passage_hash(passage: str) -> int:
    """Hash of a passage without regard to case, line breaks and spacing."""
    plain = " ".join(passage.lower().split())
    return int.from_bytes(hashlib.blake2b(plain.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def passage_parts(passage: str) -> list[tuple[int, str]]:
    """``(grain, part)``: the whole passage as grain 0, its sentences as 1 and its lines as 2, where it has several."""
    parts = [(0, passage)]
    for grain, some in ((1, SENTENCE_END.split(passage.replace("\n", " "))), (2, passage.split("\n"))):
        some = [part for part in some if part.strip()]
        if len(some) > 1:
            parts += [(grain, part) for part in some]
    return parts


PARSED = pa.list_(
    pa.struct([("level", pa.int32()), ("passage", pa.int32()), ("grain", pa.int32()), ("hash", pa.int64()), ("size", pa.int32())])
)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own, parts = [], []
        for text in batch.column(2).to_pylist():
            passages = quote_passages(text or "")
            own.append("\n\n".join(p for level, p in passages if level == 0))
            parts.append(
                [
                    {"level": level, "passage": k, "grain": grain, "hash": passage_hash(part), "size": len(part)}
                    for k, (level, passage) in enumerate(passages)
                    for grain, part in passage_parts(passage)
                ]
            )
        columns = [batch.column(0), batch.column(1), pa.array(own, pa.string()), pa.array(parts, PARSED)]
        yield pa.RecordBatch.from_arrays(columns, ["place", "number", "own_text", "passages"])


def link_quotations(
    messages: DataFrame, place_col: str = "place", number_col: str = "number", text_col: str = "text"
) -> DataFrame:
    """Builds conversations from quoting messages.

    ``place_col`` names the list or mailbox that messages were sent to and
    ``number_col`` their order in it.  Returns one row per message:
    ``place_col, number_col, answers, conversation, depth, own_text``.
    ``answers`` is the earlier message whose words the reply quotes most at its
    outermost matching level (ties to the earliest), null where it quotes none;
    ``conversation`` is the first message of the chain and ``depth`` the
    distance from it.  Sorting by conversation, depth and number gives reply order.

    Passages are looked up within a place; one written several times belongs to
    its latest writer before the reply, and one that nobody wrote as a whole
    passage is looked up by its sentences, then by its lines.  Null and empty texts quote nothing.  Of rows that repeat
    a place and number, the greatest text counts.  Rows without a place or
    number are left out.  Further columns are ignored; an empty table stays empty.
    """
    work = Workspace(messages.sparkSession, "quotations")
    rows = messages.select(F.col(place_col).alias("place"), F.col(number_col).cast("long").alias("number"), F.col(text_col).alias("text"))
    rows = rows.filter("place is not null and number is not null").groupBy("place", "number").agg(F.max("text").alias("text"))
    kind = rows.schema["place"].dataType.simpleString()
    schema = f"place {kind}, number long, own_text string, passages array<struct<level: int, passage: int, grain: int, hash: long, size: int>>"
    parsed = work.save(rows.mapInArrow(_parse, schema), "parsed")

    passages = parsed.select("place", "number", F.explode("passages").alias("p")).select("place", "number", "p.*")
    earlier = Window.partitionBy("place", "hash").orderBy("number").rangeBetween(Window.unboundedPreceding, -1)
    whole = F.max(F.when(F.expr("level = 0 and grain = 0"), F.col("number"))).over(earlier)
    part = F.max(F.when(F.expr("level = 0"), F.col("number"))).over(earlier)
    quoted = passages.withColumn("writer", F.coalesce(whole, part)).filter("level > 0 and writer is not null")
    coarsest = F.min("grain").over(Window.partitionBy("place", "number", "passage"))
    quoted = quoted.withColumn("coarsest", coarsest).filter("grain = coarsest")
    votes = quoted.groupBy("place", "number", "level", "writer").agg(F.sum("size").alias("size"))
    nearest = F.max(F.struct(-F.col("level"), "size", -F.col("writer"), "writer")).alias("best")
    answers = votes.groupBy("place", "number").agg(nearest).select("place", "number", F.col("best.writer").alias("answers"))
    answers = work.save(answers, "answers")

    # Each round doubles the distance that a pointer spans, until it rests on a message that answers none.
    reach = answers.select("place", "number", F.col("answers").alias("upto"), F.lit(1).cast("long").alias("depth"))
    moving = True
    while moving:
        ahead = reach.select("place", F.col("number").alias("upto"), F.col("upto").alias("next"), F.col("depth").alias("more"))
        moved = reach.join(ahead, ["place", "upto"], "left").select(
            "place",
            "number",
            F.coalesce("next", "upto").alias("upto"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moving"),
        )
        moved = work.save(moved, "reach")
        work.drop(reach)
        moving = not moved.filter("moving").isEmpty()
        reach = moved
    # Joined on their own first, so that the texts move at most once, and not at all beside a small table.
    found = work.lookup(answers.join(reach.drop("moving"), ["place", "number"], "left"), "linked")
    linked = parsed.drop("passages").join(found, ["place", "number"], "left")
    return linked.select(
        F.col("place").alias(place_col),
        F.col("number").alias(number_col),
        "answers",
        F.coalesce("upto", "number").alias("conversation"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "own_text",
    )
