"""Rebuild conversations from messages that quote each other.

Replies in mail and forum archives repeat what they answer in lines marked
``>``, once for each level.  A message is split into its own words and the
passages it quotes.  Passages are normalised and hashed; the hash finds the
message of the same archive that wrote the passage last before the reply.  A reply's parent
is the latest earlier message that it quotes at the first level; where that
level finds none, the next level is tried.  Following parents up to
the first message gives the conversation, ordered by reply depth and time,
with every quotation removed.

Defined results: a null or empty text has no own words and quotes nothing;
rows with the same message id are one message, of which the first text in
sort order counts; a passage that nobody wrote links to nothing; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtide.session import written


_MARKS = re.compile(r"^(?:[ \t]?>)+")
_ATTRIBUTION = re.compile(r"^(On|Am|Le|El) .{0,200}:$")
PARSED = "message string, own string, passages array<struct<level:int,hash:string>>"


def passage_hash(text: str) -> str:
    """Hash of a passage's words: case, spacing and punctuation do not matter.

    A passage without words is told by its signs.
    """
    return hashlib.sha256(" ".join(re.findall(r"\w+", text.lower()) or text.split()).encode()).hexdigest()[:32]


def parse(text: str | None) -> tuple[str, list[dict]]:
    """A message's own words and the hashes of its passages; level 0 is its own.

    A passage ends at a blank line or where the quote level changes.
    """
    blocks: list[tuple[int, list[str]]] = []
    open_ = False
    for line in (text or "").split("\n"):
        marks = _MARKS.match(line)
        level, rest = (marks[0].count(">"), line[marks.end():]) if marks else (0, line)
        if not rest.strip():
            open_ = False
        elif open_ and blocks[-1][0] == level:
            blocks[-1][1].append(rest.strip())
        else:
            blocks.append((level, [rest.strip()]))
            open_ = True
    for i, (level, lines) in enumerate(blocks[:-1]):
        # The line that introduces a quotation belongs to neither side.
        if blocks[i + 1][0] == level + 1 and _ATTRIBUTION.match(lines[-1]):
            lines.pop()
    blocks = [(level, lines) for level, lines in blocks if lines]
    own = "\n\n".join("\n".join(lines) for level, lines in blocks if level == 0)
    return own, [{"level": level, "hash": passage_hash("\n".join(lines))} for level, lines in blocks]


def _parsed(messages: DataFrame) -> DataFrame:
    kind = pa.schema([("message", pa.string()), ("own", pa.string()), ("passages", pa.list_(
        pa.struct([("level", pa.int32()), ("hash", pa.string())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(m, *parse(t)) for m, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_pylist([dict(zip(kind.names, r)) for r in rows], schema=kind)

    return messages.select("message", "text").mapInArrow(run, PARSED)


def _latest_writers(passages: DataFrame) -> DataFrame:
    """Quotations with ``writer``: ``sent, message`` of the latest earlier message that wrote the passage.

    Writers and quotations of a passage stand in one order of time, along which
    the last writer is carried.  The order is cut into ranges of similar size,
    so a passage that very many messages hold is shared among tasks, and no
    pairs are built.
    """
    order = ["sent", "writes", "message"]  # a quotation stands before the writers of its own time
    rows = (passages.where("sent is not null").withColumn("writes", F.col("level") == 0)
            .repartitionByRange("archive", "hash", *order).withColumn("range", F.spark_partition_id()))
    rows = written(rows, "quote-ranges")
    wrote = F.when(F.col("writes"), F.struct("sent", "message"))
    ranges = rows.groupBy("archive", "hash", "range").agg(F.max(wrote).alias("last"))
    earlier = Window.partitionBy("archive", "hash").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.withColumn("before", F.max("last").over(earlier)).where("before is not null").drop("last")
    inside = (Window.partitionBy("archive", "hash", "range").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("inside", F.last(wrote, ignorenulls=True).over(inside)).where(~F.col("writes"))
            .join(before, ["archive", "hash", "range"], "left")
            .withColumn("writer", F.coalesce("inside", "before")).where("writer is not null"))


def parents(passages: DataFrame) -> DataFrame:
    """``message, parent`` from rows of ``archive, message, sent, level, hash``."""
    nearest = F.max(F.struct((-F.col("level")).alias("near"), "writer.sent", "writer.message"))
    return _latest_writers(passages).groupBy("message").agg(nearest["message"].alias("parent"))


def _depths(links: DataFrame) -> DataFrame:
    """``message, root, depth`` by doubling the distance each message looks up at every step.

    A message that has reached its root stays as a place where others look,
    but looks no further, so later steps join those of long conversations only.
    """
    rows = written(links.select("message", F.coalesce("parent", "message").alias("root"),
                                F.col("parent").isNotNull().cast("int").alias("depth")), "quote-links")
    found, climbing = rows.where("depth = 0"), rows.where("depth > 0")
    while climbing.take(1):
        above = found.unionAll(climbing).where("depth > 0").select(
            F.col("message").alias("root"), F.col("root").alias("_root"), F.col("depth").alias("_depth"))
        step = written(climbing.join(above, "root", "left").select(
            "message", F.coalesce("_root", "root").alias("root"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"), F.col("_root").isNotNull().alias("moved")),
            "quote-links")
        found = found.unionAll(step.where("NOT moved").drop("moved"))
        climbing = step.where("moved").drop("moved")
    return found


def conversations(messages: DataFrame) -> DataFrame:
    """Conversations from rows of ``archive, message, sent, role, text``.

    Returns ``conversation`` (its first message), ``depth``, ``sent``,
    ``message``, ``parent``, ``role`` and ``text`` without quotations; sorting
    by the first four gives every conversation in reply order.
    """
    first = F.min(F.struct("sent", "archive", "role", "text")).alias("m")
    unique = messages.where("message is not null").groupBy(F.col("message").cast("string")).agg(first)
    unique = unique.select("message", F.coalesce("m.archive", F.lit("")).alias("archive"), "m.sent", "m.role", "m.text")
    unique = written(unique, "quote-messages")
    parsed = written(_parsed(unique), "quote-passages")
    about = unique.select("message", "archive", "sent", "role")
    passages = parsed.select("message", F.inline("passages")).join(about.drop("role"), "message")
    links = written(about.select("message").join(parents(passages), "message", "left"), "quote-parents")
    return (_depths(links).withColumnRenamed("root", "conversation").join(about, "message")
            .join(links, "message").join(parsed.select("message", F.col("own").alias("text")), "message")
            .select("conversation", "depth", "sent", "message", "parent", "role", "text"))
