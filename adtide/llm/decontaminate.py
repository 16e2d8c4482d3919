"""Find documents that contain benchmark items, allowing a few edits.

An item of ``n`` characters may differ in ``k`` of them (``error_rate`` of
its length).  Cut into ``k + 1`` pieces, at least one piece then stands in
the text unchanged: ``k`` edits cannot touch them all.  One pass over a text
finds all pieces of all items at once; around each hit Myers' bit-parallel
algorithm computes the item's edit distance to the text.

Case and the kind of white space do not matter.  The items are a stated
query set: they are sent to the tasks in blocks of bounded size, and every
block is matched against all documents.  Defined results: null and empty
texts match nothing, nor do null and empty items; an item found several
times counts once with its smallest distance; repeated rows give repeated
results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm.common import documents, row_key
from adtide.session import written

# Up to this many keys of rows to drop (about 60 MB in memory) are sent to every executor; more are joined by a shuffle.
KEYS_TO_SEND = 1_000_000
ERROR_RATE = 0.05
ITEM_CHARS_PER_BLOCK = 4_000_000


def normalized(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def distance(item: str, text: str, most: int) -> int:
    """Smallest number of edits that turn ``item`` into some part of ``text``; ``most + 1`` if more.

    The bits of one integer hold the differences of a whole column of the
    edit-distance table, which may start anywhere in the text.
    """
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, now, best = every, 0, len(item), len(item)
    for c in text:
        same = places.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(across | up) & every, up & across
        if rise & last:
            now += 1
        elif fall & last:
            now -= 1
        rise, fall = rise << 1 & every, fall << 1 & every
        vertical = same | down
        up, down = fall | ~(vertical | rise) & every, rise & vertical
        if now < best:
            best = now
    return best if best <= most else most + 1


class Matcher:
    """All pieces of a block of ``(id, text)`` items in one automaton."""

    def __init__(self, items: list[tuple], error_rate: float):
        self.items = []
        found: dict[str, list[tuple[int, int]]] = {}
        for item_id, raw in items:
            text = normalized(raw)
            if not text:
                continue
            most = int(len(text) * error_rate)
            cuts = [len(text) * i // (most + 1) for i in range(most + 2)]
            for start, end in zip(cuts, cuts[1:]):
                found.setdefault(text[start:end], []).append((len(self.items), end))
            self.items.append((item_id, text, most))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, places)
        if found:
            self.automaton.make_automaton()

    def match(self, raw: str | None) -> dict:
        """Smallest distance of each item that the text contains."""
        text = normalized(raw)
        best: dict[int, int] = {}
        checked: dict[int, int] = {}
        if not text or not self.items:
            return {}
        for end, places in self.automaton.iter(text):
            for which, offset in places:
                _, item, most = self.items[which]
                start = end + 1 - offset
                # Pieces of one unedited stretch all point to the same start.
                if best.get(which) == 0 or checked.get(which) == start:
                    continue
                checked[which] = start
                window = text[max(0, start - most):start + len(item) + most]
                edits = 0 if item in window else distance(item, window, most)
                if edits <= most and edits < best.get(which, most + 1):
                    best[which] = edits
        # Several texts may share an id: the nearest comes last and stays.
        return {self.items[w][0]: d for w, d in sorted(best.items(), key=lambda found: -found[1])}


def find_items(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """``doc_id, item_id, distance`` for every item that a document contains."""
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // ITEM_CHARS_PER_BLOCK
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def against(block: list[tuple]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(block, error_rate)
            for batch in batches:
                rows = [{"doc_id": doc_id, "item_id": item, "distance": edits}
                        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                        for item, edits in matcher.match(text.as_py()).items()]
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                    [("doc_id", pa.int64()), ("item_id", pa.int64()), ("distance", pa.int32())]))

        return texts.mapInArrow(run, "doc_id long, item_id long, distance int")

    of_block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    return reduce(DataFrame.unionAll, [
        against([tuple(r) for r in items.where(of_block == b).collect()]) for b in range(blocks)])


def without_items(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """Rows of ``docs`` that contain no item; columns unchanged."""
    keyed = docs.select(row_key(docs).alias("doc_id"), "text")
    found = written(find_items(keyed, items, error_rate).select(F.col("doc_id").alias("_key")).distinct(), "item-holders")
    if found.count() <= KEYS_TO_SEND:
        found = F.broadcast(found)  # the texts then stay where they are
    return docs.join(found, row_key(docs) == F.col("_key"), "left_anti")


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and its edit distance."""
    return find_items(documents(spark, tables_dir), benchmark(spark, tables_dir))
