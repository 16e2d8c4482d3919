"""Link near-duplicate documents by the Jaccard similarity of their word shingles.

A document is the set of its distinct runs of ``words`` words.  Every set is
put in one global order, rarest shingles first.  Two sets that are similar
enough share a shingle among the first few of each, so only those prefixes
are joined.  Of the pairs that meet there,

* the length filter drops sets of too different sizes,
* the positional filter drops pairs whose shingles after the meeting point
  are too few,
* the suffix filter cuts the order of hashes at fixed points and drops pairs
  whose numbers of shingles between the points differ too much,

and the rest are compared in full, once per pair.

Equal sets are one node from the start.  Large groups of near copies would
still give pairs without end, so each prefix shingle first links its holders
to one of them, the one with the fewest rare shingles.  Only holders that
are then still in different groups are compared with each other.  No link
between groups is lost, and no group is spelled out in pairs.

How rare a shingle is comes from a table of counts of fixed size, filled from
all documents, in which many shingles share a place.  The most frequent ones
are therefore counted by name, in a sketch that holds every shingle with more
than one in ``FREQUENT`` of all occurrences.  Both decide the order only: any
order gives the same links.

Texts are never shuffled to be compared.  A bit array of fixed size tells the
tasks which documents stand in some pair, and they send the sets of those.

Defined results: a text with fewer words than a shingle is one shingle; a
text without words, or null, is linked with nothing; repeated rows are linked
with each other; different texts under one id are compared each on its own;
an empty table gives an empty result.  ``keep_one_of_each`` decides on each row
by itself, whatever other rows have its id, and keeps one row of each group:
that with the smallest id, where rows without id come last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm.common import documents, row_key
from adtide.operators.components import components
from adtide.session import written

COUNT_BITS = 18
FREQUENT = 1 << 15
WANTED_BITS = 24
PART_BITS = 8  # finer parts tell long texts apart that share no more than a passage
SETS_AT_ONCE = 500
MAX_KNOWN_WORDS = 500_000
SHINGLES_AT_ONCE = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """64-bit hash of each word, computed once while it stays in the table."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a UTF-8 text; A-Z count as a-z."""
    found = text.lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    known = _word_hashes()
    hashes = np.fromiter(map(known.__getitem__, found), dtype=np.uint64, count=len(found))
    size = min(words, len(found))
    mixed = np.full(len(found) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        mixed = (mixed ^ mixed >> np.uint64(29)) * _MIX + hashes[k:len(hashes) - size + 1 + k]
    mixed = (mixed ^ mixed >> np.uint64(32)) * _MIX
    return np.unique(mixed)


def set_hash(found: np.ndarray) -> int:
    """Signed 64-bit hash of a whole shingle set."""
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))


def _frequent(names: np.ndarray, counts: np.ndarray, most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """Sum up counts by name and reduce them to the ``most`` greatest (Misra and Gries)."""
    order = np.argsort(names)
    names, counts = names[order], counts[order]
    first = np.flatnonzero(np.r_[True, names[1:] != names[:-1]]) if len(names) else np.zeros(0, np.int64)
    names, counts = names[first], np.add.reduceat(counts, first) if len(first) else counts
    if len(names) > most:
        counts = counts - np.partition(counts, -most - 1)[-most - 1]
        names, counts = names[counts > 0], counts[counts > 0]
    return names, counts


class Rarity:
    """How many documents hold a shingle, exactly enough to put shingles in order."""

    def __init__(self, table: np.ndarray, names: np.ndarray, counts: np.ndarray):
        self.names = names
        # What is counted by name does not make its neighbours in the table look frequent.
        self.table = table.copy()
        np.subtract.at(self.table, (names >> np.uint64(64 - COUNT_BITS)).astype(np.int64), counts)
        self.counts = counts + max(0, int(self.table.max(initial=0)))

    def order(self, found: np.ndarray) -> np.ndarray:
        """Places of sorted shingles from the rarest to the most frequent."""
        weight = self.table[(found >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
        if len(self.names):
            place = np.minimum(np.searchsorted(self.names, found), len(self.names) - 1)
            weight = np.where(self.names[place] == found, self.counts[place], weight)
        return np.argsort(weight, kind="stable")


def shingle_rarity(docs: DataFrame, words: int) -> Rarity:
    """Count the shingles of all documents: by hash range, and the most frequent by name."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        names, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            texts, begin = batch.column(1), 0
            while begin < len(texts):
                found, size = [], 0
                while begin < len(texts) and size < SHINGLES_AT_ONCE:
                    found.append(shingles(texts[begin].as_py() or b"", words))
                    size, begin = size + len(found[-1]), begin + 1
                every = np.concatenate(found)
                total += np.bincount((every >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
                once = np.sort(every)
                first = np.flatnonzero(np.r_[True, once[1:] != once[:-1]]) if len(once) else np.zeros(0, np.int64)
                times = np.diff(np.r_[first, len(once)])
                some = times > 1  # a single occurrence here adds nothing that lasts
                names, counts = _frequent(np.concatenate([names, once[first][some]]), np.concatenate([counts, times[some]]))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[np.zeros(len(used), bool), np.ones(len(names), bool)]),
             pa.array(np.r_[used, names.view(np.int64)]), pa.array(np.r_[total[used], counts])], names=["named", "place", "n"])

    rows = written(_texts(docs).mapInArrow(count, "named boolean, place long, n long"), "shingle-counts")
    summed = rows.groupBy("named", "place").agg(F.sum("n").alias("n"))
    slots = summed.where("NOT named").toArrow()
    table = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    table[slots["place"].to_numpy()] = slots["n"].to_numpy()
    named = summed.where("named").orderBy(F.desc("n"), "place").limit(FREQUENT).toArrow()
    return Rarity(table, *_frequent(named["place"].to_numpy().view(np.uint64), named["n"].to_numpy()))


def prefixes(docs: DataFrame, words: int, percent: int, rarity: Rarity) -> DataFrame:
    """Per document: its ``key``, set size ``n``, ``node`` (hash of the set), ``prefix`` and numbers in ``parts``."""
    schema = "doc_id long, key long, n long, node long, prefix array<long>, parts array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, key in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                found = shingles(text.as_py() or b"", words)
                n = len(found)
                order = rarity.order(found)
                least = -(-n * percent // 100)  # what a similar set must share with this one
                kept = found[order[:n - least + 1]]
                rows.append((doc_id, key, n, set_hash(found), kept.view(np.int64),
                             np.bincount((found >> np.uint64(64 - PART_BITS)).astype(np.int64), minlength=1 << PART_BITS).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                    [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32())])],
                names=["doc_id", "key", "n", "node", "prefix", "parts"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), row_key(docs).alias("key"))
    return texts.mapInArrow(run, schema)


def _least_overlap(percent: int) -> F.Column:
    """Shingles that sets of sizes ``a.n`` and ``b.n`` must share."""
    return F.ceil((F.col("a.n") + F.col("b.n")) * percent / F.lit(100 + percent) - F.lit(1e-9))


def _meeting(left: DataFrame, right: DataFrame, percent: int, condition: F.Column) -> DataFrame:
    """Distinct pairs ``a, b`` of nodes that share a prefix shingle and pass length and position."""
    rest = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    sizes = F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent
    return (left.alias("a").join(right.alias("b"), F.col("a.shingle") == F.col("b.shingle"))
            .where(condition & sizes & (rest >= _least_overlap(percent)))
            .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct())


def _bit_place(key: str) -> F.Column:
    return F.pmod(F.col(key), F.lit(1 << WANTED_BITS))


def _wanted_bits(rows: DataFrame) -> np.ndarray:
    """A bit array of fixed size in which the place of each ``key`` is set."""
    places = rows.select(_bit_place("key").alias("place"))
    found = places.groupBy(F.floor(F.col("place") / 8).alias("k")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(place % 8 AS int))")).alias("bits")).toArrow()
    out = np.zeros(1 << (WANTED_BITS - 3), dtype=np.uint8)
    out[found["k"].to_numpy()] = found["bits"].to_numpy()
    return out


def _similar(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs whose sets are similar enough, by suffix filter and full comparison."""
    parts = nodes.select("node", "n", "parts")
    apart = F.aggregate(F.zip_with("a.parts", "b.parts", lambda x, y: F.abs(x - y)), F.lit(0), lambda s, x: s + x)
    near = written(
        pairs.join(parts.withColumnRenamed("node", "a").alias("a"), "a")
        .join(parts.withColumnRenamed("node", "b").alias("b"), "b")
        .where(apart <= F.col("a.n") + F.col("b.n") - 2 * _least_overlap(percent)).select("a", "b"), "shingle-pairs")

    named = written(near.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                    .join(nodes.select("node", "key"), "node"), "shingle-wanted")
    wanted = _wanted_bits(named)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(0).to_numpy(zero_copy_only=False)
            likely = np.flatnonzero(wanted[place >> 3] >> (place & 7).astype(np.uint8) & 1)
            for start in range(0, len(likely), SETS_AT_ONCE):
                sets = [shingles(batch.column(1)[k].as_py() or b"", words) for k in likely[start:start + SETS_AT_ONCE].tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_hash(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    names=["node", "found"])

    texts = docs.select(row_key(docs).alias("key"), F.col("text").cast("binary").alias("text")).select(
        _bit_place("key").alias("place"), "text")
    sets = written(texts.mapInArrow(run, "node long, found array<long>").join(named.select("node"), "node", "left_semi")
                   .dropDuplicates(["node"]), "shingle-sets")
    shared = F.size(F.array_intersect("x", "y"))
    return (near.join(sets.select(F.col("node").alias("a"), F.col("found").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("found").alias("y")), "b")
            .where(shared * 100 >= (F.size("x") + F.size("y") - shared) * percent).select("a", "b"))


def linked_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``, ``key`` (hash of the row) and ``is_first`` of every row of ``docs``.

    Documents link when their sets share ``percent`` of the shingles in
    either; ``component_id`` is the smallest id that links reach, and
    ``is_first`` marks the row of a group that stands for it.
    """
    rows = written(prefixes(docs, words, percent, shingle_rarity(docs, words)), "shingle-prefixes")
    # Of the rows of a set, the one with the smallest id stands for it; rows without id come last.
    rank = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")
    first = rows.where("n > 0").groupBy("node").agg(F.min(rank).alias("rank")).select("node", "rank", F.col("rank.key").alias("key"))
    nodes = written(rows.join(first, ["node", "key"]).dropDuplicates(["node"]), "shingle-nodes")
    places = nodes.select("node", "n", F.posexplode("prefix").alias("place", "shingle"))
    common = places.groupBy("shingle").agg(F.count("*").alias("_times")).where("_times > 1").select("shingle")
    places = written(places.join(common, "shingle"), "shingle-places")

    # Of a shingle's holders, the one that has it earliest has the fewest rarer ones.
    centre = places.groupBy("shingle").agg(F.min(F.struct("place", "n", "node")).alias("c")).select("shingle", "c.*")
    pairs = _meeting(places, centre, percent, F.col("a.node") != F.col("b.node"))
    links = written(_similar(pairs, nodes, docs, words, percent), "shingle-links")
    groups = components(links)

    named = places.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = named.groupBy("shingle").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
    open_ = written(named.join(split.where("_low < _high").select("shingle"), "shingle"), "shingle-open")
    pairs = _meeting(open_, open_, percent, (F.col("a.node") < F.col("b.node"))
                     & (F.col("a.component") != F.col("b.component")))
    more = _similar(pairs, nodes, docs, words, percent)
    groups = components(links.unionAll(more))

    named = nodes.select("node", "rank").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("rank").alias("first"))
    names = written(named.join(lowest, "component").select("node", "first"), "shingle-names")
    linked = F.col("n") > 0
    return (rows.select("doc_id", "key", "n", "node").join(names, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(linked, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"), "key",
                    (~linked | (F.col("key") == F.col("first.key"))).alias("is_first")))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of ``docs``; of rows that are equal in every column one stays.  Columns unchanged."""
    key = "_key"
    while key in docs.columns:
        key += "_"
    kept = linked_groups(docs, words, percent).where("is_first").select(F.col("key").alias(key)).distinct()
    # Rows meet by their hash once, both to be chosen and to lose their repeats.
    return docs.withColumn(key, row_key(docs)).join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by nine tenths."""
    return linked_groups(documents(spark, tables_dir), words=3, percent=90).drop("key", "is_first")
