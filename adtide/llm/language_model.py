"""Score documents by a recurrent language model trained on the same corpus.

Every word of the training documents is counted.  The most frequent words, at
least ``KNOWN_WORDS`` where there are so many and more in larger corpora, are
symbols of their own for the network; all others are represented by their
last letter.  The network predicts a word's class and, for known words,
the word; within the class of a last letter a word's probability is its share
of the counts, so rare and unknown words are scored too and the counts of the
whole corpus take part.

Training passes over all training documents once, in ``ROUNDS`` parts.  Each
task trains a copy of the network on its own documents, and the copies'
changes are averaged after every part.  A word's weights are averaged over the
copies that met the word, by how often they did.

Defined results: a null text is empty and holds the end token alone; repeated
rows are scored alike; without training documents every word is unknown; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm.common import documents
from adtide.llm.recurrent import MEMBERS, Network, Trainer, score
from adtide.session import written

END = b"\n"  # no word holds a line feed
KNOWN_WORDS = 65_536
ROUNDS = 3
# Words that a copy of the network trains on in a round, for each word it knows: far more text than a copy's changes take.
WORDS_PER_KNOWN = 64
# Enough text to fill the lanes; a task holds several numbers for each of its words.
BYTES_AT_ONCE = 4 << 20
ENDINGS = 28
SHARED = ("gates", "state", "groups")


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words with A-Z lower-cased, then the end token, of one text after the other; and how many each text has."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, b"").view(pa.string())))
    words = split.flatten().view(pa.binary())
    # Blanks around a text leave empty words.
    real = pc.binary_length(words).to_numpy() > 0
    ends = np.r_[0, np.cumsum(real)][split.offsets.to_numpy()[1:]]
    order = np.insert(np.flatnonzero(real), ends, len(words))
    return pa.concat_arrays([words, pa.array([END], pa.binary())]).take(pa.array(order)), np.diff(ends, prepend=0) + 1


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of batches: each holds one text (the last column) and at most ``BYTES_AT_ONCE`` of others."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // BYTES_AT_ONCE, prepend=0))
        for start, end in pairwise(np.unique([0, *cuts, batch.num_rows]).tolist()):
            yield batch.slice(start, end - start)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, ending, n`` for every distinct token; ``ending`` is the last byte."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rows(batches):
            yield pa.RecordBatch.from_arrays(tokens(rows.column(0))[0].value_counts().flatten(), names=["word", "n"])

    return (docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n"))
            .select("word", F.conv(F.hex(F.substring("word", -1, 1)), 16, 10).cast("int").alias("ending"), "n"))


@dataclass
class Vocabulary:
    """The best-known words and the totals of the classes that hold all others."""

    known: pa.Array             # the most frequent words, by falling count
    counts: np.ndarray          # their counts
    endings: np.ndarray         # class of each last byte, from 0
    sizes: np.ndarray           # per such class: counts plus distinct words plus one
    total: int                  # tokens
    distinct: int               # distinct tokens

    def __post_init__(self):
        self.first_ending = -(-len(self.known) // MEMBERS) * MEMBERS

    def places(self, words: pa.Array) -> np.ndarray:
        """Places of words in ``known`` (-1: absent)."""
        return pc.fill_null(pc.index_in(words, value_set=self.known), -1).to_numpy()

    def symbols(self, places: np.ndarray, rare: pa.Array) -> np.ndarray:
        """Network symbols of words with these places; ``rare`` holds the absent ones."""
        symbols = places.copy()
        last = pc.binary_slice(rare, -1).cast(pa.binary(1)).view(pa.uint8()).to_numpy()
        symbols[places < 0] = self.first_ending + self.endings[last]
        return symbols

    def network(self) -> Network:
        """A network that gives every word its overall frequency until it is trained."""
        known = np.full(self.first_ending, 1e-6)  # places that no word takes
        known[:len(self.counts)] = self.counts + 1
        members = known.reshape(-1, MEMBERS)
        classes = np.r_[members.sum(1), self.sizes]
        return Network(classes / classes.sum(), members / members.sum(1, keepdims=True))


def most_frequent(counts: DataFrame, most: int) -> list:
    """The most frequent words, about ``most``, by falling count.

    Counts are put on a logarithmic scale of a few hundred levels, which are
    taken from the top, so no task sends words that are not kept.  Of the
    level that fits only in part, the hash of a word decides.
    """
    level = F.floor(F.log2("n") * 16)
    wanted, left = F.lit(False), most
    for r in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        if r["count"] > left:
            wanted |= (level == r.level) & (F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(left / r["count"] * (1 << 30)))
            break
        wanted, left = level >= r.level, left - r["count"]
    rows = counts.where(wanted).collect()
    return sorted(rows, key=lambda r: (-r.n, r.word))


def vocabulary(counts: DataFrame) -> Vocabulary:
    rows = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    mass, kinds = np.zeros(256), np.zeros(256)
    for r in rows:
        mass[r.ending], kinds[r.ending] = r.n, r.v
    total, distinct = int(mass.sum()), int(kinds.sum())
    top = most_frequent(counts, max(KNOWN_WORDS, int(32 * distinct ** 0.5)))
    for r in top:
        mass[r.ending] -= r.n
        kinds[r.ending] -= 1
    endings = np.full(256, ENDINGS - 1)
    endings[np.argsort(-mass, kind="stable")[:ENDINGS - 1]] = np.arange(ENDINGS - 1)
    sizes = np.bincount(endings, mass + kinds, minlength=ENDINGS) + 1
    return Vocabulary(pa.array([bytes(r.word) for r in top], pa.binary()), np.array([r.n for r in top], dtype=float),
                      endings, sizes, total, distinct)


def _blocks(network: Network) -> list[tuple[np.ndarray, ...]]:
    """The network's weights in parts that are averaged apart: views whose first axis is what a weight counts for."""
    w, known = network.weights, network.known
    return [*_by_group(w["inputs"][:known], MEMBERS ** 2), w["inputs"][known:], *_by_group(w["members"], MEMBERS),
            w["classes"], *[w[name][None] for name in SHARED]]


def _by_group(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return np.split(rows, range(size, len(rows), size))


def _met(network: Network, trainer: Trainer) -> list[np.ndarray]:
    """For each row of each of the ``_blocks`` how many words moved it."""
    known = trainer.counts[:network.known]
    groups = _by_group(known, MEMBERS ** 2)
    return [*groups, trainer.counts[network.known:], *_by_group(known.reshape(-1, MEMBERS).sum(1), MEMBERS),
            np.array([g.sum() for g in groups[:network.groups]]), *[np.array([trainer.seen])] * len(SHARED)]


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean change of every block over the tasks, weighted by the words that each row met."""
    sums: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for block, met, change in zip(*[c.to_pylist() for c in batch.columns]):
            met = np.frombuffer(met, np.float64)[:, None]
            change = np.frombuffer(change, np.float16).reshape(len(met), -1) * met
            if block in sums:
                sums[block][0] += met
                sums[block][1] += change
            else:
                sums[block] = [met.copy(), change]
    for block, (met, change) in sums.items():
        mean = (change / np.maximum(met, 1)).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([mean.tobytes()], pa.binary())],
                                         names=["block", "change"])


def copies(words: Vocabulary, cores: int) -> int:
    """How many copies of the network train side by side: one for each core, and more only where there is much text."""
    return cores * max(1, -(-words.total // (ROUNDS * WORDS_PER_KNOWN * max(len(words.known), 1) * cores)))


@contextmanager
def _shared(spark: SparkSession, value) -> Iterator[Broadcast]:
    """Send ``value`` to all executors and remove it from their disks afterwards."""
    sent = spark.sparkContext.broadcast(value)
    try:
        yield sent
    finally:
        sent.destroy(blocking=True)


def train(docs: DataFrame, words: Vocabulary) -> Network:
    """Average of networks that each task trained on its share of ``docs``."""
    network, spark = words.network(), docs.sparkSession
    docs = docs.coalesce(copies(words, spark.sparkContext.defaultParallelism))
    for part in range(ROUNDS):
        mine = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == part)
        with _shared(spark, (words, network)) as sent:
            changes = _changes(mine, sent).collect()
        network = deepcopy(network)
        blocks = _blocks(network)
        for r in changes:
            blocks[r.block] += np.frombuffer(r.change, np.float32).reshape(blocks[r.block].shape)
    return network


def _changes(docs: DataFrame, sent: Broadcast) -> DataFrame:
    """Mean change of each of the network's ``_blocks`` after a pass over ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, start = sent.value
        copy = deepcopy(start)
        trainer = Trainer(copy)
        for rows in _rows(batches):
            found, lengths = tokens(rows.column(0))
            places = words.places(found)
            symbols = words.symbols(places, found.filter(pa.array(places < 0)))
            trainer.learn(np.split(symbols, np.cumsum(lengths)[:-1]))
        for i, (new, old, met) in enumerate(zip(_blocks(copy), _blocks(start), _met(copy, trainer))):
            if met.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i], pa.int32()), pa.array([met.astype(np.float64).tobytes()], pa.binary()),
                     pa.array([(new - old).astype(np.float16).tobytes()], pa.binary())],
                    names=["block", "met", "change"])

    return (docs.select(F.col("text").cast("binary")).mapInArrow(run, "block int, met binary, change binary")
            .repartition("block").mapInArrow(_average, "block int, change binary"))


def scored(docs: DataFrame, counts: DataFrame, words: Vocabulary, network: Network) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every row.

    The tasks know the counts of frequent words only; the others are listed
    per document and looked up in the full table by a join.
    """
    schema = "row long, doc_id long, n_tokens long, known long, logs double, score double, rare array<binary>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, network = sent.value
        row = TaskContext.get().partitionId() << 40
        log_counts, log_sizes = np.log10(words.counts + 1), np.log10(words.sizes)
        for rows in _rows(batches):
            found, lengths = tokens(rows.column(1))
            place = words.places(found)
            # Of the words themselves only the rare ones are kept.
            rare = found.filter(pa.array(place < 0))
            del found
            symbol = words.symbols(place, rare)
            ends = np.cumsum(lengths)
            owner = np.repeat(np.arange(len(lengths)), lengths)
            logs = np.where(place >= 0, log_counts[place] if len(log_counts) else 0.0, 0.0)
            ending = symbol - words.first_ending
            inside = np.where(ending >= 0, logs - log_sizes[np.maximum(ending, 0)], 0.0)
            whole = score(network, np.split(symbol, ends[:-1])) / np.log(10)
            absent = np.r_[0, np.cumsum(place < 0)][np.r_[0, ends]]
            per_text = lambda values: np.bincount(owner, values, minlength=len(lengths))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(lengths))), rows.column(0), pa.array(lengths, pa.int64()),
                 pa.array(per_text(place >= 0).astype(np.int64)), pa.array(per_text(logs)),
                 pa.array(whole + per_text(inside)), pa.ListArray.from_arrays(pa.array(absent, pa.int32()), rare)],
                names=["row", "doc_id", "n_tokens", "known", "logs", "score", "rare"])
            row += len(lengths)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    with _shared(docs.sparkSession, (words, network)) as sent:
        rows = written(texts.mapInArrow(run, schema), "model-scores")
    found = (rows.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
             .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    none = np.log10(words.total + words.distinct + 1)
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("more_logs", F.lit(0.0))
    return rows.drop("rare").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + more).alias("n_known"),
        (F.col("logs") + logs - F.col("n_tokens") * F.lit(float(none))).alias("base_score"),
        (F.col("score") + logs).alias("score"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the seventh of the ids that is kept out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on all but the held-out rows of ``docs`` and score every row."""
    training = docs.where(~held_out())
    counts = written(word_counts(training), "model-words")
    words = vocabulary(counts)
    return scored(docs, counts, words, train(training, words)).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(words.total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under the model, beside that of plain word counts."""
    return score_documents(documents(spark, tables_dir))
