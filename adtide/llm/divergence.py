"""How far the sources of each language differ in their use of terms.

A term is a run of letters (ASCII letters or any character beyond ASCII).  A
language keeps the terms that at least ``MIN_DOCS`` of its documents hold.  The
share ``p`` of a term in a source, in billionths and smoothed by one
occurrence, is compared with its share ``q`` elsewhere by
``floor((p - q)^2 / q)``, in whole numbers throughout.  The audit lists how far
every two sources of a language lie apart, and the terms that mark a source
against its language.

Terms are counted by 64-bit digests, so only fixed-width numbers are shuffled.
The spelling of a term stays in the files where the tasks wrote it, once a
task.  The smallest and the largest spelling of a digest tell whether terms
share it; such terms are counted apart by a second digest.  Spellings are
joined back for the terms of the result alone.

Defined results: null counts as '' in every column, and '' is a language and a
source like others; a source without kept terms is compared all the same;
repeated rows count each time; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtide.llm.common import documents
from adtide.session import written

MIN_DOCS = 3
TOP_TERMS = 200
SCALE_STEPS = 3  # shares are in 1000 ** 3 parts

# What stands for each byte of a text: letters in lower case, a space for all that separates terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_PENDING, _TERMS = 400_000, 400_000
COUNTS = "lang string, source string, digest long, second long, n long, docs long, term string"
_COUNTS_ARROW = pa.schema([("lang", pa.string()), ("source", pa.string()), ("digest", pa.int64()), ("second", pa.int64()),
                           ("n", pa.int64()), ("docs", pa.int64()), ("term", pa.string())])


class _Numbers(dict):
    """A number for each key, in order of appearance."""

    def __missing__(self, key) -> int:
        number = self[key] = len(self)
        return number


class TermCounts:
    """Occurrences and documents of each term in each group of one task, in bounded memory."""

    def __init__(self, digest_bits: int):
        self.shift = np.uint64(64 - digest_bits)
        self._start()

    def _start(self) -> None:
        self.groups, self.terms = _Numbers(), _Numbers()
        self.keys: list[np.ndarray] = []
        self.sums: list[np.ndarray] = []
        self._next()

    def _next(self) -> None:
        self.found: list[bytes] = []
        self.times: list[int] = []
        self.sizes: list[tuple[int, int]] = []

    def add(self, group: tuple[str, str], text: bytes) -> None:
        counts: dict[bytes, int] = {}
        get = counts.get
        for term in text.translate(_LETTERS).split():
            counts[term] = get(term, 0) + 1
        self.found += counts
        self.times += counts.values()
        self.sizes.append((self.groups[group], len(counts)))

    def _sum(self, keys: np.ndarray, sums: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        self.keys = [keys[first]]
        self.sums = [np.add.reduceat(sums[order], first, axis=0) if len(keys) else sums]

    def rows(self, last: bool) -> Iterator[pa.RecordBatch]:
        """The counts so far, if it is time to hand them on."""
        if len(self.found) < _PENDING and not last:
            return
        groups = np.repeat(*np.array(self.sizes, dtype=np.int64).reshape(-1, 2).T)
        terms = np.fromiter(map(self.terms.__getitem__, self.found), dtype=np.int64, count=len(self.found))
        times = np.array(self.times, dtype=np.int64)
        self._sum(np.concatenate([*self.keys, groups << 32 | terms]),
                  np.concatenate([*self.sums, np.stack([times, np.ones_like(times)], axis=1)]))
        self._next()
        if not last and max(len(self.terms), len(self.keys[0]) // 4) < _TERMS:
            return
        keys, sums = self.keys[0], self.sums[0]
        spelled = list(self.terms)
        digest = np.fromiter(map(xxhash.xxh3_64_intdigest, spelled), dtype=np.uint64, count=len(spelled)) >> self.shift
        second = np.fromiter((xxhash.xxh64_intdigest(t, 1) for t in spelled), dtype=np.uint64, count=len(spelled))
        term, group = keys & 0xFFFFFFFF, keys >> 32
        _, once = np.unique(term, return_index=True)
        shown = np.zeros(len(keys), dtype=bool)
        shown[once] = True
        names = pa.array(spelled, pa.binary()).cast(pa.string()).take(pa.array(term, mask=~shown))
        langs, sources = (pa.array([g[k] for g in self.groups], pa.string()).take(pa.array(group)) for k in (0, 1))
        table = pa.Table.from_arrays([langs, sources, pa.array(digest[term].view(np.int64)), pa.array(second[term].view(np.int64)),
                                      pa.array(sums[:, 0]), pa.array(sums[:, 1]), names], schema=_COUNTS_ARROW)
        self._start()
        yield from table.to_batches(max_chunksize=50_000)


def term_counts(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Counts of each task: ``lang, source, digest, second, n, docs`` and, once per task, the spelling ``term``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = TermCounts(digest_bits)
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                counts.add((lang, source), text.as_py())
                yield from counts.rows(last=False)
        yield from counts.rows(last=True)

    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    return docs.select(*filled).withColumn("text", F.col("text").cast("binary")).mapInArrow(run, COUNTS)


def _told_apart(counts: DataFrame, digests: DataFrame) -> DataFrame:
    """``counts`` with ``part``: 0, or the second digest where several terms share the first."""
    shared = digests.where("low != high").select("digest", F.lit(True).alias("_shared"))
    if shared.isEmpty():
        return counts.withColumn("part", F.lit(0).cast("long"))
    return (counts.join(shared, "digest", "left")
            .withColumn("part", F.when(F.col("_shared"), F.col("second")).otherwise(F.lit(0))).drop("_shared"))


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 * (count + 1) / total)``, by long division so that no product overflows."""
    rest, out = counts + 1, np.zeros(np.broadcast(counts, total).shape, dtype=np.int64)
    for _ in range(SCALE_STEPS):
        rest = rest * 1000
        out = out * 1000 + rest // total
        rest = rest % total
    return out + 1


def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _scores(terms: DataFrame, totals: dict[str, dict[str, int]], kept: dict[str, int], top: int) -> DataFrame:
    """Sums over each task's terms for every two sources (``item``), and the terms that may rank among the first."""
    schema = "lang string, source string, item string, digest long, part long, value long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = {lang: list(found) for lang, found in totals.items()}
        size = {lang: np.array(list(totals[lang].values()), dtype=np.int64) + kept[lang] for lang in kept}
        sums = {lang: np.zeros((len(names[lang]),) * 2, dtype=np.int64) for lang in kept}
        best: dict[tuple[str, int], list[np.ndarray]] = {}

        def score(lang: str, digest: np.ndarray, part: np.ndarray, held: np.ndarray) -> None:
            p = shares(held, size[lang])
            for s in range(held.shape[1]):
                sums[lang][s] += apart(p[:, s, None], p).sum(axis=0)
            q = shares(held.sum(axis=1), size[lang].sum() - (len(names[lang]) - 1) * kept[lang])
            for s in range(held.shape[1]):
                marks = np.flatnonzero((held[:, s] > 0) & (p[:, s] > q))
                rows = np.stack([apart(p[marks, s], q[marks]), digest[marks], part[marks]])
                rows = np.concatenate([best[lang, s], rows], axis=1) if (lang, s) in best else rows
                if rows.shape[1] > top:  # equal values may still be ordered by spelling: keep them all
                    rows = rows[:, rows[0] >= np.partition(rows[0], -top)[-top]]
                best[lang, s] = rows

        for batch in batches:
            langs = batch.column(0)
            for lang in pc.unique(langs).to_pylist():
                some = batch.filter(pc.equal(langs, lang))
                step = max(1, 1_000_000 // len(names[lang]))
                for start in range(0, some.num_rows, step):
                    part = some.slice(start, step)
                    sources, n = part.column(3), part.column(4)
                    held = np.zeros((part.num_rows, len(names[lang])), dtype=np.int64)
                    row = np.repeat(np.arange(part.num_rows), pc.list_value_length(sources).to_numpy())
                    place = pc.index_in(sources.flatten(), value_set=pa.array(names[lang], pa.string())).to_numpy()
                    held[row, place] = n.flatten().to_numpy()
                    score(lang, part.column(1).to_numpy(), part.column(2).to_numpy(), held)

        def batch_of(lang: str, source: str, items, digest, part, value) -> pa.RecordBatch:
            k = len(value)
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * k, pa.string()), pa.array([source] * k, pa.string()), pa.array(items or [None] * k, pa.string()),
                 pa.array(digest, pa.int64()), pa.array(part, pa.int64()), pa.array(value, pa.int64())],
                names=["lang", "source", "item", "digest", "part", "value"])

        for lang, matrix in sums.items():
            if matrix.any():
                for s, row in enumerate(matrix):
                    yield batch_of(lang, names[lang][s], names[lang], [None] * len(row), [None] * len(row), row)
        for (lang, s), (value, digest, part) in best.items():
            yield batch_of(lang, names[lang][s], None, digest, part, value)

    rows = terms.select("lang", "digest", "part", F.col("held.source").alias("sources"), F.col("held.n").alias("n"))
    return rows.mapInArrow(run, schema)


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS, digest_bits: int = 64) -> DataFrame:
    """``lang, source, part, item, value, rank``: see the module's description.

    The names and sizes of sources are kept on the driver: of their pairs
    there are as many as the result has rows of part ``pair``.
    """
    counts = written(term_counts(docs, digest_bits), "term-counts")
    spelled = counts.where("term IS NOT NULL")
    digests = written(spelled.groupBy("digest").agg(F.min("term").alias("low"), F.max("term").alias("high")), "term-digests")
    # Tasks have summed up their own counts, so rows go straight to where all of a term meets.
    rows = _told_apart(counts, digests).select("lang", "source", "digest", "part", "n", "docs").repartition("lang", "digest")
    terms = written(
        rows.groupBy("lang", "digest", "part", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "digest", "part").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("held"))
        .where(F.col("docs") >= min_docs), "kept-terms")

    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    sizes = terms.select("lang", F.explode("held").alias("h")).groupBy("lang", "h.source").agg(F.sum("h.n").alias("n"))
    groups = written(groups.join(sizes, ["lang", "source"], "left").fillna(0, ["n"]), "term-sources")
    totals: dict[str, dict[str, int]] = {}
    for r in groups.orderBy("lang", "source").collect():
        totals.setdefault(r.lang, {})[r.source] = r.n
    kept = {r.lang: r["count"] for r in terms.groupBy("lang").count().collect()}
    scores = written(_scores(terms, totals, kept, top), "term-scores")

    every = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    sums = scores.where("item IS NOT NULL").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = every.join(sums, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    group = Window.partitionBy("lang", "source")
    near = (scores.where("item IS NULL").withColumn("_rank", F.rank().over(group.orderBy(F.desc("value"))))
            .where(F.col("_rank") <= top).select("lang", "source", "digest", F.col("part").alias("_part"), "value"))
    names = _told_apart(spelled, digests).groupBy("digest", F.col("part").alias("_part")).agg(F.min("term").alias("item"))
    marks = near.join(names, ["digest", "_part"]).select("lang", "source", F.lit("term").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(marks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)))


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents."""
    return source_divergence(documents(spark, tables_dir))
