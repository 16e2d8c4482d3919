"""Find stretches of text that repeat a passage over and over, and cut them to one passage.

A run is a stretch of words in which words ``q`` apart are the same, with the
smallest such ``q``, at least ``MIN_WORDS`` long and at least ``MIN_TIMES``
times ``q``, that neither neighbouring word carries on.

The runs of a text come from internal pattern matching.  Its words are laid
out in blocks of 2, 4, 8, ... words that begin at every half block.  A run of
period ``q`` contains whole blocks of the size between ``q`` and ``2q``, and the
next place where such a block occurs again is exactly ``q`` words on: a nearer
one would give the run a smaller period.  The places of a block are an interval
of the suffix array.  A wavelet tree over that array answers which place in an
interval comes next after a given one.  Blocks that occur again at such a
distance form progressions, one for each candidate run, which is then followed
to both sides as far as its period holds.

Texts are searched many at a time: the words of each text have numbers of
their own, so blocks of different texts are never the same.

Defined results: a null or empty text has no words and no runs; repeated rows
are searched one by one; an empty table gives an empty result; all other columns are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_WORDS = 6
MIN_TIMES = 4
WORDS_AT_ONCE = 1 << 17


class WaveletTree:
    """Answers, for many intervals of an array at once, which value is next above a given one."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.zeros: list[np.ndarray] = []
        for bit in range(self.bits - 1, -1, -1):
            low = (values >> bit & 1) == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(low)]))
            values = np.concatenate([values[low], values[~low]])

    def _below(self, first: np.ndarray, last: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many values in ``[first, last)`` are less than ``value``."""
        count = np.zeros(len(value), dtype=np.int64)
        for level, zeros in enumerate(self.zeros):
            a, b = zeros[first], zeros[last]
            high = (value >> (self.bits - 1 - level) & 1) == 1
            count += np.where(high, b - a, 0)
            first, last = np.where(high, zeros[-1] + first - a, a), np.where(high, zeros[-1] + last - b, b)
        return count

    def next_above(self, first: np.ndarray, last: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The smallest value in ``[first, last)`` above ``value``, or -1.  ``value`` must lie in the interval."""
        place = self._below(first, last, value) + 1
        none = place >= last - first
        place, found = np.where(none, 0, place), np.zeros(len(value), dtype=np.int64)
        for level, zeros in enumerate(self.zeros):
            a, b = zeros[first], zeros[last]
            high = place >= b - a
            place = np.where(high, place - (b - a), place)
            found |= high.astype(np.int64) << (self.bits - 1 - level)
            first, last = np.where(high, zeros[-1] + first - a, a), np.where(high, zeros[-1] + last - b, b)
        return np.where(none, -1, found)


def _repeated_blocks(words: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The suffix array of ``words``, and per block size the blocks that occur more than once.

    A block is given by its start and its interval in the array.  The array is
    sorted by twice as many words in each step, and only where suffixes still
    agree; suffixes that agree on more than ``longest`` words stay unsorted.
    """
    n = len(words)
    suffixes = np.argsort(words, kind="stable")
    ordered = words[suffixes]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    rank = np.empty(n + 1, dtype=np.int64)
    rank[n] = -1  # beyond the end
    sizes = np.diff(np.r_[starts, n])
    rank[suffixes] = np.repeat(starts, sizes)
    alike = np.flatnonzero(np.repeat(sizes > 1, sizes))  # places whose suffixes agree with a neighbour so far
    blocks, known = [], 1
    while len(alike) and 2 * known <= longest:
        mine = suffixes[alike]
        key = rank[mine] * (n + 2) + rank[np.minimum(mine + known, n)] + 1
        order = np.argsort(key, kind="stable")
        mine, key = mine[order], key[order]
        suffixes[alike] = mine
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[first, len(key)])
        start = np.repeat(alike[first], sizes)
        rank[mine] = start
        known *= 2
        more = np.repeat(sizes > 1, sizes)
        alike, mine, start, size = alike[more], mine[more], start[more], np.repeat(sizes, sizes)[more]
        half = mine % (known // 2) == 0
        blocks.append((known, mine[half], start[half], (start + size)[half]))
    return suffixes, blocks


def find_runs(words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs in texts laid end to end.

    ``words`` are numbers that no two texts share, and text ``k`` ends before place ``ends[k]``.
    """
    if not len(words):
        return []
    longest = int(np.diff(ends, prepend=0).max()) // 2
    suffixes, blocks = _repeated_blocks(words, max(2, longest))
    if blocks:  # a block of two words that repeats next door is one word twice
        size, at, first, last = blocks[0]
        same = words[at] == words[np.minimum(at + 1, len(words) - 1)]
        blocks[0] = size, at[same], first[same], last[same]
    blocks = [b for b in blocks if len(b[1])]
    if not blocks:
        return []
    size = np.repeat([b[0] for b in blocks], [len(b[1]) for b in blocks])
    at, first, last = (np.concatenate([b[k] for b in blocks]) for k in (1, 2, 3))
    period = WaveletTree(suffixes).next_above(first, last, at) - at
    found = (period >= size // 2) & (period < size)
    at, period = at[found], period[found]
    order = np.lexsort((at, period))
    runs, breaks, done = [], {}, (0, -1)
    for q, i in zip(period[order].tolist(), at[order].tolist()):
        if q == done[0] and i < done[1]:
            continue  # the progression of a run that is known
        text = int(np.searchsorted(ends, i, side="right"))
        begin, end = int(ends[text - 1]) if text else 0, int(ends[text])
        if (text, q) not in breaks:
            here = words[begin:end]
            breaks = {(text, q): np.flatnonzero(here[:-q] != here[q:]) + begin}
        stops = breaks[text, q]
        k = int(np.searchsorted(stops, i))
        start = int(stops[k - 1]) + 1 if k else begin
        stop = (int(stops[k]) if k < len(stops) else end - q) + q
        done = q, stop - q
        if stop - start >= max(MIN_WORDS, MIN_TIMES * q):
            runs.append((start, stop - start, q))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def texts_of(texts: list[bytes]) -> Iterator[tuple[list[bytes], list[tuple[int, int, int]]]]:
    """The words and runs of each text, searched together."""
    split = [t.split() for t in texts]
    ends = np.cumsum([len(w) for w in split], dtype=np.int64)
    numbers = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.int64)
    begin = base = 0
    for words, end in zip(split, ends.tolist()):
        known = {w: k for k, w in enumerate(dict.fromkeys(words), base)}
        numbers[begin:end] = np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))
        begin, base = end, base + len(known)
    runs = find_runs(numbers, ends)
    k = begin = 0
    for words, end in zip(split, ends.tolist()):
        mine = []
        while k < len(runs) and runs[k][0] < end:
            mine.append((runs[k][0] - begin, *runs[k][1:]))
            k += 1
        yield words, mine
        begin = end


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run contains after its first period, joined by spaces."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[k] for k in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


FOUND = T.StructType([
    T.StructField("runs", T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))),
    T.StructField("collapsed", T.StringType())])


def repeated_passages(docs: DataFrame, words_at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, the text with each run cut to its first period."""
    others = [c for c in docs.columns if c not in ("text", "runs", "collapsed")]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, begin = batch.column(batch.num_columns - 1), 0
            while begin < batch.num_rows:
                texts, size = [], 0
                # About six bytes a word; a longer text is searched alone.
                while begin + len(texts) < batch.num_rows and (not texts or size < 6 * words_at_once):
                    texts.append(column[begin + len(texts)].as_py() or b"")
                    size += len(texts[-1])
                found = list(texts_of(texts))
                rows = batch.slice(begin, len(texts))
                begin += len(texts)
                runs = pa.array([[dict(zip(("start", "length", "period"), r)) for r in mine] for _, mine in found], kind)
                collapsed = pa.array([without_repeats(*f) for f in found], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], runs, collapsed], names=[*batch.schema.names[:-1], "runs", "collapsed"])

    # Names are set aside on the way, as they may hold any character.
    plain = [f"c{k}" for k in range(len(docs.columns))]
    kinds = [T.StructField(name, field.dataType) for name, field in zip(plain, docs.schema) if field.name in others]
    names = [f.name for f in kinds]
    text = F.col(plain[docs.columns.index("text")]).cast("binary")
    found = docs.toDF(*plain).select(*names, text.alias("text")).mapInArrow(run, T.StructType([*kinds, *FOUND]))
    return found.toDF(*others, "runs", "collapsed")


def passage_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the one with most repetitions, and digests of all runs and of the text without repeats."""
    found = repeated_passages(docs.select("doc_id", "text"))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    # a is repeated more often than b if a.length * b.period > b.length * a.period.
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    top = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(more(r, best), r).otherwise(best))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", F.col("top.start").alias("start"), F.col("top.length").alias("length"), F.col("top.period").alias("period"),
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
