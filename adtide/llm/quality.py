"""Reject low-quality documents by thresholds learned from their own kind.

Texts are measured once.  For every language and source the distribution of
each measure is kept in a quantile sketch; sketches merge, so they are built
where the rows lie and only their few kilobytes travel.  A document fails
when a measure lies far outside its own group: above the median plus
``width`` times the distance from the lower quartile to the median, and above
it by at least the measure's ``margin``.  Poor texts raise the upper half of a
distribution first, so the lower half tells the usual spread.  A group without
outliers therefore loses nothing, whatever its style.

The sketches of a language's sources merge into one for the language, and
those into one for all documents.  The fewer documents a group has, the more
its limits lean to those of the next larger one.  Measure by measure, a group
in which most documents lie beyond the larger one's limits but some do not
takes those limits: it is a mixture with poor texts, where a group with a
style of its own would lie beyond them as a whole.
Two fixed rules remain for texts that are
bad in any company: under ten words, or a fifth of the words in repeated
five-word windows.

Defined results: a null text has no words and fails; null languages and
sources form groups of their own; repeated rows give repeated rows; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm.common import documents, row_key
from adtide.session import written

TEXTS_AT_ONCE = 256
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WIDTH = 6.0
# With this many documents a group's own limits weigh as much as the larger group's.
EVEN_GROUP = 10
# This share of documents within the larger group's limits makes a group a mixture.
MIXED = 0.1
# How far above its group's median a measure must lie at least to count as odd.
MARGINS = {
    "symbols_per_word": 0.25,
    "capitals_share": 0.3,
    "dup_lines_share": 0.4,
    "repeated_share": 0.2,
    "chars_per_word": 6.0,
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[*range(9, 14), 32]] = True
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _per_text(mask: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Set positions of ``mask`` in each text, given the texts' end offsets."""
    total = np.r_[0, np.cumsum(mask)][np.r_[0, ends]]
    return np.diff(total)


def _repeated_words(texts: list[list[bytes]]) -> np.ndarray:
    """Words of each text that lie in a window of five found twice or more in it."""
    numbers: dict[bytes, int] = {}
    word = np.array([numbers.setdefault(w, len(numbers)) for t in texts for w in t], dtype=np.int64)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    if len(word) < WINDOW:
        return np.zeros(len(texts), dtype=np.int64)

    def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.unique(left * (right.max() + 1) + right, return_inverse=True)[1]

    owner = np.repeat(np.arange(len(texts)), sizes)
    two = joined(word[:-1], word[1:])
    four = joined(two[:-2], two[2:])
    five = joined(four[:-1], word[4:])
    inside = owner[:-4] == owner[4:]
    _, which, times = np.unique(five * len(texts) + owner[:-4], return_inverse=True, return_counts=True)
    starts = np.flatnonzero(inside & (np.bincount(which, inside)[which] > 1) & (times[which] > 1))
    edge = np.zeros(len(word) + 1, dtype=np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + WINDOW, -1)
    return _per_text(np.cumsum(edge[:-1]) > 0, ends)


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for UTF-8 texts."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    words = [t.split() for t in texts]
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    return {
        "n_words": np.array([len(w) for w in words]),
        "word_chars": _per_text(~_BLANK[data] & (data & 0xC0 != 0x80), ends),
        "n_symbols": _per_text(_SYMBOL[data], ends),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines]),
        "n_repeat_words": _repeated_words(words),
        "n_capitals": _per_text((data >= 65) & (data <= 90), ends),
        "n_lines": np.array([len(x) for x in lines]),
    }


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source``, the row's ``key`` and the counts of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(start, TEXTS_AT_ONCE)
                counts = measure([t or b"" for t in rows.column(4).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:4], *[pa.array(counts[c], pa.int64()) for c in COUNTS]],
                    names=["doc_id", "lang", "source", "key", *COUNTS])

    return (docs.select(F.col("doc_id").cast("long"), "lang", "source", row_key(docs).alias("key"), F.col("text").cast("binary"))
            .mapInArrow(run, "doc_id long, lang string, source string, key long, " + ", ".join(f"{c} long" for c in COUNTS)))


def _measures() -> dict[str, F.Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words,
            "capitals_share": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
            "dup_lines_share": F.col("n_dup_lines") / lines,
            "repeated_share": F.col("n_repeat_words") / words,
            "chars_per_word": F.col("word_chars") / words}


def _own_limits(sketches: DataFrame, keys: list[str], width: float) -> DataFrame:
    """``keys, n`` and for each measure the group's ``own`` limit, its ``middle`` and its ``low`` end."""
    found = []
    for name, margin in MARGINS.items():
        at = lambda share: F.kll_sketch_get_quantile_double(name, F.lit(share))
        own = at(0.5) + F.greatest((at(0.5) - at(0.25)) * width, F.lit(margin))
        found.append(F.struct(own.alias("own"), at(0.5).alias("middle"), at(MIXED).alias("low")).alias(name))
    return sketches.select(*keys, "n", *found)


def _with_larger(groups: DataFrame, larger: DataFrame, keys: list[str], on: F.Column | None) -> DataFrame:
    """``keys`` and ``max_<measure>``: a group's own limits, drawn to those of the larger group where its own say little."""
    n = F.col("n").cast("double")
    weight = n * n / (n * n + EVEN_GROUP ** 2)
    limits = []
    for name in MARGINS:
        of_larger = F.col(f"_{name}")
        mixed = (F.col(f"{name}.middle") > of_larger) & (F.col(f"{name}.low") <= of_larger)
        own = of_larger + weight * (F.col(f"{name}.own") - of_larger)
        limits.append(F.when(mixed, of_larger).otherwise(own).alias(f"max_{name}"))
    return groups.join(F.broadcast(larger), on).select(*keys, *limits)


def thresholds(counts: DataFrame, width: float = WIDTH) -> DataFrame:
    """Upper limits ``max_<measure>`` for each ``lang, source`` from quantile sketches."""
    sketches = written(counts.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(value.cast("double")).alias(name) for name, value in _measures().items()]),
        "quality-sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in MARGINS]]
    everything = _own_limits(sketches.groupBy().agg(*merged), [], width).select(
        *[F.col(f"{name}.own").alias(f"_{name}") for name in MARGINS])
    languages = _with_larger(_own_limits(sketches.groupBy("lang").agg(*merged), ["lang"], width),
                             everything, ["lang"], None)
    languages = languages.select(F.col("lang").alias("_lang"), *[F.col(f"max_{name}").alias(f"_{name}") for name in MARGINS])
    return _with_larger(_own_limits(sketches, ["lang", "source"], width), languages, ["lang", "source"],
                        F.col("lang").eqNullSafe(F.col("_lang")))


def judge(docs: DataFrame, width: float = WIDTH) -> DataFrame:
    """Counts of every document with ``base_failed`` and the verdict ``kept``."""
    counts = written(measured(docs), "quality-counts")
    limits = thresholds(counts, width).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    usual = F.lit(True)
    for name, value in _measures().items():
        usual &= value <= F.col(f"max_{name}")
    rows = counts.join(limits, F.col("lang").eqNullSafe(F.col("_lang"))
                       & F.col("source").eqNullSafe(F.col("_source")))
    return (rows.withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & usual)
            .select(*counts.columns, "base_failed", "kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` that pass; columns unchanged."""
    bad = judge(docs).where(~F.col("kept")).select(F.col("key").alias("_key")).distinct()
    return docs.join(bad, row_key(docs) == F.col("_key"), "left_anti")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
