"""Count the tokens of texts under a byte-level BPE vocabulary.

Pre-tokens are held as one flat symbol array with sequence boundaries.  In
each step every sequence merges its lowest-ranked pair at the same time;
when no pair is left, the surviving symbols are the tokens.  Only counts
are kept, so no id list is ever built.

Defined results: a null text counts as empty (0 bytes, 0 tokens); an added
token of the vocabulary inside a text counts as one token, as the
vocabulary's own library does; repeated rows give repeated rows.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm.chunks import ChunkCache
from adtide.llm.common import documents

# Byte-level BPE: contractions, then words, numbers and other signs with the
# space before them, then white space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TEXTS_AT_ONCE = 256
NO_PAIR = np.iinfo(np.int64).max


def byte_names() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class MergeTable:
    """Ranks and results of a vocabulary's merges, searchable for whole arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        names = byte_names()
        self.byte_ids = np.array([vocab[names[b]] for b in range(256)], dtype=np.int64)
        self.added = [t["content"] for t in spec.get("added_tokens", [])]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each non-empty pre-token."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        counts = lengths.copy()
        while len(symbols) > 1:
            rank = self.rank(symbols[:-1], symbols[1:])
            rank[owner[:-1] != owner[1:]] = NO_PAIR
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(np.r_[rank, NO_PAIR], first)
            sizes = np.diff(np.r_[first, len(symbols)])
            live = np.repeat(lowest != NO_PAIR, sizes)
            hit = (rank == np.repeat(lowest, sizes)[:-1]) & live[:-1]
            at = np.flatnonzero(hit)
            if not len(at):
                break
            # Of overlapping pairs (a run of one symbol) every second one merges.
            starts = np.r_[True, np.diff(at) != 1]
            run = np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            np.subtract.at(counts, owner[at], 1)
            live[at + 1] = False
            symbols, owner = symbols[live], owner[live]
        return counts


class TokenCounter:
    """Token counts of texts; repeated words are counted once."""

    def __init__(self, path: str):
        self.table = MergeTable(path)
        self.words = regex.compile(PRE_TOKEN)
        self.added = regex.compile("|".join(map(regex.escape, self.table.added)) or r"(?!)")
        self.cache = ChunkCache(self._count_chunks)

    def _count_chunks(self, chunks: list[str]) -> list[int]:
        words: list[bytes] = []
        owner: list[int] = []
        totals = np.zeros(len(chunks), dtype=np.int64)
        for i, chunk in enumerate(chunks):
            pieces = [chunk]
            if "<" in chunk or self.table.added:
                pieces = self.added.split(chunk)
                totals[i] = len(pieces) - 1
            for piece in pieces:
                for w in self.words.findall(piece):
                    words.append(w.encode())
                    owner.append(i)
        if words:
            np.add.at(totals, owner, self.table.count(words))
        return totals.tolist()

    def count(self, texts: list[str]) -> list[int]:
        return [sum(v) for v in self.cache.values(texts)]


@lru_cache(maxsize=1)
def counter(path: str) -> TokenCounter:
    """One counter per Python worker, kept between tasks."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id_column, n_bytes, n_tokens`` of every row, read by ``vocabulary``'s merges."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                texts = [t or "" for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                     pa.array(tokens.count(texts), pa.int64())],
                    names=[id_column, "n_bytes", "n_tokens"])

    rows = docs.select(id_column, text_column)
    kind = rows.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id_column}` {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(documents(spark, tables_dir), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
