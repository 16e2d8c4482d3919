"""Store token ids as Arrow files of equal-length sequences.

Documents are encoded in ascending id order, one given or the one they are
stored in, ended by an end id and laid end to end.  The stream is cut into sequences of ``length`` ids and written in
the Arrow file format: each record batch holds a fixed-size-list column of
ids and one of masks (true: a token, false: padding of a file's last
sequence).  Both are flat buffers, so a trainer that maps a file into memory
reads any sequence without copying or parsing.  Beside each ``.arrow`` file
lies a ``.docs.arrow`` file with the place of every document in it, and a
Parquet table ``manifest`` lists the files in order.

Each task writes its own files under a temporary name and renames them when
complete, so a repeated task leaves the same files and no half-written one.
The folder must be reachable by every executor: a shared mount or any store
that ``pyarrow.fs`` opens by URI.

Defined results: a null text counts as empty and gives the end id alone; an
empty table gives an empty manifest; rows with equal ids stay next to each
other, ordered by a hash of the text; other columns are ignored.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtide.llm.chunks import MAX_CACHED_CHARS, MAX_ENTRIES, ChunkCache
from adtide.llm.common import documents
from adtide.session import new_run_dir

SEQUENCES_PER_BATCH = 64
TOKENS_PER_FILE = 8_000_000
TEXTS_AT_ONCE = 256
MANIFEST = "file string, part long, number long, n_docs long, n_tokens long"


LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
# How the byte-level split pattern cuts Latin letters, digits and ASCII signs.  Other characters match nothing here,
# nor does "<", which begins special tokens.
PIECES = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[0-9]+| ?[!-/:;=-@\[-`{{-~]+|\n(?=\S)")


class PieceIds(dict):
    """Ids of single pieces, merged by the library's model when first asked for."""

    def __init__(self, library, kind: np.dtype):
        super().__init__()
        self.merge, self.kind = library.model.tokenize, kind.char
        # The model knows bytes by printable signs.
        self.signs = {ord(c): "".join(s for s, _ in library.pre_tokenizer.pre_tokenize_str(c))
                      for c in [" ", "\n", *re.findall(f"[{LETTERS}]", "".join(map(chr, range(128, 0x250))))]}

    def __missing__(self, piece: str) -> bytes:
        ids = array(self.kind, [t.id for t in self.merge(piece.translate(self.signs))]).tobytes()
        if len(piece) <= MAX_CACHED_CHARS:
            self[piece] = ids
        return ids


class Encoder:
    """Token ids of texts from the tokenizers library, each distinct word encoded once.

    Most new words are known letters with other signs around them, so words
    are put together from pieces where it is certain how the library cuts them.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.library = Tokenizer.from_file(path)
        self.type = np.dtype(np.uint16 if self.library.get_vocab_size() <= 1 << 16 else np.uint32)
        self.cache = ChunkCache(self._encode)
        split = self.library.pre_tokenizer
        plain = (self.library.normalizer is None and isinstance(split, ByteLevel) and split.use_regex
                 and not split.add_prefix_space
                 and all("<" in t.content for t in self.library.get_added_tokens_decoder().values()))
        self.pieces = PieceIds(self.library, self.type) if plain else None

    def _encode(self, chunks: list[str]) -> list[bytes]:
        if self.pieces is None:
            return self._encode_whole(chunks)
        if len(self.pieces) > MAX_ENTRIES:
            self.pieces.clear()
        found, whole, ids = [], [], self.pieces.__getitem__
        for i, chunk in enumerate(chunks):
            pieces = PIECES.findall(chunk)
            if "".join(pieces) == chunk:
                found.append(b"".join(map(ids, pieces)))
            else:
                found.append(b"")
                whole.append(i)
        for i, value in zip(whole, self._encode_whole([chunks[i] for i in whole])):
            found[i] = value
        return found

    def _encode_whole(self, chunks: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(chunks, add_special_tokens=False)
        return [array(self.type.char, e.ids).tobytes() for e in found]

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        end = np.array([end_id], dtype=self.type).tobytes()
        return [np.frombuffer(b"".join(v) + end, dtype=self.type) for v in self.cache.values(texts)]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker, kept between tasks."""
    return Encoder(path)


class SequenceFile:
    """Writes one file of sequences and the places of its documents."""

    def __init__(self, folder: str, name: str, length: int, kind: np.dtype):
        self.fs, root = pa.fs.FileSystem.from_uri(folder)
        self.fs.create_dir(root, recursive=True)
        self.name, self.length = name, length
        self.final = f"{root}/{name}"
        self.temporary = f"{root}/.{name}.{uuid.uuid4().hex}"
        self.out = self.fs.open_output_stream(self.temporary)
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_file(self.out, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0
        self.doc_ids: list = []
        self.sizes: list[int] = []

    @property
    def n_tokens(self) -> int:
        return sum(self.sizes)

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.sizes.append(len(ids))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= self.length * SEQUENCES_PER_BATCH:
            self._flush(last=False)

    def _flush(self, last: bool) -> None:
        ids = np.concatenate(self.waiting)
        whole = -(-len(ids) // self.length) if last else len(ids) // self.length
        used = min(whole * self.length, len(ids))
        rest = ids[used:]
        padded = np.zeros(whole * self.length, dtype=ids.dtype)
        padded[:used] = ids[:used]
        mask = np.arange(len(padded)) < used
        self.writer.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(padded), self.length),
             pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length)], schema=self.schema))
        self.waiting, self.n_waiting = [rest], len(rest)

    def close(self) -> dict:
        if self.n_waiting:
            self._flush(last=True)
        self.writer.close()
        self.out.close()
        starts = np.cumsum([0, *self.sizes[:-1]], dtype=np.int64)
        docs = pa.table({"doc_id": pa.array(self.doc_ids), "start": starts,
                         "n_tokens": pa.array(self.sizes, pa.int64())})
        with self.fs.open_output_stream(self.temporary + ".docs") as out, \
                pa.ipc.new_file(out, docs.schema) as writer:
            writer.write_table(docs)
        self.fs.move(self.temporary + ".docs", self.final.removesuffix(".arrow") + ".docs.arrow")
        self.fs.move(self.temporary, self.final)
        return {"file": self.name, "n_docs": len(self.sizes), "n_tokens": self.n_tokens}


def write_sequences(docs: DataFrame, vocabulary: str, folder: str, length: int = 2048, end_id: int = 0,
                    id_column: str = "doc_id", text_column: str = "text", order: F.Column | None = None,
                    stored: tuple[F.Column, F.Column] | None = None) -> DataFrame:
    """Encode ``docs`` into sequence files below ``folder``; returns the manifest.

    Documents are laid out by ``order``, by default their id.  Those that
    already lie in the right order are encoded where they lie, without a
    shuffle of their texts: ``stored`` gives the number of a document's file
    and its row there.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        tokens, out, done, count, follows = encoder(vocabulary), None, [], 0, None
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(start, TEXTS_AT_ONCE)
                texts = [t or "" for t in rows.column(1).to_pylist()]
                places = (zip(rows.column(2).to_pylist(), rows.column(3).to_pylist()) if rows.num_columns > 2
                          else ((part, count + i) for i in range(rows.num_rows)))
                count += rows.num_rows
                for doc_id, ids, place in zip(rows.column(0).to_pylist(), tokens.encode(texts, end_id), places):
                    # A task may read parts of several files, in any order.
                    if out is not None and (place != follows or out.n_tokens >= TOKENS_PER_FILE):
                        done.append(first | out.close())
                        out = None
                    if out is None:
                        name = f"part-{part:05d}-{len(done):04d}.arrow"
                        out, first = SequenceFile(folder, name, length, tokens.type), dict(zip(("part", "number"), place))
                    out.add(doc_id, ids)
                    follows = place[0], place[1] + 1
        if out is not None:
            done.append(first | out.close())
        if done:
            yield pa.RecordBatch.from_pylist(
                done, schema=pa.schema([("file", pa.string()), ("part", pa.int64()), ("number", pa.int64()),
                                        ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    spark = docs.sparkSession
    columns = [F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")]
    if stored:
        rows = docs.select(*columns, *[c.cast("long").alias(name) for c, name in zip(stored, ("part", "number"))])
    else:
        place = F.col(id_column) if order is None else order
        # The hash spreads rows of one place over tasks and still orders them.
        rows = docs.select(*columns, place.alias("place"), F.xxhash64(text_column).alias("tie"))
        rows = rows.repartitionByRange("place", "tie").sortWithinPartitions("place", "tie").select("doc_id", "text")
    rows.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def open_sequences(folder: str, file: str) -> tuple[pa.ipc.RecordBatchFileReader, pa.Table]:
    """A file's sequences, mapped into memory where the store allows, and its documents."""
    fs, root = pa.fs.FileSystem.from_uri(folder)
    path = f"{root}/{file}"
    local = isinstance(fs, pa.fs.LocalFileSystem)
    source = pa.memory_map(path) if local else fs.open_input_file(path)
    with fs.open_input_file(path.removesuffix(".arrow") + ".docs.arrow") as f:
        return pa.ipc.open_file(source), pa.ipc.open_file(f).read_all()


def read_documents(manifest: DataFrame, folder: str) -> DataFrame:
    """Every stored document: ``doc_id, start`` (ids before it), ``n_tokens, ids_crc32``."""
    files = manifest.withColumn("before", F.coalesce(
        F.sum("n_tokens").over(Window.orderBy("part", "number", "file").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                reader, docs = open_sequences(folder, row["file"])
                ids = np.concatenate([reader.get_batch(i).column("ids").flatten().to_numpy()
                                      for i in range(reader.num_record_batches)])
                starts, sizes = docs["start"].to_numpy(), docs["n_tokens"].to_numpy()
                sums = [zlib.crc32(ids[s:s + n].astype("<u4").tobytes()) for s, n in zip(starts, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [docs["doc_id"].combine_chunks().cast(pa.int64()), pa.array(starts + row["before"]),
                     pa.array(sizes), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row is a whole file, so rows are dealt out one to a task.
    return (files.select("file", "before").repartition(F.col("file"))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as token sequences and report each one as read back."""
    return store_and_read(documents(spark, tables_dir), vocabulary)


def store_and_read(docs: DataFrame, vocabulary: str | None = None, **layout) -> DataFrame:
    """Write ``docs`` below the shared folder, in id order or another ``layout``, and read every document back."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_run_dir(docs.sparkSession, "sequences")
    return read_documents(write_sequences(docs, vocabulary, folder, **layout), folder)
