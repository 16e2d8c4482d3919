"""Stored sequences give back exactly the ids that the tokenizers library makes."""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adtide.llm.common import documents
from adtide.llm.sequences import (Encoder, encoded_documents, open_sequences, read_documents,
                                  store_and_read, write_sequences)
from tests.conftest import data_dir
from tests.llm.test_token_counts import ODD

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_ids(texts):
    library = Tokenizer.from_file(PATH)
    return [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_encoder_matches_library():
    assert [i.tolist()[:-1] for i in Encoder(PATH).encode(ODD, 0)] == library_ids(ODD)


def test_texts_with_line_feeds_match_library():
    # Made-up words around all that may stand next to a line feed.
    texts = ["a\nb c\nd", "\na", "a\n", "a\n\nb", "a \nb", "a\n b", "x<|endoftext|>y\nz <|endoftext|>", "it's\n's 'll\n'll", "", " ", "é\nü\x1cz\n\x85q",
             "1\n2, 3.\n!", "\r\n a\r\nb", "w\u2028v\nu\u00a0t", "a\n\n\nb c"]
    encoder = Encoder(PATH)
    for _ in range(2):
        assert [i.tolist()[:-1] for i in encoder.encode(texts, 0)] == library_ids(texts)


def test_words_put_together_from_pieces_match_library():
    # Made-up strings of all that decides where the library cuts a text.
    rng = np.random.default_rng(6)
    signs = [*"aaabcsStmdrevl''''  \n\n.,!<|>09_-éßÿɏ×÷ª²½ñ́\x1c\t\r 中я", "<|endoftext|>", "'ll", "'re", " 's"]
    texts = ["".join(signs[i] for i in rng.integers(0, len(signs), n)) for n in rng.integers(0, 40, 5000)]
    assert [i.tolist()[:-1] for i in Encoder(PATH).encode(texts, 0)] == library_ids(texts)


def test_new_words_of_known_pieces_are_not_encoded_afresh(monkeypatch):
    encoder, merged, full = Encoder(PATH), [], []
    merge, whole = encoder.pieces.merge, encoder._encode_whole
    monkeypatch.setattr(encoder.pieces, "merge", lambda piece: merged.append(piece) or merge(piece))
    monkeypatch.setattr(encoder, "_encode_whole", lambda chunks: full.extend(chunks) or whole(chunks))
    texts = [f"x grün{a}{b} grün{b}\ngrün{a}" for a in ".,;:!?" for b in "-*#%&$"]
    assert [i.tolist()[:-1] for i in encoder.encode(texts, 0)] == library_ids(texts)
    assert not full and len(merged) == len(set(merged)) < 60


def test_given_order(spark):
    docs = spark.createDataFrame([(i, "a b", -i % 5) for i in range(20)], "doc_id long, text string, at long")
    got = store_and_read(docs, order=docs["at"]).orderBy("start").collect()
    assert [-r.doc_id % 5 for r in got] == sorted(-i % 5 for i in range(20))


def test_stored_order_needs_no_shuffle_of_texts(spark, tmp_root):
    # Few bytes a task, so files are read in parts and one task reads parts of several files.
    made = spark.range(0, 3000, 1, 3).select(F.pmod(F.col("id") * 7, F.lit(3000)).alias("doc_id"),
                                             F.concat_ws(" ", F.lit("w"), F.col("id") % 90).alias("text"))
    made.write.option("parquet.block.size", 4096).parquet(tmp_root + "/docs")
    docs = spark.read.parquet(tmp_root + "/docs")
    place = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1), F.col("_metadata.row_index")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "6000")
    try:
        files = write_sequences(docs, PATH, tmp_root + "/out", stored=place)
        got = read_documents(files, tmp_root + "/out").orderBy("start").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.doc_id for r in got] == [i * 7 % 3000 for i in range(3000)]
    # Each file of sequences follows the file and row that its first document lies in.
    assert {(f.part, f.number) for f in files.collect()} >= {(0, 0), (1, 0), (2, 0)}


def test_round_trip_of_documents(spark):
    rows = sorted((r.doc_id, r.text or "") for r in documents(spark, data_dir("sf0.001"))
                  .select("doc_id", "text").collect())
    want, start = [], 0
    for (doc_id, _), ids in zip(rows, library_ids([t for _, t in rows])):
        ids = ids + [0]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = encoded_documents(spark, data_dir("sf0.001")).collect()
    assert sorted(tuple(r) for r in got) == want


def test_files_hold_equal_length_sequences(spark, tmp_root):
    docs = spark.createDataFrame([(2, "b " * 40), (1, None), (3, "x")], "doc_id long, text string").coalesce(1)
    files = write_sequences(docs, PATH, tmp_root + "/out", length=16).collect()
    ids, mask = [], []
    for f in sorted(files, key=lambda f: (f.part, f.number)):
        reader, _ = open_sequences(tmp_root + "/out", f.file)
        for i in range(reader.num_record_batches):
            batch = reader.get_batch(i)
            assert batch.schema.field("ids").type.list_size == 16
            ids += batch.column("ids").flatten().to_pylist()
            mask += batch.column("mask").flatten().to_pylist()
    want = [i for t in ("", "b " * 40, "x") for i in library_ids([t])[0] + [0]]
    assert [i for i, m in zip(ids, mask) if m] == want


def test_empty_table_repeats_and_extra_columns(spark):
    docs = spark.createDataFrame([(1, "a", 1), (1, "a", 2), (1, None, 3)], "doc_id long, text string, start int")
    got = sorted(tuple(r)[:3] for r in store_and_read(docs).collect())
    assert [g[0] for g in got] == [1, 1, 1] and sorted(g[2] for g in got) == [1, 2, 2]
    assert store_and_read(docs.limit(0)).count() == 0
