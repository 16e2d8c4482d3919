"""Gradients equal finite differences, counts a plain count, and the model beats word frequencies."""

from __future__ import annotations

import math
import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from adtide.llm import language_model
from adtide.llm.common import documents
from adtide.llm.language_model import document_scores, score_documents
from adtide.llm.recurrent import LANES, MEMBERS, STEPS, UNITS, Lanes, Network, score
from tests.conftest import data_dir

CLASSES, WORD_CLASSES = 32, 4
SYMBOLS = WORD_CLASSES * MEMBERS + CLASSES - WORD_CLASSES


def network():
    rng = np.random.default_rng(0)
    made = Network(np.full(CLASSES, 1 / CLASSES), np.full((WORD_CLASSES, MEMBERS), 1 / MEMBERS))
    made.weights = {k: rng.standard_normal(v.shape) * 0.3 for k, v in made.weights.items()}
    return made


def test_state_size():
    assert network().weights["state"].shape == (24, 24)


def test_gradients():
    made, rng = network(), np.random.default_rng(1)
    symbols, state = rng.integers(0, SYMBOLS, (6, 5)), rng.standard_normal((5, UNITS))
    starts, real = rng.random((6, 5)) < 0.2, rng.random((6, 5)) < 0.8

    def loss():
        _, kept = made.run(state, symbols, starts)
        found, softmaxes = made.log_probabilities(kept[0], symbols)
        return -(found * real).sum() / real.sum(), kept, softmaxes

    _, kept, softmaxes = loss()
    gradients = made.gradients(symbols, real, kept, softmaxes)
    for name in ("inputs", "members"):
        at, values = gradients[name]
        gradients[name] = np.zeros_like(made.weights[name])
        gradients[name][at] = values
    for name, weights in made.weights.items():
        touched = np.flatnonzero(gradients[name])
        for at in [*rng.choice(weights.size, 8, replace=False), *rng.choice(touched, 8, replace=False)]:
            place, was, values = np.unravel_index(at, weights.shape), weights.flat[at], []
            for step in (1e-5, -1e-5):
                weights[place] = was + step
                values.append(loss()[0])
            weights[place] = was
            assert abs((values[0] - values[1]) / 2e-5 - gradients[name][place]) < 1e-6, name


def test_few_values_a_word_and_probabilities_add_up():
    classes, endings = 65_536 // MEMBERS, 28
    made = Network(np.full(classes + endings, 1 / (classes + endings)), np.full((classes, MEMBERS), 1 / MEMBERS))
    rng = np.random.default_rng(4)
    made.weights = {k: v + rng.standard_normal(v.shape) * 0.3 for k, v in made.weights.items()}
    assert made.weights["groups"].shape[1] + 2 * MEMBERS < 200
    every = np.arange(made.known + endings)[None]
    found, _ = made.log_probabilities(np.tile(rng.uniform(-1, 1, UNITS), (1, every.size, 1)), every)
    assert np.isclose(np.exp(found).sum(), 1)


def test_score_does_not_depend_on_neighbours():
    made, rng = network(), np.random.default_rng(2)
    texts = [rng.integers(0, SYMBOLS, n) for n in (1, 70, 3, 200, 17) * 40]
    together = score(made, texts)
    alone = [score(made, [t])[0] for t in texts[:10]]
    assert np.allclose(together[:10], alone, rtol=1e-4)


def test_long_text_among_short_ones():
    made, rng = network(), np.random.default_rng(3)
    texts = [rng.integers(0, SYMBOLS, n) for n in (1_000_000, *[20] * 500)]
    tracemalloc.start()
    lanes = Lanes(texts)
    assert sum(int((text >= 0).sum()) for _, text, _ in lanes.windows(4096)) == sum(map(len, texts))
    assert tracemalloc.get_traced_memory()[1] < 100e6
    tracemalloc.stop()
    whole = score(made, texts)
    assert np.isclose(whole[1], score(made, texts[1:2])[0], rtol=1e-4) and whole[0] < 1000 * whole[1]


def test_windows_stay_full_when_few_texts_are_long():
    rng = np.random.default_rng(5)
    texts = [rng.integers(0, SYMBOLS, n) for n in (50_000, 30_000, *[40] * 1000)]
    windows = [(symbols.size, int((text >= 0).sum())) for symbols, text, _ in Lanes(texts).windows()]
    assert sum(words for _, words in windows) == sum(map(len, texts))
    assert len(windows) < 2 * sum(map(len, texts)) / (STEPS * LANES)
    assert max(places for places, _ in windows) <= STEPS * LANES


def test_words_of_a_column():
    # Made-up texts with odd blanks, signs that are blanks in other encodings only, and broken UTF-8.
    texts = [None, b"", b"  \t", b" Ab\x0bC\x0c\r\n d ", "É x\u00a0y\u2003Z\x1c\x85".encode(), b"\xff\xfe Q\x00q", b"last"]
    for column, part in ((pa.array(texts, pa.binary()), texts), (pa.array(texts, pa.binary())[3:6], texts[3:6])):
        words, lengths = language_model.tokens(column)
        split = [[*(t or b"").lower().split(), language_model.END] for t in part]
        assert words.to_pylist() == [w for t in split for w in t] and lengths.tolist() == [len(t) for t in split]


def test_batches_are_cut_by_size(monkeypatch):
    monkeypatch.setattr(language_model, "BYTES_AT_ONCE", 10)
    for texts in ([b"x" * n for n in (3, 4, 50, 1, 0, 9, 9)], [None, b""], [b"y" * 99], []):
        batch = pa.record_batch([pa.array(range(len(texts)), pa.int64()), pa.array(texts, pa.binary())], names=["id", "text"])
        parts = [p.column(1).to_pylist() for p in language_model._rows([batch])]
        assert [t for p in parts for t in p] == texts
        assert all(sum(len(t or b"") for t in p[1:]) < 10 for p in parts)


def test_frequent_words_when_counts_tie(spark):
    counts = spark.range(5000).select(F.col("id").cast("string").cast("binary").alias("word"),
                                      F.when(F.col("id") < 10, 9).otherwise(2).alias("n"))
    found = language_model.most_frequent(counts, 1000)
    assert 800 < len(found) < 1200 and {r.n for r in found[:10]} == {9} and {r.n for r in found[10:]} == {2}
    assert len(language_model.most_frequent(counts, 5000)) == 5000


def test_counts_and_held_out_gain(spark):
    texts = {r.doc_id: r.text or "" for r in documents(spark, data_dir("sf0.1")).select("doc_id", "text").collect()}
    split = {i: [*t.encode().lower().split(), None] for i, t in texts.items()}
    out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, t in split.items() if not out[i] for w in t)
    n, v = sum(counts.values()), len(counts)
    rows = document_scores(spark, data_dir("sf0.1")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        t = split[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (out[r.doc_id], len(t), n)
        assert r.n_known == sum(counts[w] > 0 for w in t) and abs(r.base_score - base) < 1e-6 * abs(base)
    model, base = (sum(r[c] for r in rows if r.held_out) for c in ("score", "base_score"))
    print(f"held out: {model:.0f} against {base:.0f}")
    assert model > 0.97 * base


def test_context_tells_words_with_the_same_ending_apart(spark):
    # Made-up texts: each of 300 first words is always followed by the same second word; all end alike.
    texts = [" ".join(f"a{(i * 7 + k) % 300}x b{(i * 7 + k) % 300}x" for k in range(0, 300, 11)) for i in range(3000)]
    swapped = " ".join(f"a{k}x b{(k + 150) % 300}x" for k in range(0, 300, 11))
    docs = [*enumerate(texts), (-1, " ".join(f"a{k}x b{k}x" for k in range(0, 300, 11))), (-2, swapped)]
    rows = score_documents(spark.createDataFrame(docs, "doc_id long, text string")).where("doc_id < 0").collect()
    right, wrong = (next(r.score for r in rows if r.doc_id == i) for i in (-1, -2))
    assert right > wrong + 1


def test_disk_follows_the_text_not_the_number_of_files(spark, monkeypatch):
    seen, changes = [], language_model._changes
    monkeypatch.setattr(language_model, "_changes", lambda docs, sent: seen.append((docs.rdd.getNumPartitions(), sent))
                        or changes(docs, sent))
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("a b"), F.col("id") % 9).alias("text"))
    assert score_documents(docs.repartition(60)).count() == 400
    # Each task returns a whole copy of the network's changes, and each round sends a network to all executors.
    assert len(seen) == language_model.ROUNDS
    assert all(tasks <= spark.sparkContext.defaultParallelism * 2 < 60 for tasks, _ in seen)
    assert not any(os.path.exists(sent._path) for _, sent in seen)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, None, 1), (2, "a A b", 2), (None, "é" * 50, 3), (3, "", 4)],
                                 "doc_id long, text string, score int")
    rows = score_documents(docs).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 1, 1, 2, 4]
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)
    assert score_documents(docs.limit(0)).count() == 0
