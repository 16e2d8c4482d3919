"""Runs against a check of every period.  The texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from adtide.llm import repeats


def brute_force(words):
    """Runs by following each period from every place, smallest periods first."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if length >= max(6, 4 * q) and not any(
                    all(words[k] == words[k + p] for k in range(i, i + length - p)) for p in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def texts(rng, count):
    for _ in range(count):
        words = []
        while len(words) < rng.randrange(5, 90):
            passage = [rng.choice("abc") for _ in range(rng.randrange(1, 9))]
            repeated = passage * rng.randrange(1, 9)
            words += repeated[:len(repeated) - rng.randrange(len(passage))]
        yield words


@pytest.mark.parametrize("seed", range(6))
def test_runs_of_random_texts(seed):
    many = list(texts(random.Random(seed), 60)) + [[], ["a"], ["a"] * 5, ["a"] * 6, ["a", "b"] * 4, ["a"] * 200]
    found = [runs for _, runs in repeats.texts_of([" ".join(t).encode() for t in many])]
    assert found == [brute_force(t) for t in many]
    assert found == [next(repeats.texts_of([" ".join(t).encode()]))[1] for t in many]


def test_next_above_in_any_interval():
    rng = np.random.default_rng(0)
    values = rng.permutation(300)
    first = rng.integers(300, size=500)
    last = first + 1 + rng.integers(300 - first)
    value = values[first + rng.integers(last - first)]
    want = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(first, last, value)]
    assert repeats.WaveletTree(values).next_above(first, last, value).tolist() == want


def test_long_passage_in_a_long_text():
    rng = random.Random(1)
    words = [f"w{rng.randrange(5000)}" for _ in range(30_000)]
    words[7000:7000 + 4500] = (words[7000:8000] * 5)[:4500]
    (_, runs), = repeats.texts_of([" ".join(words).encode()])
    assert [(r[1] >= 4500, r[2]) for r in runs] == [(True, 1000)]


def test_documents_keep_their_columns(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "so\tso so so so so end", None), (3, "so\tso so so so so end", None), (4, "é ü " * 5, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").withColumnRenamed("runs", "a`b").repartition(1)
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed, r["a`b"] or "") for r in repeats.repeated_passages(docs, 4).collect())
    so = (3, [(0, 6, 1)], "so end", "")
    assert got == [(1, [], "", "x"), (2, [], "", "x"), so, so, (4, [(0, 10, 2)], "é ü", "y")]
    assert repeats.repeated_passages(docs.limit(0)).count() == 0


def test_digests_name_the_run_with_most_repetitions(spark):
    import hashlib
    text = "a b a b a b a b c x x x x x x x x y z z z z z z z z"
    (r,) = repeats.passage_digests(spark.createDataFrame([(5, text)], "doc_id long, text string")).collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(r) == (5, 3, 9, 8, 1, 8000, sha("0,8,2\n9,8,1\n18,8,1\n"), sha("a b c x y z"))
    (r,) = repeats.passage_digests(spark.createDataFrame([(5, None)], "doc_id long, text string")).collect()
    assert tuple(r) == (5, 0, None, None, None, None, sha(""), sha(""))
