"""Groups equal those of a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from adtide.llm.common import documents
from adtide.operators.components import components
from adtide.llm.shingle_join import keep_one_of_each, linked_groups, prefixes, shingle_rarity, shingles
from tests.conftest import data_dir


def brute_force(texts, words, percent):
    """``doc_id: (set size, smallest id linked)`` by comparing every two sets."""
    sets = {}
    for i, t in texts:
        w = (t or "").encode().lower().split()
        k = min(words, len(w))
        sets[i] = {tuple(w[j:j + k]) for j in range(len(w) - k + 1)} if w else set()
    low = {i: i for i in sets}

    def find(i):
        while low[i] != i:
            i = low[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            x, y = sets[a], sets[b]
            if x and y and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)):
                if 100 * len(x & y) >= percent * len(x | y):
                    p, q = sorted((find(a), find(b)))
                    low[q] = p
    return {i: (len(sets[i]), find(i)) for i in ids}


def groups(df, **options):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in linked_groups(df, **options).collect()}


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_documents(spark, words, percent):
    docs = documents(spark, data_dir("sf0.01"))
    texts = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert groups(docs, words=words, percent=percent) == brute_force(texts, words, percent)


def test_large_group_of_edited_copies(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(150):  # made-up copies with up to five changed words
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(60)] = f"x{rng.randrange(40)}"
        texts.append((i * 7 % 150, " ".join(copy)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert groups(docs, words=3, percent=80) == brute_force(texts, 3, 80)


def test_odd_rows(spark):
    rows = [(1, "a b", 1), (2, "A  b\n", 2), (3, None, 3), (4, "", 4), (5, " ", 5), (6, "b a", 6), (7, "x", 7), (7, "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int")
    assert groups(docs) == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (0, 4), 5: (0, 5), 6: (1, 6), 7: (1, 7)}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 6, 7]
    assert linked_groups(docs.limit(0)).count() == 0


def test_two_texts_under_one_id(spark):
    one, other = [[f"{c}{i}" for i in range(60)] for c in "ab"]
    near = lambda words: " ".join([*words[:-1], "end"])
    docs = spark.createDataFrame([(1, " ".join(one)), (1, " ".join(other)), (2, near(one)), (3, near(other))],
                                 "doc_id long, text string")
    assert groups(docs) == {1: (56, 1), 2: (56, 1), 3: (56, 1)}


def test_copies_without_id_and_repeated_rows_leave_one(spark):
    text, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(None, text, "x"), (4, text, "y"), (4, text, "y"), (2, text + " end", "z"), (None, other, "x"), (None, other, "x"),
            (None, other + " end", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string").repartition(3)
    kept = keep_one_of_each(docs).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [(0, "b"), (2, "a")]


def test_a_common_passage_comes_last_in_order(spark):
    # 400 made-up documents of 30 words of their own and a notice of 15 words that all share.
    rng = random.Random(8)
    notice = " ".join(f"n{i}" for i in range(15))
    docs = spark.createDataFrame([(i, " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(30)) + " " + notice) for i in range(400)],
                                 "doc_id long, text string")
    rarity = shingle_rarity(docs, 5)
    common = shingles(notice.encode(), 5)
    assert set(common) <= set(rarity.names)
    rows = prefixes(docs, 5, 80, rarity).collect()
    assert not any(set(np.array(r.prefix).view(np.uint64)) & set(common) for r in rows)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20] + [(3, 3), (5, 4)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 0 if i <= 20 else 21 for i in range(41)}
