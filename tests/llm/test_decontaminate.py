"""Edited benchmark items are found exactly when their edit distance allows it."""

from __future__ import annotations

import random

from adtide.llm.common import documents
from adtide.llm.decontaminate import (Matcher, benchmark, contaminated_documents, distance, find_items,
                                      normalized, without_items)
from tests.conftest import data_dir


def table_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_distance_and_matches_against_full_table():
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("abcd ") for _ in range(n))
    for _ in range(300):
        item, text = word(rng.randrange(1, 30)), word(rng.randrange(0, 60))
        assert distance(item, text, 99) == table_distance(item, text)
    for _ in range(300):  # made-up text with edited copies of the item
        item = normalized(word(60)) or "a"
        copy = list(item)
        for _ in range(rng.randrange(8)):
            copy[rng.randrange(len(copy))] = rng.choice(["", "x", "yz"])
        text = normalized(word(50) + "".join(copy) + word(50))
        edits, most = table_distance(item, text), int(len(item) * 0.1)
        assert Matcher([(1, item)], 0.1).match(text) == ({1: edits} if edits <= most else {})


def test_nearest_of_two_texts_under_one_id():
    near, far = "the quick brown fox", "the quick brown fix"
    for items in ([(1, near), (1, far)], [(1, far), (1, near)]):
        assert Matcher(items, 0.1).match(f"see {near} run") == {1: 0}


def test_documents_hold_exact_items(spark):
    d = data_dir("sf0.01")
    items = [(r.item_id, normalized(r.text)) for r in benchmark(spark, d).collect()]
    want = {(r.doc_id, i) for r in documents(spark, d).collect() for i, t in items if t in normalized(r.text)}
    got = {(r.doc_id, r.item_id): r.distance for r in contaminated_documents(spark, d).collect()}
    assert want and {k for k, n in got.items() if n == 0} == want


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "say  HELLO\nworld!", "c"), (3, "say hello world!", "d"),
                                  (4, "hello", "e")], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(7, "Hello World"), (7, "Hello World"), (8, None), (9, " ")], "item_id long, text string")
    assert [tuple(r) for r in find_items(docs, items).collect()] == [(3, 7, 0), (3, 7, 0)]
    assert sorted(r.doc_id for r in without_items(docs, items).collect()) == [1, 2, 4]
    assert find_items(docs, items.limit(0)).count() == find_items(docs.limit(0), items).count() == 0
