"""The mix follows its weights, caps and budget, and repeats exactly."""

from __future__ import annotations

from adtide.llm.mixing import document_mix, mix, mixed_documents
from tests.conftest import data_dir


def water_levels(sizes: dict, share: float, repeats: int, weights=(5, 2, 1)) -> dict:
    """Deal the budget by weight again and again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > repeats * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in open_}
        for s in full:
            target[s] = repeats * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_targets_and_taken_words(spark):
    rows = document_mix(spark, data_dir("sf0.01")).collect()
    again = document_mix(spark, data_dir("sf0.01")).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    assert len({r.doc_id for r in rows}) == len(rows) == 1000
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)


def test_against_repeated_dealing(spark):
    data = [(i, [None, "", "a", "b", "Z", "é"][i * i % 6], 1 + i * 7919 % 90) for i in range(3000)]
    sizes: dict = {}
    for _, s, n in data:
        sizes[s] = sizes.get(s, 0) + n
    got = mix(spark.createDataFrame(data, "doc_id long, source string, size long")).collect()
    want, taken = water_levels(sizes, 1.5, 2), dict.fromkeys(sizes, 0)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * want[r.source]
        taken[r.source] += r.size * r.times
    assert all(want[s] - 91 <= taken[s] <= want[s] + 1e-6 for s in sizes)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, "x"), (1, None, None, "x"), (2, "a b", "s", None), (None, "c", "s", "y")],
                                 "doc_id long, text string, source string, size string")
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    assert {r.doc_id for r in out.collect()} <= {1, 2, None}
    assert mixed_documents(docs.limit(0)).count() == 0
