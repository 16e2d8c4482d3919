"""Frequent tag sets against a count of all combinations.  The rows are made up for the test."""

from __future__ import annotations

import math
import random
from itertools import combinations

from adtide.plans import tables as tb
from adtide.reports.tag_sets import frequent_sets, frequent_tag_sets
from tests.conftest import data_dir


def closed_sets(rows, percent):
    """``names: number of rows`` by intersecting rows until nothing new appears."""
    sets = {frozenset(r) for r in rows}
    new = set(sets)
    while new:
        new = {a & b for a in new for b in sets} - sets
        sets |= new
    held = {s: sum(s <= r for r in map(set, rows)) for s in sets}
    return {s: n for s, n in held.items() if len(s) > 1 and n * 100 >= percent * len(rows)}


def check(got, rows, percent):
    want = closed_sets(rows, percent)
    assert {r.tag_names: (r["size"], r["rows"]) for r in got} == {
        ",".join(sorted(s)): (len(s), n) for s, n in want.items()}
    share = lambda name: sum(name in r for r in rows) / len(rows)
    for r in got:
        assert math.isclose(r.lift, r["rows"] / len(rows) / math.prod(map(share, r.tag_names.split(","))))


def test_sets_of_random_rows(spark):
    rng = random.Random(1)
    rows = [{f"t{int(rng.triangular(0, 9, 0))}" for _ in range(rng.randrange(6))} for _ in range(300)]
    df = spark.createDataFrame([(",".join(f"{n}={k}" for n in r) or None,) for k, r in enumerate(rows)], "pytags string")
    check(frequent_sets(df, 5).collect(), rows, 5)


def test_long_rows_do_not_list_all_their_parts(spark):
    names = [f"n{i:03d}" for i in range(90)]
    rows = [set(names)] * 3 + [set(names[:70])] * 2 + [{"n001"}] * 45
    df = spark.createDataFrame([(",".join(r),) for r in rows], "pytags string")
    got = frequent_sets(df, 4).collect()
    check(got, rows, 4)
    assert sorted(r["size"] for r in got) == [70, 90]


def test_tables(spark):
    from adtide.functions.tags import row_tag_names
    d = data_dir("sf0.001")
    rows = [set(r[0]) for r in tb.report_base(spark, d).select(row_tag_names("pytags")).collect()]
    check(frequent_tag_sets(spark, d).collect(), rows, 2)
    assert frequent_sets(tb.report_base(spark, d).limit(0)).count() == 0


def test_pairs_equal_a_count_of_pairs(spark):
    rows = [r for r in (set("abc"), set("ab"), set("ab"), set("c"), set(), set("bcd")) for _ in range(3)]
    df = spark.createDataFrame([(",".join(r),) for r in rows], "pytags string")
    got = {r.tag_names: r["rows"] for r in frequent_sets(df, 30).collect()}
    pairs = {",".join(p): sum(set(p) <= r for r in rows) for p in combinations("abcd", 2)}
    assert got == {p: n for p, n in pairs.items() if n * 100 >= 30 * len(rows)}
