"""Tag names: splitting, cleaning and merging, in DataFrame and SQL form."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adtide.functions.tags import (clean_tag_names, merge_tag_names_agg, register_tag_functions,
                                   tag_names)
from adtide.operators.rollup import rollup

# Per group: the tag lists of its rows and the merged names expected.
MERGE_CASES = [
    (["b=2,a=1", "a=9,c"], "a,b,c"),
    (["a.b=1,$c=1,d#=1,e|f=1,g:h=1,ok=1"], "ok"),
    (["url=x.y:80"], "url"),
    (["i''j=1,k'l=1"], "k'l"),
    ([",, ,\t,=v"], ""),
    (["a=1, a=2,A=3"], " a,A,a"),
    (["a=b=c"], "a"),
    (["a=1,2"], "2,a"),
    ([""], ""),
    (["性别=1,　=2"], "　,性别"),
    ([None], ""),
    (["=,z=1"], "z"),
    (["b=1", None, "", "a=1,b=2"], "a,b"),
]


def _groups(spark):
    rows = [(i, t) for i, (tags, _) in enumerate(MERGE_CASES) for t in tags]
    return spark.createDataFrame(rows, "g int, pytags string")


def test_merge_cases_dataframe(spark):
    got = {r.g: r.pytags for r in rollup(_groups(spark), ("g",), ()).collect()}
    assert got == {i: out for i, (_, out) in enumerate(MERGE_CASES)}


def test_merge_cases_aggregate_function(spark):
    got = {r.g: r.m for r in _groups(spark).groupBy("g").agg(
        merge_tag_names_agg("pytags").alias("m")).collect()}
    assert got == {i: out for i, (_, out) in enumerate(MERGE_CASES)}


def test_merge_cases_sql_function(spark):
    register_tag_functions(spark)
    _groups(spark).createOrReplaceTempView("tag_cases")
    got = {r.g: r.m for r in spark.sql(
        "SELECT g, toextract(collect_list(tagnames(pytags))) AS m FROM tag_cases GROUP BY g").collect()}
    assert got == {i: out for i, (_, out) in enumerate(MERGE_CASES)}


@pytest.mark.parametrize("pytags,names,clean", [
    ("a=b=c", ["a"], ["a"]),
    ("=v", [""], []),
    ("flag", ["flag"], ["flag"]),
    (" gender=1,gender=2,gender=3", [" gender", "gender", "gender"], [" gender", "gender"]),
    ("x.y=1,ok=1,k''=1,k'=1", ["x.y", "ok", "k''", "k'"], ["ok", "k'"]),
    ("", [], []),
    (None, [], []),
    (" ,\t,a", ["a"], ["a"]),
])
def test_tag_names_and_cleaning(spark, pytags, names, clean):
    df = spark.createDataFrame([(pytags,)], "pytags string")
    row = df.select(tag_names("pytags").alias("n"),
                    clean_tag_names(tag_names("pytags")).alias("c")).first()
    assert row.n == names and row.c == clean


def test_merge_ignores_row_order_and_partitioning(spark):
    base = _groups(spark)
    a = {r.g: r.pytags for r in rollup(base.repartition(1), ("g",), ()).collect()}
    b = {r.g: r.pytags for r in rollup(base.repartition(7).orderBy(F.rand(3)), ("g",), ()).collect()}
    assert a == b
