"""Physical plans: filters reach the scan, no nested loops, no Python rows."""

from __future__ import annotations

import pytest

from adtide.plans import enrich, rollup
from adtide.reports import matching
from tests.conftest import data_dir


def plan_of(df) -> str:
    """The executed plan, with scan filters printed in full."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def full_plan_strings(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_enrich_plan_prunes_and_joins_on_keys(spark):
    d = data_dir("sf0.001")
    plan = plan_of(enrich.lookback_join(spark, d))
    assert "StringStartsWith(file_name,vcvr)" in plan
    assert "StringStartsWith(file_name,impression_bid)" in plan
    for bad in ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]:
        assert bad not in plan


def test_single_hour_reads_only_its_window(spark):
    d = data_dir("sf0.01")
    plan = plan_of(enrich.left_join_bids(spark, d))
    assert "PushedFilters: [IsNotNull(pday), IsNotNull(phour), IsNotNull(file_name), " \
        "IsNotNull(value), EqualTo(pday,20260301)" in plan
    assert "Or(And(EqualTo(pday,20260228),GreaterThanOrEqual(phour,22))" in plan


def test_rollup_is_one_aggregation_without_python(spark):
    plan = plan_of(rollup.merge_tag_names(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") <= 2


def test_counting_reports_never_build_pairs(spark):
    plan = plan_of(matching.match_rate_by_hour(spark, data_dir("sf0.001")))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_null_safe_key_joins_are_equi_joins(spark):
    from adtide.operators import rollup as ru
    from adtide.plans import tables as tb
    d = data_dir("sf0.001")
    fresh = ru.daily_rollup_rows(tb.report_base(spark, d))
    store = tb.rollup_prev(spark, d).select(*ru.ROLLUP_COLUMNS)
    for df in (rollup.upsert_rows(store, fresh), rollup.store_diff(store, fresh)):
        plan = plan_of(df)
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan
