"""A rollup store that keeps its versions.  The report rows are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adtide.plans import rollup as rp
from adtide.sinks import versions
from tests.test_rollup import REPORT, report_row


@pytest.fixture
def store(spark, tmp_root):
    """A store whose version 0 holds two days of old rows, and the report to rerun."""
    report = spark.createDataFrame([report_row("20180228", "09", "web", "1.00", 1, 1, "a"),
                                    report_row("20180301", "09", "web", "2.00", 1, 1, "b", client=2)], REPORT)
    old = rp.rollup_range_of(report, "20180228", "20180302").withColumn("pytags", F.lit("old"))
    versions.add_version(old.unionByName(old.withColumn("client_id", F.lit(9))), tmp_root)
    return report, tmp_root


def tags(df):
    return sorted((r.pday, r.client_id, r.pytags) for r in df.collect())


OLD = [("20180228", 1, "old"), ("20180228", 9, "old"), ("20180301", 2, "old"), ("20180301", 9, "old")]
NEW = [("20180228", 1, "a"), *OLD[2:]]


def test_a_rerun_replaces_its_day_and_earlier_versions_stay(spark, store):
    report, root = store
    assert rp.rerun_into_store(report, "20180228", "20180301", root) == 1
    assert tags(rp.store_version(spark, root)) == NEW
    assert tags(rp.store_version(spark, root, 0)) == OLD
    assert versions.restore_version(spark, root, 0) == 2
    assert tags(rp.store_version(spark, root)) == OLD and tags(rp.store_version(spark, root, 1)) == NEW
    with pytest.raises(ValueError):
        rp.store_version(spark, root, 7)


def test_a_rerun_without_rows_empties_its_day(spark, store):
    report, root = store
    rp.rerun_into_store(report.limit(0), "20180228", "20180302", root)
    assert tags(rp.store_version(spark, root)) == []
    assert {r.version for r in rp.version_totals(spark, root).collect()} == {0}


def test_a_merge_stopped_before_the_switch_changes_nothing(spark, store, monkeypatch):
    report, root = store

    def stop(*_):
        raise KeyboardInterrupt

    fresh = rp.daily_rollup_of(report, "20180228")
    with monkeypatch.context() as m:
        m.setattr(versions, "_switch", stop)
        with pytest.raises(KeyboardInterrupt):
            rp.merge_into_store(fresh, root)
    assert tags(rp.store_version(spark, root)) == OLD
    assert sum(r.groups for r in rp.version_totals(spark, root).collect()) == len(OLD)
    rp.merge_into_store(fresh, root)
    assert tags(rp.store_version(spark, root)) == sorted([*NEW, ("20180228", 9, "old")])


def test_of_two_runs_at_once_the_second_fails(spark, store, monkeypatch):
    report, root = store
    before = versions.version_days(spark, root)
    rp.rerun_into_store(report, "20180228", "20180301", root)
    monkeypatch.setattr(versions, "version_days", lambda *_: before)
    with pytest.raises(Exception, match="exist"):
        rp.rerun_into_store(report, "20180301", "20180302", root)
    monkeypatch.undo()
    assert tags(rp.store_version(spark, root)) == NEW


def test_files_of_a_version_do_not_follow_the_number_of_clients(spark, tmp_root):
    rows = [report_row("20180228", "09", "web", "1.00", 1, 1, "a", client=c) for c in [None, *range(200)]]
    fresh = rp.daily_rollup_of(spark.createDataFrame(rows, REPORT), "20180228")
    versions.add_version(fresh, tmp_root)
    stored = rp.store_version(spark, tmp_root)
    assert len(stored.inputFiles()) <= 4
    assert sorted(stored.collect(), key=str) == sorted(fresh.collect(), key=str)


def test_files_of_a_merge_do_not_follow_the_number_of_clients(spark, store):
    _, root = store
    rows = [report_row("20180228", "10", "web", "1.00", 1, 1, "a", client=c) for c in range(200)]
    rp.merge_into_store(rp.daily_rollup_of(spark.createDataFrame(rows, REPORT), "20180228"), root)
    merged = rp.store_version(spark, root)
    assert len(merged.inputFiles()) <= 8
    assert tags(merged) == sorted([*OLD, *[("20180228", c, "a") for c in range(200)]])
