"""Run history: status, backlog and resumable backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adtide.plans import runs

T = dt.datetime


def history(spark, rows):
    return spark.createDataFrame(rows, runs.RUNS_SCHEMA)


def test_status_picks_latest_attempt_with_run_id_tiebreak(spark):
    rows = [(1, "enrich", "2026030100", "failed", T(2026, 3, 1, 2), T(2026, 3, 1, 3), 1),
            (3, "enrich", "2026030100", "running", T(2026, 3, 1, 4), None, None),
            (2, "enrich", "2026030100", "succeeded", T(2026, 3, 1, 4), T(2026, 3, 1, 5), 0),
            (4, "rollup", "20260301", "failed", T(2026, 3, 2, 1), T(2026, 3, 2, 2), 1)]
    got = {(r.job, r.period): r for r in runs.run_status(history(spark, rows)).collect()}
    e = got[("enrich", "2026030100")]
    assert (e.attempts, e.latest_status, e.ever_succeeded, e.still_running) == (3, "running", True, True)
    r = got[("rollup", "20260301")]
    assert (r.attempts, r.latest_status, r.ever_succeeded, r.still_running) == (1, "failed", False, False)


def test_backlog_needs_a_publish_started_after_the_last_enrich(spark):
    rows = [(1, "enrich", "2026030100", "succeeded", T(2026, 3, 1, 2), T(2026, 3, 1, 3), 0),
            (2, "publish", "2026030100", "succeeded", T(2026, 3, 1, 4), T(2026, 3, 1, 5), 0),
            (3, "enrich", "2026030101", "succeeded", T(2026, 3, 1, 3), T(2026, 3, 1, 6), 0),
            (4, "publish", "2026030101", "succeeded", T(2026, 3, 1, 5), T(2026, 3, 1, 7), 0),
            (5, "enrich", "2026030102", "failed", T(2026, 3, 1, 3), T(2026, 3, 1, 6), 1)]
    got = [r.period for r in runs.publish_backlog_of(history(spark, rows)).collect()]
    assert got == ["2026030101"]


def test_resume_rollup_runs_only_pending_days_then_nothing(spark, tmp_root):
    from tests.test_rollup import REPORT, report_row
    report = spark.createDataFrame([report_row("20180228", "09", "web", "1.00", 1, 1, "a"),
                                    report_row("20180301", "09", "web", "2.00", 1, 1, "b")], REPORT)
    hist = tmp_root + "/runs"
    history(spark, [(1, "rollup", "20180228", "succeeded", T(2018, 3, 1), T(2018, 3, 1), 0)]) \
        .write.parquet(hist)
    done = runs.resume_rollup(spark, report, hist, "20180228", "20180301", tmp_root + "/store")
    assert done == ["20180301"]
    assert runs.resume_rollup(spark, report, hist, "20180228", "20180301", tmp_root + "/store") == []
    recorded = spark.read.parquet(hist).where(F.col("period") == "20180301").collect()
    assert [r.status for r in recorded] == ["succeeded"]


def test_resumed_days_keep_no_row_of_a_vanished_client(spark, tmp_root):
    from adtide.plans.rollup import read_rollup, rollup_range_of, write_rollup
    from tests.test_rollup import REPORT, report_row
    days = ["20180227", "20180228", "20180301"]
    report = spark.createDataFrame([report_row(d, "09", "web", "1.00", 1, 1, "a") for d in days], REPORT)
    store, hist = tmp_root + "/store", tmp_root + "/runs"
    write_rollup(rollup_range_of(report.withColumn("client_id", F.lit(9)), days[0], "20180302"), store)
    history(spark, [(1, "rollup", days[1], "succeeded", T(2018, 3, 1), T(2018, 3, 1), 0)]).write.parquet(hist)
    assert runs.resume_rollup(spark, report, hist, days[0], days[2], store) == [days[0], days[2]]
    assert {(r.pday, r.client_id) for r in read_rollup(spark, store).collect()} == {
        (days[0], 1), (days[1], 9), (days[2], 1)}


def test_hour_grid_is_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r.period for r in runs.hour_grid(spark, "2024031000", "2024031004").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2024031000", "2024031001", "2024031002", "2024031003", "2024031004"]


def test_resume_enrich_twice_runs_nothing_the_second_time(spark, tmp_root):
    from tests.conftest import data_dir
    from adtide.plans import tables as tb
    d = data_dir("sf0.01")
    hist = tmp_root + "/runs"
    history(spark, [(1, "enrich", "2026030100", "succeeded", T(2026, 3, 1, 2), T(2026, 3, 1, 3), 0)]) \
        .write.parquet(hist)
    roots = tuple(f"{tmp_root}/{x}" for x in "mur")
    ev, im = tb.event_log(spark, d), tb.impression_log(spark, d)
    pending, done = runs.resume_enrich(spark, ev, im, hist, "2026030100", "2026030102", roots)
    assert pending == ["2026030101", "2026030102"] and done == pending
    assert runs.resume_enrich(spark, ev, im, hist, "2026030100", "2026030102", roots) == ([], [])
    rows = spark.read.parquet(hist).where(F.col("job") == "enrich").collect()
    assert sorted((r.period, r.status) for r in rows) == [
        ("2026030100", "succeeded"), ("2026030101", "succeeded"), ("2026030102", "succeeded")]
