"""The daily rollup, its store and the report checks, on hand-built rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adtide.operators import rollup as ru
from adtide.plans import rollup as rp
from adtide.sinks.versions import add_version
from adtide.plans.incremental import fold_hour, read_state, state_rollup

REPORT = ("partner_id bigint, total_cost decimal(18,2), unbid bigint, bid bigint, imp bigint, "
          "click bigint, reach bigint, pday string, phour string, pyid string, pytags string, "
          "client_id bigint, campaign_division_id bigint, sub_campaign_division_id bigint, "
          "exe_campaign_division_id bigint, sub_platform string")


def report_row(pday, phour, platform, cost, imp, reach, tags, client=1):
    return (7, Decimal(cost), 0, 1, imp, 0, reach, pday, phour, "P1", tags, client, 10, 100,
            1000, platform)


@pytest.fixture(scope="module")
def report(spark):
    rows = [report_row("20180228", "09", "web", "1.10", 1, 1, "b=1,a=1"),
            report_row("20180228", "09", "web", "2.20", 2, None, "a=2,c.d=1"),
            report_row("20180228", "09", None, "0.50", 1, None, None),
            report_row("20180228", "10", "web", "4.00", 1, 1, "z"),
            report_row("20180301", "09", "web", "9.00", 9, 9, "q=1")]
    return spark.createDataFrame(rows, REPORT)


def test_daily_rollup_of_one_day(report):
    got = {(r.phour, r.sub_platform): (r.total_cost, r.imp, r.reach, r.pytags)
           for r in rp.daily_rollup_of(report, "20180228").collect()}
    assert got == {("09", "web"): (Decimal("3.30"), 3, 1, "a,b"),
                   ("09", None): (Decimal("0.50"), 1, None, ""),
                   ("10", "web"): (Decimal("4.00"), 1, 1, "z")}


def test_rollup_column_order_and_types(report):
    out = rp.daily_rollup_of(report, "20180228")
    assert tuple(out.columns) == ru.ROLLUP_COLUMNS
    types = dict(out.dtypes)
    assert types["total_cost"] == "decimal(28,2)" and types["imp"] == "bigint"


def test_bad_days_are_rejected_before_reading(report):
    for bad in ["2018-02-28", "20180230", "1", "20180228 OR 1=1"]:
        with pytest.raises(ValueError):
            rp.daily_rollup_of(report, bad)
    with pytest.raises(ValueError):
        rp.rollup_range_of(report, "20180301", "20180228")
    assert rp.rollup_range_of(report, "20180228", "20180228").count() == 0


def test_range_equals_single_days(spark, report):
    whole = rp.rollup_range_of(report, "20180228", "20180302")
    parts = rp.daily_rollup_of(report, "20180228").unionByName(rp.daily_rollup_of(report, "20180301"))
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0


def test_sums_equal_sum_measures(spark, report):
    a = ru.rollup(report).select(*ru.REPORT_KEYS, *ru.MEASURES)
    b = ru.sum_measures(report)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_orc_round_trip_keeps_null_partition_values(spark, report, tmp_root):
    rows = rp.daily_rollup_of(report.union(report.withColumn("client_id", F.lit(None).cast("bigint"))),
                              "20180228")
    rp.write_rollup(rows, tmp_root + "/s")
    back = rp.read_rollup(spark, tmp_root + "/s")
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    assert back.where(F.col("client_id").isNull()).count() == 3
    with pytest.raises(ValueError):
        rp.write_rollup(rows, tmp_root + "/t", partition_by="advertiser_id")


def test_a_rerun_replaces_its_days_entirely(spark, report, tmp_root):
    root = tmp_root + "/store"
    old = rp.rollup_range_of(report, "20180228", "20180302").withColumn(
        "client_id", F.when(F.col("phour") == "10", F.lit(99)).otherwise(F.col("client_id")))
    rp.write_rollup(old, root)
    kept = old.where(F.col("pday") != "20180228").collect()
    rp.run_rollup(report, "20180228", "20180301", root)
    want = rp.rollup_range_of(report, "20180228", "20180301").collect() + kept
    assert sorted(rp.read_rollup(spark, root).collect(), key=str) == sorted(want, key=str)
    with pytest.raises(ValueError):
        rp.run_rollup(report, "20180228", "20180301", root, partition_by="pday")


def test_upsert_takes_all_values_from_new_rows(spark, report):
    store = rp.rollup_range_of(report, "20180228", "20180302").withColumn("pytags", F.lit("old"))
    fresh = rp.daily_rollup_of(report, "20180228")
    merged = rp.upsert_rows(store, fresh)
    assert merged.count() == store.count()
    assert merged.where(F.col("pytags") == "old").count() == 1   # only 20180301 stays


def test_merge_leaves_folders_without_fresh_rows_alone(spark, report, tmp_root):
    root = tmp_root + "/merged"
    add_version(rp.rollup_range_of(report, "20180228", "20180302").withColumn("pytags", F.lit("old")), root)
    files = lambda: {f for f in rp.store_version(spark, root).inputFiles() if "pday=20180301" in f}
    before, rows = files(), rp.store_version(spark, root).count()
    rp.merge_into_store(rp.daily_rollup_of(report, "20180228"), root)
    merged = rp.store_version(spark, root)
    assert before and files() == before
    assert merged.count() == rows and merged.where(F.col("pytags") == "old").count() == 1


def test_hourly_fold_in_any_order_equals_rollup(spark, report, tmp_root):
    want = rp.rollup_range_of(report, "20180228", "20180302")
    for order, root in [(["2018022809", "2018022810", "2018030109"], "/a"),
                        (["2018030109", "2018022810", "2018022809"], "/b")]:
        for h in order:
            fold_hour(spark, report, tmp_root + root, h)
        fold_hour(spark, report.limit(0), tmp_root + root, order[0])   # an empty fold is harmless
        got = state_rollup(read_state(spark, tmp_root + root))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_sql_statement_equals_dataframe_rollup(spark, report):
    from adtide.functions.tags import register_tag_functions
    register_tag_functions(spark)
    report.where(F.col("pday") == "20180228").createOrReplaceTempView("report_day_test")
    sql = spark.sql(rp.ROLLUP_STATEMENT.format(view="report_day_test"))
    df = rp.daily_rollup_of(report, "20180228")
    assert sql.exceptAll(df).count() == 0 and df.exceptAll(sql).count() == 0
