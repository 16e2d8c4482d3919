"""File counts per output folder, and message rows."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from adtide.sinks.files import replacing, write_hour_lines, write_orc_days
from adtide.sinks.messages import build_messages


def test_hot_hour_is_split_and_capped(spark, tmp_root):
    hot = [(f"line{i}", "20260301", "01") for i in range(500)]
    cold = [("one", "20260301", "02")]
    lines = spark.createDataFrame(hot + cold, "value string, pday string, phour string")
    write_hour_lines(lines, tmp_root + "/a", max_files_per_hour=20, rows_per_file=50)
    hot_files = glob.glob(tmp_root + "/a/pday=20260301/phour=01/part-*")
    cold_files = glob.glob(tmp_root + "/a/pday=20260301/phour=02/part-*")
    assert 2 <= len(hot_files) <= 10 and len(cold_files) == 1
    write_hour_lines(lines, tmp_root + "/b", max_files_per_hour=3, rows_per_file=10)
    assert len(glob.glob(tmp_root + "/b/pday=20260301/phour=01/part-*")) <= 3


def test_orc_folders_with_null_values_are_split_by_size(spark, tmp_root):
    rows = spark.range(300).select(F.lit("20260301").alias("pday"),
                                   F.when(F.col("id") < 200, F.lit(None)).otherwise(F.lit(7))
                                   .cast("bigint").alias("client_id"),
                                   F.col("id").alias("imp"))
    write_orc_days(rows, tmp_root + "/o", rows_per_file=100)
    nulls = glob.glob(tmp_root + "/o/pday=20260301/client_id=__HIVE_DEFAULT_PARTITION__/*.orc")
    sevens = glob.glob(tmp_root + "/o/pday=20260301/client_id=7/*.orc")
    assert 1 <= len(nulls) <= 2 and len(sevens) == 1
    back = spark.read.schema("imp bigint, pday string, client_id bigint").orc(tmp_root + "/o")
    assert back.count() == 300 and back.where(F.col("client_id").isNull()).count() == 200


def test_messages_are_keyless_strings(spark):
    lines = spark.createDataFrame([("a",), ("",), ("a",)], "value string")
    m = build_messages(lines, "vcvr")
    assert m.columns == ["topic", "value"]
    assert sorted(map(tuple, m.collect())) == [("vcvr", ""), ("vcvr", "a"), ("vcvr", "a")]


def test_kafka_send_needs_the_kafka_package(spark):
    import pytest
    from pyspark.errors import AnalysisException
    from adtide.sinks.messages import send_messages
    lines = spark.createDataFrame([("a",)], "value string")
    try:
        send_messages(build_messages(lines, "vcvr"), "localhost:1")
    except AnalysisException as exc:
        assert "kafka" in str(exc).lower()
    except Exception as exc:   # a broker error means the package is present
        pytest.skip(f"kafka package present: {type(exc).__name__}")


def test_stale_folders_are_cleared_without_a_job_each(spark, tmp_root):
    def store(first, last):
        write_orc_days(spark.range(first, last).select(F.lit("20260301").alias("pday"), F.col("id").alias("client_id"),
                                                       F.col("id").alias("imp")), tmp_root)

    def jobs(first, last, group):
        store(0, 60)
        spark.sparkContext.setJobGroup(group, group)
        with replacing(spark, [tmp_root + "/pday=20260301/*"], "orc", "imp bigint"):
            store(first, last)
        spark.sparkContext.setJobGroup("", "")
        back = spark.read.schema("imp bigint, pday string, client_id bigint").orc(tmp_root)
        assert sorted(r.client_id for r in back.collect()) == [*range(first, last)]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(20, 60, "many-stale") <= jobs(0, 60, "none-stale") + 3
