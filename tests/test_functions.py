"""Delimited fields, hour arithmetic and file-name globs."""

from __future__ import annotations

import pytest

from adtide.functions import fields as fl
from adtide.functions.globs import glob_match, glob_regex
from adtide.functions.hours import (day_range, hour_number, hours_predicate, parse_pday,
                                    pday_of, phour_of, ptime_range, shift_ptime)

A, B, C = "\x01", "\x02", "\x03"


def test_field_at_keeps_trailing_empty_fields(spark):
    line = "e0" + A + B * 13 + "id" + A + "u"
    bare = "e0" + A + B * 13          # field 13 present but empty
    short = "e0" + A + B * 12         # only 13 fields in group 1
    df = spark.createDataFrame([(line,), (bare,), (short,), ("",), (None,)], "value string")
    got = [r[0] for r in df.select(fl.field_at("value", *fl.EVENT_BID_ID)).collect()]
    assert got == ["id", "", None, None, None]


def test_field_at_nested_records(spark):
    bid = "t" + A + "bidA" + B + "9" + A * 6 + "s1" + B + "video" + B + "640x360"
    line = "hdr" + C + bid + C + "tail"
    df = spark.createDataFrame([(line,)], "value string")
    rec = fl.field_at("value", *fl.BID_RECORD)
    row = df.select(rec.alias("bid"), fl.field_at(rec, *fl.BID_ID_IN_BID).alias("id"),
                    fl.field_at(rec, *fl.SLOT_GROUP_IN_BID, *fl.SLOT_TYPE_IN_SLOT).alias("slot")).first()
    assert row.bid == bid and row.id == "bidA" and row.slot == "video"


@pytest.mark.parametrize("ptime,lag,expect", [
    ("2026030101", 3, "2026022822"),   # month boundary
    ("2024030101", 3, "2024022922"),   # leap day
    ("2027010100", 1, "2026123123"),   # year boundary
])
def test_hour_numbers_round_trip_across_boundaries(spark, ptime, lag, expect):
    df = spark.createDataFrame([(ptime[:8], ptime[8:])], "pday string, phour string")
    h = hour_number("pday", "phour") - lag
    row = df.select(pday_of(h).alias("d"), phour_of(h).alias("h")).first()
    assert row.d + row.h == expect
    assert shift_ptime(ptime, -lag) == expect


def test_hour_numbers_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("20240310", "03")], "pday string, phour string")
        h = hour_number("pday", "phour") - 1
        row = df.select(pday_of(h).alias("d"), phour_of(h).alias("h")).first()
        assert (row.d, row.h) == ("20240310", "02")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_bad_partition_values_give_null_hours(spark):
    df = spark.createDataFrame([("20260230", "01"), ("20260301", "24"), ("2026031", "01")],
                               "pday string, phour string")
    assert [r[0] for r in df.select(hour_number("pday", "phour")).collect()] == [None, None, None]


def test_parameter_validation():
    assert ptime_range("2026022823", "2026030101") == ["2026022823", "2026030100", "2026030101"]
    assert day_range("20260228", "20260302") == ["20260228", "20260301"]
    assert day_range("20260228", "20260228") == []
    with pytest.raises(ValueError):
        day_range("20260302", "20260228")
    for bad in ["2026-02-28", "20260230", "2026022", "abcdefgh", None]:
        with pytest.raises(ValueError):
            parse_pday(bad)


def test_hours_predicate_crosses_days(spark):
    rows = [("20260228", "21"), ("20260228", "22"), ("20260301", "00"), ("20260301", "02")]
    df = spark.createDataFrame(rows, "pday string, phour string")
    got = sorted(r.pday + r.phour for r in df.where(hours_predicate("2026022822", "2026030101")).collect())
    assert got == ["2026022822", "2026030100"]


@pytest.mark.parametrize("name,pattern,taken", [
    ("vcvr_0001_20260224.lzo", "vcvr*.lzo", True),
    ("vcvr_0001.lzo.tmp", "vcvr*.lzo", False),
    ("vcvr_0001.lzo.index", "vcvr*.lzo", False),
    ("VCVR_1.lzo", "vcvr*.lzo", False),
    ("impression_bid_0003.lzo", "impression_bid*.lzo", True),
    ("impression_nobid_0003.lzo", "impression_bid*.lzo", False),
    ("impressionXbid_1.lzo", "impression_bid*.lzo", False),
    ("a1.txt", "a?.txt", True),
    ("ab.txt", "a[!b].txt", False),
    ("x.lzo", "*.lzo", True),
])
def test_glob_match(spark, name, pattern, taken):
    df = spark.createDataFrame([(name,)], "file_name string")
    assert df.select(glob_match("file_name", pattern)).first()[0] is taken


def test_glob_regex_escapes_literals():
    assert glob_regex("a.b*") == r"^a\.b.*$"


def test_pattern_filter_reaches_the_scan(spark, tmp_root):
    path = tmp_root + "/lines"
    spark.createDataFrame([("x", "20260301", "01", "vcvr_1.lzo")],
                          "value string, pday string, phour string, file_name string").write.parquet(path)
    plan = spark.read.parquet(path).where(glob_match("file_name", "vcvr*.lzo"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "StringStartsWith(file_name,vcvr)" in plan


def test_ptime_hour_number_agrees_with_column_version(spark):
    from adtide.functions.hours import ptime_hour_number
    df = spark.createDataFrame([("20260301", "01"), ("19700101", "00")], "pday string, phour string")
    got = [r[0] for r in df.select(hour_number("pday", "phour")).collect()]
    assert got == [ptime_hour_number("2026030101"), 0]
