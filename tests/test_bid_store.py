"""The stored bids give the enrichment of the raw log, without moving them again.

Lines and ids built here are made up for the test.
"""

from __future__ import annotations

import uuid

import pytest

from adtide.plans import bid_store, tables as tb
from adtide.plans.enrich import DEFAULT_HOUR, enrich
from adtide.functions.hours import shift_ptime
from adtide.sources.logs import BID_FILES, EVENT_FILES, scan_hours, take_files
from tests.conftest import data_dir
from tests.test_enrich import HOUR, LOG, bid_line, event_line


@pytest.fixture
def store(spark, tmp_root):
    table = "bids_" + uuid.uuid4().hex
    bid_store.create_store(spark, table, tmp_root + "/bids", buckets=4)
    return table, tmp_root + "/malformed"


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("hot_lines", [100_000, 1])
def test_enrichment_from_the_store_equals_that_of_the_log(spark, store, monkeypatch, hot_lines):
    monkeypatch.setattr(bid_store, "HOT_LINES", hot_lines)
    d = data_dir("sf0.01")
    events, impressions = tb.event_log(spark, d), tb.impression_log(spark, d)
    near = scan_hours(impressions, shift_ptime(DEFAULT_HOUR, -5), shift_ptime(DEFAULT_HOUR, 1), BID_FILES)
    bid_store.store_hours(near, *store)
    got = bid_store.enrich_hour_from_store(events, store[0], DEFAULT_HOUR)
    want = enrich(scan_hours(events, DEFAULT_HOUR, pattern=EVENT_FILES),
                  scan_hours(impressions, shift_ptime(DEFAULT_HOUR, -3), DEFAULT_HOUR, BID_FILES))
    assert rows(got.matched) == rows(want.matched) and got.matched.count() > 0
    assert rows(got.unmatched) == rows(want.unmatched)


def test_stored_bids_are_joined_without_an_exchange(spark, store):
    bids = [(bid_line(n, f"b{n}", "video"), HOUR[:8], HOUR[8:], "impression_bid_1.lzo") for n in range(50)]
    bid_store.store_hours(spark.createDataFrame(bids, LOG), *store)
    events = [(event_line(n, f"b{n}"), HOUR[:8], HOUR[8:], "vcvr_1.lzo") for n in range(0, 100, 2)]
    spark.createDataFrame(events, LOG).createOrReplaceTempView("store_events")
    out = bid_store.enrich_hour_from_store(spark.table("store_events"), store[0], HOUR)
    for df, name in ((out.matched, "Inner"), (out.unmatched, "LeftAnti")):
        assert df.count() == 25
        plan = df._jdf.queryExecution().executedPlan().toString()
        # The one exchange is that of the events.
        assert name in plan and plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan, plan


def test_storing_an_hour_again_replaces_that_hour_alone(spark, store, tmp_root):
    line = lambda n, hour, slot="video": (bid_line(n, f"b{n}", slot), "20180301", hour, "impression_bid_1.lzo")
    bid_store.store_hours(spark.createDataFrame([line(1, "00"), line(2, "01"), line(3, "02")], LOG), *store)
    again = [line(4, "00"), ("broken", "20180301", "01", "impression_bid_1.lzo")]
    bid_store.store_hours(spark.createDataFrame(again, LOG), *store)
    assert [(r.bid_id, r.phour) for r in spark.table(store[0]).orderBy("phour").collect()] == [("b4", "00"), ("b3", "02")]
    assert [r.value for r in spark.read.parquet(store[1]).collect()] == ["broken"]
