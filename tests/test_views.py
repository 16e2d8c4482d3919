"""View reports on hand-made lines. All lines are made up for the test."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from adtide.plans import enrich
from adtide.plans import tables as tb
from adtide.reports.views import enriched_line_table, typed_lines, view_costs, view_funnel
from tests.conftest import data_dir

A, B, C = "\x01", "\x02", "\x03"
LINES = "value string, pday string, phour string"


def event(kind, partner, bid_id, time="1700000000123"):
    return B.join(["e1", kind, time]) + A + B.join([partner, "7", "x", *[""] * 3, "app", *[""] * 6, bid_id]) + A + B.join(
        ["user", "ip", "agent", "http://x/"])


def bid(bid_id, exchange, slot="video"):
    return B.join(["t", exchange]) + A + B.join([bid_id, "25"]) + A * 6 + B.join(["slot", slot, "3x4"])


def test_funnel(spark):
    rows = [(event(k, p, b), "20260301", h) for k, p, b, h in [
        ("vstart", "1", "a", "05"), ("vmid", "1", "a", "06"), ("vmid", "1", "a", "06"), ("vclick", "1", "b", "01"),
        ("vcomplete", "1", "c", "02"), ("vstart", "2", "a", "03")]]
    rows += [(event("vcomplete", "2", "a"), "20260302", "00"), ("broken", "20260301", "00")]
    got = {tuple(r) for r in view_funnel(spark.createDataFrame(rows, LINES)).collect()}
    assert got == {("20260301", "1", 3, 2, 2, 2, 1, 1, 1, 0.5), ("20260301", "2", 1, 1, 1, 1, 1, 1, 0, 1.0)}


def test_costs(spark):
    events = [(event("vcomplete", "1", "a"), "20260301", "01"), (event("vcomplete", "1", "a"), "20260301", "01"),
              (event("vstart", "1", "b"), "20260301", "04"), (event("vstart", "1", "c"), "20260301", "05")]
    head = "i" + C
    bids = [(head + bid("a", "x") + C + B.join(["1", "30"]), "20260228", "22"), (head + bid("b", "x") + C + B.join(["1", "12"]), "20260301", "01"),
            (head + bid("c", "x") + C + B.join(["0", "99"]), "20260301", "01"), (head + bid("a", "y"), "20260301", "02"),
            (head + bid("a", "x", "banner") + C + "1", "20260301", "01"), (head + bid("a", "x") + C + B.join(["1", "5"]), "20260301", "00")]
    got = {tuple(r) for r in view_costs(spark.createDataFrame(events, LINES), spark.createDataFrame(bids, LINES)).collect()}
    assert got == {("20260228", "x", 1, 1, 30, 1, 1, 30.0), ("20260301", "x", 3, 2, 17, 2, 1, 17.0),
                   ("20260301", "y", 1, 0, None, 0, 0, None)}


def test_typed_lines(spark):
    rows = [(event("vmid", "12", "a") + C + bid("a", "x"), "20260301", "01"), ("odd" + C + C + "z", "20260301", "02")]
    first, second = typed_lines(spark.createDataFrame(rows, LINES)).orderBy("phour").collect()
    assert tuple(first) == ("e1", "vmid", datetime.datetime(2023, 11, 14, 22, 13, 20, 123000), 12, 7, None, "app", "a", "user",
                            "http://x/", "x", 25, "3x4", "20260301", "01")
    assert second.event_id == "odd" + C and second.event_time is None and second.exchange is None
    d = data_dir("sf0.001")
    stored = tb.table(spark, d, "enriched_prev").where(F.col("outcome") == "matched").where(F.contains("value", F.lit(C)))
    assert enriched_line_table(spark, d).count() == stored.count()


def test_rerun_into_a_store(spark):
    d = data_dir("sf0.001")
    stored, new = tb.table(spark, d, "enriched_prev"), enrich.enrich_events_range(spark, d)
    hours = [tuple(r) for r in tb.event_log(spark, d).where("file_name like 'vcvr%.lzo'").select("pday", "phour").distinct().collect()]
    want = [tuple(r) for r in new.where("outcome in ('matched', 'unmatched')").select("outcome", "value", "pday", "phour").collect()]
    want += [tuple(r) for r in stored.select("outcome", "value", "pday", "phour").collect() if (r.pday, r.phour) not in hours]
    assert sorted(map(tuple, enrich.rerun_enriched_hours(spark, d).collect())) == sorted(want)
