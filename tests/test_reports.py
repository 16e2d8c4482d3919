"""Reports on tables of a few rows, with the result that each row calls for.

All lines and report rows are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from adtide.plans import rollup
from adtide.reports import logs, matching, report
from tests.test_enrich import LOG, bid_line, event_line
from tests.test_rollup import REPORT, report_row

A, B, C = "\x01", "\x02", "\x03"


def at(line, hour, name="vcvr_1.lzo", day="20260301"):
    return line, day, f"{hour:02d}", name


def bid(n, bid_id, hour, slot="video", name="impression_bid_1.lzo"):
    return at(bid_line(n, bid_id, slot), hour, name)


@pytest.fixture
def tables(spark, tmp_root):
    """Write the rows given for each table and return their folder."""
    def write(**rows):
        for name, schema in (("event_log", LOG), ("impression_log", LOG), ("report_base", REPORT), ("rollup_prev", None)):
            if name in rows:
                df = rows[name] if schema is None else spark.createDataFrame(rows[name], schema)
                df.write.parquet(f"{tmp_root}/{name}.parquet")
        return tmp_root
    return write


@pytest.fixture
def matches(tables):
    """Events of 10 o'clock under ids whose bids differ."""
    ids = ["ok", "ok", "late1", "late2", "late12", "old", "banner", "none", "none", "", "both"]
    events = [at(event_line(n, i), 10) for n, i in enumerate(ids)]
    events += [at("broken", 10), at(event_line(99, "none"), 10, "vcvr_1.lzo.tmp")]
    bids = [bid(1, "ok", 10), bid(2, "ok", 7), bid(3, "ok", 6), bid(4, "late1", 11), bid(5, "late2", 12), bid(6, "late12", 11),
            bid(7, "late12", 12), bid(8, "late12", 11), bid(9, "old", 6), bid(10, "banner", 9, "banner"), bid(11, "", 8),
            bid(12, "both", 6), bid(13, "both", 13), bid(14, "free", 10), bid(15, "none", 10, name="impression_nobid_1.lzo")]
    return tables(event_log=events, impression_log=bids)


def test_unmatched_reasons(spark, matches):
    got = {(r.phour, r.reason): r.events for r in matching.unmatched_reasons(spark, matches).collect()}
    assert got == {("10", "bid_after_event"): 4, ("10", "bid_too_old"): 1, ("10", "not_video"): 1, ("10", "no_bid"): 2}


def test_rematch_unmatched_events(spark, matches):
    got = sorted((r.value.split(C)[0].split(A)[1].split(B)[13], r.value.split("c0")[1].split(A)[-1], r.found_after_hours)
                 for r in matching.rematch_unmatched_events(spark, matches).collect())
    assert got == [("late1", "u4", 1), ("late12", "u6", 1), ("late12", "u8", 1), ("late2", "u5", 2)]


def test_bid_fanout_hotspots(spark, matches):
    got = [tuple(r) for r in matching.bid_fanout_hotspots(spark, matches).orderBy("rank").collect()]
    assert got == [(1, "ok", 4, 2, 2), (2, "", 1, 1, 1)]


def test_orphan_video_bids(spark, matches):
    got = {r.phour: (r.video_bids, r.orphan_bids) for r in matching.orphan_video_bids(spark, matches).collect()}
    assert got == {"06": (3, 3), "07": (1, 0), "08": (1, 0), "10": (2, 1), "11": (3, 3), "12": (2, 2), "13": (1, 1)}


def test_late_event_arrivals(spark, tables):
    ten = 1_772_359_200_000  # 2026-03-01 10:00 UTC
    line = lambda time: f"v{B}vstart{B}{time}{A}x"
    times = [ten, ten + 3_599_999, ten - 1, ten - 7_200_000, ten + 3_600_000, f"{ten - 1}\r", f"{ten - 1}\n", "", "x"]
    rows = [at(line(t), 10) for t in times] + [at("v", 10), at(line(ten), 9), at(line(0), 10, "vcvr_1.lzo.index")]
    got = {r.phour: tuple(r)[2:] for r in logs.late_event_arrivals(spark, tables(event_log=rows)).collect()}
    assert got == {"10": (10, 2, 2), "09": (1, 0, None)}


def test_report_row_validation(spark, tables):
    row = lambda day="20260301", hour="05", cost="1.00", imp=1: report_row(day, hour, "web", cost, imp, None, "a")
    bad = [(row(hour="05\n"), ["bad_phour"]), (row(hour="24"), ["bad_phour"]), (row(hour="5"), ["bad_phour"]),
           (row(day="20260230"), ["bad_pday"]), (row(day="20260301\n"), ["bad_pday"]), (row(cost="-0.01"), ["negative_measure"]),
           (row(day="x", hour="", imp=-1), ["bad_pday", "bad_phour", "negative_measure"])]
    folder = tables(report_base=[r for r, _ in bad] + [bad[1][0], row(), row(imp=None), row(hour="23")])
    got = sorted((tuple(r)[:-1], r.reasons) for r in report.report_row_validation(spark, folder).collect())
    key = lambda x: str(x)
    assert sorted(map(key, ((tuple(g[:1]), g[7], g[8], why) for g, why in got))) == sorted(
        map(key, ((tuple(r[:1]), r[7], r[8], why) for r, why in [*bad, bad[1]])))


def test_rejected_tag_tokens(spark, tables):
    tags = ["a=1,, \t,=v, =v", "a.b=1,c|d,x''y,'.''", "", None, "it's=1,A=b=c", "a.b=1"]
    rows = [report_row("20260301", "05", "web", "1.00", 1, None, t) for t in tags]
    got = {r.reason: r.tokens for r in report.rejected_tag_tokens(spark, tables(report_base=rows)).collect()}
    assert got == {"blank": 3, "empty_name": 2, "forbidden_character": 4, "doubled_quote": 1}


def test_rollup_store_diff(spark, tables):
    rows = [report_row("20260301", h, "web", "1.00", 1, None, "b=1,a=2") for h in ("00", "01", "02", "03")]
    old = rollup.rollup_range_of(spark.createDataFrame(
        [*rows[:2], report_row("20260301", "02", "web", "1.00", 2, None, "a,b"),
         report_row("20260301", "09", "web", "1.00", 1, None, None),
         report_row("20260302", "00", None, "1.00", 1, None, None)], REPORT), "20260301", "20260303").replace("a,b", "b,a", "pytags")
    folder = tables(report_base=rows, rollup_prev=old)
    got = {r.pday: tuple(r)[1:] for r in rollup.rollup_store_diff(spark, folder).collect()}
    assert got == {"20260301": (1, 1, 1, 2), "20260302": (0, 1, 0, 0)}
    assert Decimal("1.00") in {r.total_cost for r in old.collect()}
