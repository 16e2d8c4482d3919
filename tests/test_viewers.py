"""Viewing sessions and reach against plain loops.  The events are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from adtide.reports import viewers
from tests.conftest import data_dir, duck_rows
from tests.test_enrich import LOG

A, B = "\x01", "\x02"
HOUR = 3_600_000
START = 1_772_000_000_000


def event(n, kind, ms, bid="b", partner="p", user="u"):
    return f"e{n}{B}{kind}{B}{ms}{A}{partner}{B * 13}{bid}{A}{user}", "20260301", "00", "vcvr_1.lzo"


def when(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def test_sessions_end_after_a_gap_of_three_hours(spark):
    times = [0, 3 * HOUR - 1, 6 * HOUR - 2, 9 * HOUR - 2, 9 * HOUR]
    rows = [event(i, k, START + t) for i, (t, k) in enumerate(zip(times, ["vq1", "vstart", "vclick", "x", "vmid"]))]
    rows += [rows[0], event(9, "vstart", "12"), event(10, "vfull", START, bid="")]
    got = {(r.bid_id, r.started_at): tuple(r)[2:] for r in viewers.sessions(spark.createDataFrame(rows, LOG)).collect()}
    assert got == {("b", when(START)): (when(START + times[2]), 3, "vq1", True),
                   ("b", when(START + times[3])): (when(START + times[4]), 2, "vmid", False),
                   ("", when(START)): (when(START), 1, None, False)}


def test_sessions_of_a_shared_id_equal_a_loop(spark):
    rng = random.Random(3)
    times = sorted(START + rng.randrange(900 * HOUR) for _ in range(400))
    rows = [event(i, "vstart", t) for i, t in enumerate(times)]
    rng.shuffle(rows)
    want, last = [], None
    for t in times:
        if last is None or t - last >= 3 * HOUR:
            want.append([t, t, 0])
        want[-1][1:] = [t, want[-1][2] + 1]
        last = t
    got = viewers.sessions(spark.createDataFrame(rows, LOG)).orderBy("started_at").collect()
    assert [(r.started_at, r.ended_at, r.events) for r in got] == [(when(a), when(b), n) for a, b, n in want]


def test_reach_is_within_its_error_for_every_period(spark):
    rows = []
    for day in range(1, 10):
        for u in range(3000):
            line = event(f"{day}-{u}", "vstart", START, user=f"u{u + day * 1000}")[0]
            rows += [(line, f"202603{day:02d}", f"{u % 24:02d}", "vcvr_1.lzo")] * (1 + u % 2)
    rows += [(event("x", "vstart", START, user="")[0], "20260320", "00", "vcvr_1.lzo")]
    got = viewers.reach_over_periods(viewers.hourly_viewers(spark.createDataFrame(rows, LOG))).collect()
    assert len(got) == 9
    for r in got:
        day = int(r.pday[6:])
        for found, days in ((r.reach_day, 1), (r.reach_7d, min(day, 7)), (r.reach_to_date, day)):
            assert abs(found - (2000 + 1000 * days)) <= 0.05 * (2000 + 1000 * days)


def test_reach_of_the_log_is_within_its_error(spark):
    d = data_dir("sf0.01")
    _, want = duck_rows(d, viewers.EXACT_REACH_SQL)
    got = {(r.pday, r.partner): tuple(r)[2:] for r in viewers.partner_reach(spark, d).collect()}
    assert set(got) == {(w[0], w[1]) for w in want}
    assert all(abs(g - w) <= max(2, 0.05 * w) for day, partner, *row in want for g, w in zip(got[day, partner], row))
