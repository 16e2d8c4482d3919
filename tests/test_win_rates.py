"""Win rates by price.  All bids are made up for the test."""

from __future__ import annotations

import random

import pytest

from adtide.reports import win_rates
from tests.test_enrich import LOG

A, B, C = "\x01", "\x02", "\x03"


def bid(exchange, price, won, slot="video"):
    first = "b" if exchange is None else f"b{B}{exchange}"
    return f"x{C}{first}{A}id{B}{price}{A * 6}s{B}{slot}{C}{int(won)}", "20260301", "10", "impression_bid_1.lzo"


def curve(spark, bids):
    rows = win_rates.win_rates(spark.createDataFrame(bids, LOG)).collect()
    return {(r.exchange, r.price): (r.bids, r.won, pytest.approx(r.win_rate)) for r in rows}


def test_falling_rates_are_pooled(spark):
    bids = [bid("a", 1, False), bid("a", 2, True), bid("a", 3, False), bid("a", 3, False), bid("a", 10, True),
            bid(None, 7, True), bid(None, "07", False), bid("a", "1.5", True), bid("a", "", True), bid("a", "5\n", True),
            bid("a", "1" * 16, True), bid("a", 4, True, "banner")]
    assert curve(spark, bids) == {("a", 1): (1, 0, 0), ("a", 2): (1, 1, 1 / 3), ("a", 3): (2, 0, 1 / 3), ("a", 10): (1, 1, 1),
                                  (None, 7): (2, 1, 0.5)}


def test_no_bids(spark):
    assert curve(spark, [bid("a", "x", True)]) == {}


def test_pooling_in_stretches_equals_pooling_at_once(spark):
    rng = random.Random(2)
    points = [(e, p, rng.random() < p / 400) for e in ("a", None) for p in range(300) for _ in range(rng.randrange(1, 4))]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        got = curve(spark, [bid(*p) for p in points])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for exchange in ("a", None):
        steps = [[p, p, 0, 0] for p in range(300)]
        for e, p, won in points:
            if e == exchange:
                steps[p][2] += won
                steps[p][3] += 1
        k = 0
        while k + 1 < len(steps):
            (low, _, w, n), (_, high, v, m) = steps[k:k + 2]
            if w * m > v * n:
                steps[k:k + 2] = [[low, high, w + v, n + m]]
                k = max(k - 1, 0)
            else:
                k += 1
        assert all(w / n == got[exchange, p][2] for low, high, w, n in steps for p in range(low, high + 1))
