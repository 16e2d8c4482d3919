"""User ids joined to viewers.  All lines are made up for the test."""

from __future__ import annotations

import random

import pytest

from adtide.functions.fields import SHARED_BID_IDS
from adtide.reports import identities
from tests.test_enrich import LOG

A, B, C = "\x01", "\x02", "\x03"


def event(bid, user, hour):
    return f"e{A}p{B * 13}{bid}{A}{user}", "20260301", f"{hour:02d}", "vcvr_1.lzo"


def bid(bid_id, user, hour):
    return f"x{C}b{B}adx{A}{bid_id}{A * 6}s{B}video{A}{user}", "20260301", f"{hour:02d}", "impression_bid_1.lzo"


def viewers(spark, events, bids):
    links = identities.user_links(spark.createDataFrame(events, LOG), spark.createDataFrame(bids, LOG))
    return {r.user_id: (r.viewer_id, r.viewer_ids) for r in identities.viewers_of(links).collect()}


def test_ids_are_linked_through_others(spark):
    events = [event("b1", "u5", 10), event("b2", "u9", 10), event("b3", "same", 10), event("b4", "late", 10), event("b5", "", 10)]
    bids = [bid("b1", "u7", 10), bid("b2", "u7", 7), bid("b3", "same", 9), bid("b4", "early", 6), bid("b5", "unnamed", 10)]
    assert viewers(spark, events, bids) == {"u5": ("u5", 3), "u7": ("u5", 3), "u9": ("u5", 3), "same": ("same", 1)}


@pytest.mark.parametrize("shared", SHARED_BID_IDS)
def test_shared_bid_ids_link_nobody(spark, shared):
    assert viewers(spark, [event(shared, "u1", 10)], [bid(shared, "u2", 10)]) == {}


def test_viewers_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    some = lambda make, kind: [make(f"b{rng.randrange(60)}", f"{kind}{rng.randrange(80)}", rng.randrange(24)) for _ in range(150)]
    events, bids = some(event, "e"), some(bid, "i")
    viewer: dict[str, set[str]] = {}
    for line, _, hour, _ in events:
        for other, _, earlier, _ in bids:
            if line.split(A)[1].split(B)[13] == other.split(A)[1] and 0 <= int(hour) - int(earlier) <= 3:
                pair = line.split(A)[2], other.split(A)[8]
                joined = viewer.get(pair[0], {pair[0]}) | viewer.get(pair[1], {pair[1]})
                viewer.update(dict.fromkeys(joined, joined))
    assert max(map(len, viewer.values())) > 2
    assert viewers(spark, events, bids) == {u: (min(v), len(v)) for u, v in viewer.items()}
