"""Attach to each event the video bids logged in its lookback window.

The window condition ``event_hour - max_lag <= bid_hour <= event_hour -
min_lag`` is turned into plain key equality: each bid is repeated once per
allowed lag with the event hour it can serve, and the join key becomes
``(bid_uuid, event hour)``.  No pair outside the window is ever compared.

Matched rows come from an inner join and unmatched events from an anti join,
so adaptive execution can split a hot id (the all-zero default id, the empty
id) on whichever side it stands, and finding the unmatched builds no pairs.

Neither side is deduplicated: ``m`` events and ``n`` bids of one id in one
window give ``m * n`` rows.  Ids compare as raw strings; ``''`` is an id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.functions.fields import RECORD_SEP
from adtide.functions.hours import hour_number

MIN_LAG = 0
MAX_LAG = 3
JOINED = ["bid_uuid", "value", "pday", "phour", "bid", "bid_pday", "bid_phour"]


def distinct_event_keys(events: DataFrame) -> DataFrame:
    """The set of bid ids the (well-formed) events refer to."""
    return events.select("bid_uuid").where(F.col("bid_uuid").isNotNull()).distinct()


def semi_join_bids(bids: DataFrame, events: DataFrame) -> DataFrame:
    """Bids whose id some event refers to, each bid row once.

    Shrinks the bid side before the window join.  Most bids are never
    referenced, so the exploded bid side becomes a fraction of its size.
    The key side is distinct ids; adaptive execution broadcasts it only
    when its measured size is under the broadcast threshold and otherwise
    keeps a shuffled semi-join.
    """
    return bids.join(distinct_event_keys(events), "bid_uuid", "left_semi")


def _with_hour(events: DataFrame) -> DataFrame:
    return events.withColumn("_hour", hour_number("pday", "phour"))


def _lags(min_lag: int, max_lag: int):
    if min_lag > max_lag:
        raise ValueError(f"min_lag {min_lag} > max_lag {max_lag}")
    return F.explode(F.sequence(F.lit(min_lag), F.lit(max_lag)))


def bids_by_event_hour(bids: DataFrame, events: DataFrame, min_lag: int = MIN_LAG,
                       max_lag: int = MAX_LAG) -> DataFrame:
    """Each bid once per hour with an event that refers to it and looks back to it.

    Ids are compared together with the hour, so bids under a default id pass
    only for the few hours in which an event carries that id.
    """
    wanted = (_with_hour(events).select("bid_uuid", "_hour").distinct()
              .select("bid_uuid", "_hour", _lags(min_lag, max_lag).alias("lag"))
              .withColumn("_bid_hour", F.col("_hour") - F.col("lag")))
    timed = bids.select("bid_uuid", "bid", F.col("pday").alias("bid_pday"), F.col("phour").alias("bid_phour"),
                        hour_number("pday", "phour").alias("_bid_hour"))
    return timed.join(wanted, ["bid_uuid", "_bid_hour"]).drop("_bid_hour")


def window_bids(bids: DataFrame, min_lag: int = MIN_LAG, max_lag: int = MAX_LAG) -> DataFrame:
    """Each bid once per event hour it may serve (``_hour``: its own hour plus the lag)."""
    return (bids.select("bid_uuid", "bid", F.col("pday").alias("bid_pday"), F.col("phour").alias("bid_phour"),
                        hour_number("pday", "phour").alias("_bid_hour"), _lags(min_lag, max_lag).alias("_lag"))
            .withColumn("_hour", F.col("_bid_hour") + F.col("_lag")).drop("_bid_hour"))


def matched_events(events: DataFrame, bids: DataFrame, min_lag: int = MIN_LAG,
                   max_lag: int = MAX_LAG) -> DataFrame:
    """One row per event and bid of its window.

    ``events``: ``bid_uuid, value, pday, phour`` (well-formed events).
    ``bids``: ``bid_uuid, bid, pday, phour`` (video bids).
    Result: ``bid_uuid, value, pday, phour, bid, bid_pday, bid_phour, lag``.
    """
    side = bids_by_event_hour(bids, events, min_lag, max_lag)
    return _with_hour(events).join(side, ["bid_uuid", "_hour"]).select(*JOINED, "lag")


def unmatched_events(events: DataFrame, bids: DataFrame, min_lag: int = MIN_LAG,
                     max_lag: int = MAX_LAG) -> DataFrame:
    """Events with no bid in their window, as they are."""
    served = (bids.select("bid_uuid", hour_number("pday", "phour").alias("_bid_hour")).distinct()
              .select("bid_uuid", "_bid_hour", _lags(min_lag, max_lag).alias("_lag"))
              .select("bid_uuid", (F.col("_bid_hour") + F.col("_lag")).alias("_hour")).distinct())
    return _with_hour(events).join(served, ["bid_uuid", "_hour"], "left_anti").select(*events.columns)


def lookback_join(events: DataFrame, bids: DataFrame, min_lag: int = MIN_LAG,
                  max_lag: int = MAX_LAG) -> DataFrame:
    """Left-join events to the bids of their window, keeping every event.

    The columns of :func:`matched_events` without ``lag``; the bid columns are
    NULL for an event with no bid in its window.
    """
    matched = matched_events(events, bids, min_lag, max_lag).select(*JOINED)
    alone = unmatched_events(events, bids, min_lag, max_lag)
    none = [F.lit(None).cast("string").alias(c) for c in JOINED[4:]]
    return matched.unionByName(alone.select(*JOINED[:4], *none))


def append_bid(matched: DataFrame) -> DataFrame:
    """Render event and bid as one line: event, ``\\x03``, bid record."""
    return matched.select(F.concat("value", F.lit(RECORD_SEP), "bid").alias("value"),
                          "pday", "phour")


@dataclass
class Enriched:
    """The three outputs of an enrichment run."""
    matched: DataFrame      # value = event + \x03 + bid, event's pday/phour
    unmatched: DataFrame    # well-formed events with no bid, verbatim
    rejected: DataFrame     # outcome, value, pday, phour of malformed lines

    def combined(self) -> DataFrame:
        """All outputs as ``outcome, value, pday, phour``."""
        m = self.matched.select(F.lit("matched").alias("outcome"), "value", "pday", "phour")
        u = self.unmatched.select(F.lit("unmatched").alias("outcome"), "value", "pday", "phour")
        r = self.rejected.select("outcome", "value", "pday", "phour")
        return m.unionByName(u).unionByName(r)


def latest_bid(events: DataFrame, bids: DataFrame, min_lag: int = MIN_LAG, max_lag: int = MAX_LAG) -> DataFrame:
    """Each distinct event line once, with the latest bid of its window (``value, pday, phour, bid``).

    Equal lines are one event of the earliest hour they landed in.  Among bids
    of one hour the greatest record counts; ``bid`` is null without a match.
    Bids are reduced to one per id and hour before events meet them, so ids
    that many lines share build no pairs.
    """
    first = F.min(F.struct("pday", "phour")).alias("first")
    lines = events.groupBy("bid_uuid", "value").agg(first).select("bid_uuid", "value", "first.pday", "first.phour")
    latest = (bids_by_event_hour(bids, events, min_lag, max_lag).groupBy("bid_uuid", "_hour")
              .agg(F.max(F.struct("bid_pday", "bid_phour", "bid"))["bid"].alias("bid")))
    return _with_hour(lines).join(latest, ["bid_uuid", "_hour"], "left").select("value", "pday", "phour", "bid")
