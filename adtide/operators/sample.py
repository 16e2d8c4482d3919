"""A random sample of the pairs of events and bids, drawn before any pair is built.

The pairs of a bid id and event hour are numbered.  Each pair number is hit
by a Poisson number of draws with mean ``-ln(1 - fraction)`` and is in the
sample if it is hit at all: that is a probability of ``fraction``, independent
of all other pairs.  The draws of a block of numbers are a Poisson number of
random positions, so their cost follows the sample, not the pairs.  They come
from hashes of the seed, id, hour and block: the same seed gives the same
sample, however rows are spread over tasks.

Lines are numbered in buckets of about ``BUCKET`` lines, so an id that a third
of all lines carry keeps many tasks busy.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.functions.hours import hour_number
from adtide.operators import lookback as lb
from adtide.operators.copies import numbered_copies

BUCKET = 10_000
KEY = ["bid_uuid", "_hour"]
# Draws expected in a block of pairs, and the most that it can have (more have a chance below 1e-25).
MEAN_DRAWS = 8
MOST_DRAWS = 64


def _uniform(*parts) -> Column:
    """A number in [0, 1) from a hash."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _numbered(lines: DataFrame, text: str, bucket: int) -> DataFrame:
    """``lines`` with ``_bucket`` and ``_no``, their number (from 0) among the lines of key and bucket."""
    buckets = lines.groupBy(*KEY).agg(F.ceil(F.count(F.lit(1)) / bucket).alias("_buckets"))
    mine = F.pmod(F.xxhash64(text, "pday", "phour"), F.col("_buckets"))
    order = Window.partitionBy(*KEY, "_bucket").orderBy(text, "pday", "phour")
    return (lines.join(buckets, KEY).withColumn("_bucket", mine).drop("_buckets")
            .withColumn("_no", (F.row_number().over(order) - 1).cast("long")))


def _draws(mean: Column, chance: Column) -> Column:
    """The Poisson number with this mean whose cumulated probability first exceeds ``chance``."""
    none = F.exp(-mean)
    start = F.struct(none.alias("p"), none.alias("below"), F.lit(0).alias("n"))

    def step(s: Column, k: Column) -> Column:
        p = s["p"] * mean / k
        return F.struct(p.alias("p"), (s["below"] + p).alias("below"), (s["n"] + (chance >= s["below"]).cast("int")).alias("n"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_DRAWS)), start, step)["n"]


def sampled_matches(events: DataFrame, bids: DataFrame, fraction: float, seed: int, min_lag: int = lb.MIN_LAG,
                    max_lag: int = lb.MAX_LAG, bucket: int = BUCKET) -> DataFrame:
    """``value, bid, pday, phour`` of matching pairs, each kept with probability ``fraction`` (below 1)."""
    if not 0 < fraction < 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    rate = -math.log1p(-fraction)
    block = max(1, int(MEAN_DRAWS / rate))
    left = _numbered(events.select("bid_uuid", "value", "pday", "phour", hour_number("pday", "phour").alias("_hour")),
                     "value", bucket)
    right = _numbered(lb.bids_by_event_hour(bids, events, min_lag, max_lag)
                      .withColumnsRenamed({"bid_pday": "pday", "bid_phour": "phour"}), "bid", bucket)
    size = lambda side, name: side.groupBy(*KEY, F.col("_bucket").alias("_" + name)).agg(F.count(F.lit(1)).alias(name))
    groups = size(left, "events").join(size(right, "bids"), KEY)
    pairs = F.col("events") * F.col("bids")
    blocks = numbered_copies(groups, F.ceil(pairs / block), "_block")
    wide = F.least(F.lit(block), pairs - F.col("_block") * block)
    place = [F.lit(seed), *KEY, "_events", "_bids", "_block"]
    chance, mean = _uniform(*place), wide * rate
    hit = blocks.withColumn("_chance", chance).where(F.col("_chance") >= F.exp(-mean)).withColumn(
        "_draws", _draws(mean, F.col("_chance")))
    spot = lambda k: F.col("_block") * block + F.floor(_uniform(*place, k) * wide).cast("long")
    drawn = hit.select(*KEY, "_events", "_bids", "events", F.explode(F.array_distinct(
        F.transform(F.sequence(F.lit(1), "_draws"), spot))).alias("_pair"))
    drawn = drawn.select(*KEY, "_events", "_bids", F.pmod("_pair", "events").alias("_event"),
                         F.floor(F.col("_pair") / F.col("events")).cast("long").alias("_bid"))
    left = left.withColumnsRenamed({"_bucket": "_events", "_no": "_event"})
    right = right.select(*KEY, "bid", F.col("_bucket").alias("_bids"), F.col("_no").alias("_bid"))
    return (drawn.join(left, [*KEY, "_events", "_event"]).join(right, [*KEY, "_bids", "_bid"])
            .select("value", "bid", "pday", "phour"))
