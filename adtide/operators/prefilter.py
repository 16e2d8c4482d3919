"""A Bloom filter over event ids that shrinks the bid side before the join.

An id's hash chooses one 64-bit block and a few bits in it; the filter is the
table of blocks with the bits of all their ids set.  A bid passes when its
block has all of its bits.  Building the filter is one aggregation and
probing it one join on the block number, at every size.

Every bid whose id is in the set passes (no false negatives); of the others
far fewer than one in a hundred do.  They never change the lookback join's
result, they only cost a little extra work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDS_PER_BLOCK = 2
BITS_PER_ID = 4


def _bits(key: str) -> Column:
    """The id's bits within its block."""
    one = [F.expr(f"shiftleft(1L, cast(pmod(xxhash64({seed}, {key}), 64) as int))")
           for seed in range(1, BITS_PER_ID + 1)]
    return reduce(Column.bitwiseOR, one)


def bloom_prefilter(bids: DataFrame, events: DataFrame) -> DataFrame:
    """Bids whose id may be among the events' ids (superset of the exact set)."""
    keys = events.select("bid_uuid").where(F.col("bid_uuid").isNotNull()).distinct()
    blocks = 1 + keys.count() // IDS_PER_BLOCK
    block = F.pmod(F.xxhash64(F.lit(0), "bid_uuid"), F.lit(blocks))
    table = keys.groupBy(block.alias("_block")).agg(F.bit_or(_bits("bid_uuid")).alias("_set"))
    probed = bids.withColumn("_block", block).join(table, "_block")
    mine = _bits("bid_uuid")
    return probed.where(F.col("_set").bitwiseAND(mine) == mine).select(*bids.columns)
