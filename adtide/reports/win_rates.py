"""How the chance of winning a video bid rises with its price.

For each exchange the rate is a step function that never falls as the price
rises and fits the outcomes best in the sense of least squares (isotonic
regression).  It is found by pooling neighbouring prices whose rates fall,
until none do.  The order of pooling does not matter, so bids are first summed
up by price, stretches of neighbouring prices are pooled side by side, and
only the steps that remain are pooled for the whole exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions import fields as fl
from adtide.operators.parse import VIDEO
from adtide.plans import tables as tb
from adtide.session import written
from adtide.sources.logs import BID_FILES, take_files


def first_of_step(won: pd.Series, bids: pd.Series) -> np.ndarray:
    """For points in order of price, the place of the first point of each one's step."""
    steps: list[tuple[int, int, int]] = []
    for step in zip(range(len(won)), won.tolist(), bids.tolist()):
        # Fractions are compared as whole numbers, so no rounding decides.
        while steps and steps[-1][1] * step[2] >= step[1] * steps[-1][2]:
            first, w, n = steps.pop()
            step = first, w + step[1], n + step[2]
        steps.append(step)
    firsts = [s[0] for s in steps]
    return np.repeat(firsts, np.diff([*firsts, len(won)]))


def _pool_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for _, points in rows.groupby("exchange", dropna=False, sort=False):
            yield points.assign(step=points["price"].to_numpy()[first_of_step(points["won"], points["bids"])])


def _pool_exchange(steps: pd.DataFrame) -> pd.DataFrame:
    steps = steps.sort_values("step")
    sums = steps.groupby(first_of_step(steps["won"], steps["bids"]))[["won", "bids"]].transform("sum")
    return steps[["exchange", "step"]].assign(win_rate=sums["won"] / sums["bids"])


def win_rates(impression_lines: DataFrame) -> DataFrame:
    """``exchange, price, bids, won, win_rate`` for every price that video bids named."""
    bid = fl.field_at("value", *fl.BID_RECORD)
    price = fl.field_at(bid, *fl.PRICE_IN_BID)
    video = fl.field_at(bid, *fl.SLOT_GROUP_IN_BID, *fl.SLOT_TYPE_IN_SLOT) == VIDEO
    won = F.coalesce(fl.field_at("value", *fl.WIN_FLAG) == "1", F.lit(False))
    points = (impression_lines.where(video & price.rlike(r"\A[0-9]{1,15}\z"))
              .groupBy(fl.field_at(bid, *fl.EXCHANGE_IN_BID).alias("exchange"), price.cast("long").alias("price"))
              .agg(F.count(F.lit(1)).alias("bids"), F.count_if(won).alias("won")))
    # Written, as the bounds of the ranges may differ when they are drawn again.
    pooled = written(points.repartitionByRange("exchange", "price").sortWithinPartitions("exchange", "price")
                     .mapInPandas(_pool_stretches, "exchange string, price long, bids long, won long, step long"), "win_rates")
    steps = pooled.groupBy("exchange", "step").agg(F.sum("bids").alias("bids"), F.sum("won").alias("won"))
    rates = (steps.groupBy("exchange").applyInPandas(_pool_exchange, "exchange string, step long, win_rate double")
             .withColumnsRenamed({"exchange": "_exchange", "step": "_step"}))
    return (pooled.join(rates, F.col("exchange").eqNullSafe(F.col("_exchange")) & (F.col("step") == F.col("_step")))
            .select("exchange", "price", "bids", "won", "win_rate"))


def win_rate_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of winning at each price, per exchange."""
    return win_rates(take_files(tb.impression_log(spark, tables_dir), BID_FILES))


# A DuckDB statement of the same curve: at each price the greatest, over all lower starts,
# of the smallest mean outcome over all stretches from there to this price or beyond.
WIN_RATE_CURVE_SQL = """WITH r AS (
  SELECT string_split(string_split(value, chr(3))[2], chr(1)) AS g, string_split(value, chr(3))[3] AS result
  FROM impression_log WHERE file_name GLOB 'impression_bid*.lzo'),
b AS (
  SELECT string_split(g[1], chr(2))[2] AS exchange, string_split(g[2], chr(2))[2] AS price,
         coalesce(string_split(string_split(result, chr(1))[1], chr(2))[1] = '1', FALSE) AS won
  FROM r WHERE string_split(g[8], chr(2))[2] = 'video'),
p AS (
  SELECT exchange, price::BIGINT AS price, count(*) AS bids, count_if(won) AS won
  FROM b WHERE regexp_full_match(price, '[0-9]{1,15}') GROUP BY ALL),
c AS (
  SELECT *, sum(bids) OVER w AS all_bids, sum(won) OVER w AS all_won
  FROM p WINDOW w AS (PARTITION BY exchange ORDER BY price)),
m AS (
  SELECT t.exchange, t.price, min((t.all_won - f.all_won + f.won) / (t.all_bids - f.all_bids + f.bids))
           OVER (PARTITION BY f.exchange, f.price ORDER BY t.price DESC) AS low
  FROM c f JOIN c t ON f.exchange IS NOT DISTINCT FROM t.exchange AND f.price <= t.price)
SELECT p.exchange, p.price, p.bids, p.won, max(m.low) AS win_rate
FROM p JOIN m ON p.exchange IS NOT DISTINCT FROM m.exchange AND p.price = m.price
GROUP BY p.exchange, p.price, p.bids, p.won"""
