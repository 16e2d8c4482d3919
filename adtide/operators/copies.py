"""Repeated rows kept as a row and its number of copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 10_000


def numbered_copies(df: DataFrame, times: Column, name: str, chunk: int = CHUNK) -> DataFrame:
    """Each row ``times`` times, numbered from 0 in column ``name``; none where ``times`` is 0 or less.

    Numbers are made in chunks, so that no row ever holds all of them at once.
    """
    last = F.floor((times - 1) / chunk).cast("long")
    chunks = df.withColumn("_times", times).where("_times > 0").withColumn("_chunk", F.explode(F.sequence(F.lit(0), last)))
    first = F.col("_chunk") * chunk
    numbers = F.sequence(first, F.least(first + chunk, F.col("_times")) - 1)
    return chunks.withColumn(name, F.explode(numbers)).drop("_times", "_chunk")
