"""Helpers that the training-data operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return: what bytes.split() yields.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def row_key(docs: DataFrame) -> F.Column:
    """Hash of a whole row, by which verdicts on rows are applied: ids may be null or repeated."""
    # Hashes pass over nulls, so these are marked.
    return F.xxhash64(*[c for name in docs.columns for c in (F.col(name).isNull(), F.col(name))])


def word_count(text) -> F.Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
