"""What enrichment runs leave on disk: files per hour, and output that a rerun makes stale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.hours import ptime_of
from adtide.plans import tables as tb
from adtide.plans.enrich import LOGS_SQL, enrich_all_hours, read_enriched, rerun_into_store
from adtide.session import new_run_dir

HOUR_OUTPUT = ["pday", "phour", "outcome"]


def output_files(enriched: DataFrame) -> DataFrame:
    """Files, lines and bytes per hour and outcome of lines as read from an enriched store."""
    files = enriched.groupBy(*HOUR_OUTPUT, F.input_file_name().alias("file")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("value") + F.lit(1)).alias("bytes"))
    return files.groupBy(*HOUR_OUTPUT).agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes"),
        F.max("lines").alias("max_file_lines"))


def enrich_output_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich all hours and measure the files written for each."""
    root = new_run_dir(spark, "output_files")
    roots = f"{root}/matched", f"{root}/unmatched"
    enrich_all_hours(spark, tables_dir, *roots)
    return output_files(read_enriched(spark, *roots))


def stale_outputs(stored: DataFrame, now: DataFrame, hours: list[str]) -> DataFrame:
    """Outputs of an earlier run in rerun ``hours`` for which the store holds no lines ``now``."""
    earlier = stored.where(ptime_of("pday", "phour").isin(hours)).groupBy(*HOUR_OUTPUT).agg(
        F.count_distinct("file_name").alias("stale_files"), F.count(F.lit(1)).alias("stale_lines"))
    return earlier.join(now.select(*HOUR_OUTPUT).distinct(), HOUR_OUTPUT, "left_anti")


def enrich_stale_hour_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rerun all event hours into an earlier run's store, and report the old output cleared without a successor."""
    matched, unmatched, hours = rerun_into_store(spark, tables_dir)
    return stale_outputs(tb.table(spark, tables_dir, "enriched_prev"), read_enriched(spark, matched, unmatched), hours)


# DuckDB statements: what a run writes for each hour (but for the number of files), and the stale output.

_OUTPUTS_SQL = LOGS_SQL + """, o AS (
  SELECT pday, phour, CASE WHEN bid IS NULL THEN 'unmatched' ELSE 'matched' END AS outcome,
         strlen(value) + 1 + coalesce(strlen(bid) + 1, 0) AS bytes FROM j)
"""

OUTPUT_SIZES_SQL = _OUTPUTS_SQL + """SELECT pday, phour, outcome, count(*) AS lines, sum(bytes) AS bytes
FROM o GROUP BY pday, phour, outcome"""

STALE_HOUR_OUTPUTS_SQL = _OUTPUTS_SQL + """SELECT pday, phour, outcome, count(DISTINCT file_name) AS stale_files, count(*) AS stale_lines
FROM enriched_prev WHERE (pday, phour) IN (SELECT (pday, phour) FROM ev)
  AND (pday, phour, outcome) NOT IN (SELECT (pday, phour, outcome) FROM o)
GROUP BY pday, phour, outcome"""
