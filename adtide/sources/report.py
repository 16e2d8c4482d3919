"""The hourly report table that the daily rollup reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.hours import day_range, parse_pday

REPORT_COLUMNS = (
    "partner_id", "total_cost", "unbid", "bid", "imp", "click", "reach",
    "pday", "phour", "pyid", "pytags", "client_id", "campaign_division_id",
    "sub_campaign_division_id", "exe_campaign_division_id", "sub_platform",
)


def report_source(spark: SparkSession, table_or_path: str) -> DataFrame:
    """A catalog table by name, or a Parquet folder by path."""
    if "/" in table_or_path:
        return spark.read.parquet(table_or_path)
    return spark.table(table_or_path)


def scan_report_day(report: DataFrame, pday: str) -> DataFrame:
    """Rows of one day; the day is validated before anything is read."""
    parse_pday(pday)
    return report.where(F.col("pday") == F.lit(pday)).select(*REPORT_COLUMNS)


def scan_report_days(report: DataFrame, start: str, end: str) -> DataFrame:
    """Rows of days ``start <= pday < end`` (validated; reversed is an error)."""
    day_range(start, end)
    return (report.where((F.col("pday") >= start) & (F.col("pday") < end))
            .select(*REPORT_COLUMNS))
