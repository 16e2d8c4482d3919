"""Named queries that read and parse the logs and the report's tag lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions import fields as fl
from adtide.functions.hours import hour_number, pday_of, phour_of, ptime_of, shift_ptime
from adtide.functions.tags import row_tag_names, tag_names as tag_names_of
from adtide.operators.lookback import MAX_LAG, MIN_LAG
from adtide.plans import tables as tb
from adtide.sources import logs

DEFAULT_HOUR = "2026030101"


def delimited_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named positions of every event line (NULL when absent, '' when empty)."""
    v = "value"
    return tb.event_log(spark, tables_dir).select(
        fl.field_at(v, *fl.EVENT_ID).alias("event_id"),
        fl.field_at(v, *fl.EVENT_TYPE).alias("event_type"),
        fl.field_at(v, *fl.EVENT_BID_ID).alias("bid_uuid"),
        fl.field_at(v, *fl.EVENT_USER).alias("user_id"),
        "pday", "phour")


def lookback_hours(hours: DataFrame, min_lag: int = MIN_LAG, max_lag: int = MAX_LAG) -> DataFrame:
    """For each ``(pday, phour)`` the partition hours of its lookback window."""
    h = hour_number("pday", "phour")
    x = hours.select(ptime_of("pday", "phour").alias("ptime"), h.alias("_h"),
                     F.explode(F.sequence(F.lit(min_lag), F.lit(max_lag))).alias("lag"))
    bid_hour = F.col("_h") - F.col("lag")
    return x.select("ptime", F.col("lag").cast("int").alias("lag"),
                    pday_of(bid_hour).alias("bid_pday"), phour_of(bid_hour).alias("bid_phour"))


def hour_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    hours = tb.event_log(spark, tables_dir).select("pday", "phour").distinct()
    return lookback_hours(hours)


def scan_hour_log(spark: SparkSession, tables_dir: str, hour: str = DEFAULT_HOUR,
                  pattern: str = logs.EVENT_FILES) -> DataFrame:
    return logs.scan_hour_log(tb.event_log(spark, tables_dir), hour, pattern)


def scan_lookback_log(spark: SparkSession, tables_dir: str, hour: str = DEFAULT_HOUR,
                      hours_back: int = MAX_LAG, pattern: str = logs.BID_FILES) -> DataFrame:
    lines = tb.impression_log(spark, tables_dir)
    return (logs.scan_hours(lines, shift_ptime(hour, -hours_back), hour, pattern)
            .select("value", "pday", "phour"))


def scan_text_partition(spark: SparkSession, tables_dir: str,
                        hour: str = DEFAULT_HOUR) -> DataFrame:
    return logs.scan_text_partition(tb.event_log(spark, tables_dir), hour)


def tag_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.report_base(spark, tables_dir).select("pytags", tag_names_of("pytags").alias("names"))


def clean_tag_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = tb.report_base(spark, tables_dir)
    return rows.select("pytags", row_tag_names("pytags").alias("names"))


# ---------------------------------------------------------------------------
# DuckDB statements stating what the queries above return.

DELIMITED_FIELD_SQL = """SELECT
  string_split(string_split(value, chr(1))[1], chr(2))[1] AS event_id,
  string_split(string_split(value, chr(1))[1], chr(2))[2] AS event_type,
  string_split(string_split(value, chr(1))[2], chr(2))[14] AS bid_uuid,
  string_split(string_split(value, chr(1))[3], chr(2))[1] AS user_id,
  pday, phour
FROM event_log"""

HOUR_BUCKETS_SQL = """WITH h AS (
  SELECT DISTINCT pday, phour, strptime(pday || phour, '%Y%m%d%H') AS t FROM event_log)
SELECT pday || phour AS ptime, k::INTEGER AS lag,
       strftime(t - k * INTERVAL 1 HOUR, '%Y%m%d') AS bid_pday,
       strftime(t - k * INTERVAL 1 HOUR, '%H') AS bid_phour
FROM h, range(0, 4) r(k)"""

SCAN_HOUR_LOG_SQL = """SELECT value, pday, phour FROM event_log
WHERE pday = '20260301' AND phour = '01' AND file_name GLOB 'vcvr*.lzo'"""

SCAN_LOOKBACK_LOG_SQL = """SELECT value, pday, phour FROM impression_log
WHERE pday || phour IN ('2026022822', '2026022823', '2026030100', '2026030101')
  AND file_name GLOB 'impression_bid*.lzo'"""

SCAN_TEXT_PARTITION_SQL = """SELECT value, pday, phour FROM event_log
WHERE pday = '20260301' AND phour = '01'"""

_TOKENS = r"""list_filter(coalesce(string_split(pytags, ','), []::VARCHAR[]),
                  lambda t: regexp_matches(t, '[^\x00-\x20]'))"""

TAG_NAMES_SQL = f"""SELECT pytags,
  list_transform({_TOKENS}, lambda t: split_part(t, '=', 1)) AS names
FROM report_base"""

CLEAN_TAG_NAMES_SQL = f"""WITH v AS (
  SELECT pytags, list_filter(list_transform({_TOKENS}, lambda t: split_part(t, '=', 1)),
         lambda n: regexp_matches(n, '[^\\x00-\\x20]') AND NOT regexp_matches(n, '[.$#|:]|''''')) AS ns
  FROM report_base)
SELECT pytags, list_filter(ns, lambda n, i: list_position(ns, n) = i) AS names FROM v"""
