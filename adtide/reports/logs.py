"""Health of the raw logs: completeness, files, repeats, lateness, volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions import fields as fl
from adtide.functions.globs import glob_match
from adtide.functions.hours import hour_number, hour_of_epoch_ms, pday_of, phour_of
from adtide.operators.parse import well_formed_events
from adtide.plans import tables as tb
from adtide.sources.logs import BID_FILES, EVENT_FILES, take_files

# Relative standard deviation asked of the distinct-count sketches: the
# allowed error is 5%, five times this.
SKETCH_RSD = 0.01


def slot_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids per impression hour and raw ad-slot type (NULL for a one-field slot)."""
    lines = take_files(tb.impression_log(spark, tables_dir), BID_FILES)
    bid = fl.field_at("value", *fl.BID_RECORD)
    slot = fl.field_at(bid, *fl.SLOT_GROUP_IN_BID)
    return (lines.where(slot.isNotNull())
            .groupBy("pday", "phour", fl.field_at(slot, *fl.SLOT_TYPE_IN_SLOT).alias("slot_type"))
            .agg(F.count(F.lit(1)).alias("bids")))


def hour_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour between the first and last taken line, with line counts."""
    ev = take_files(tb.event_log(spark, tables_dir), EVENT_FILES).select(
        hour_number("pday", "phour").alias("_h"), F.lit(1).alias("_e"), F.lit(0).alias("_i"))
    im = take_files(tb.impression_log(spark, tables_dir), BID_FILES).select(
        hour_number("pday", "phour").alias("_h"), F.lit(0).alias("_e"), F.lit(1).alias("_i"))
    counts = ev.unionByName(im).groupBy("_h").agg(
        F.sum("_e").cast("long").alias("event_lines"),
        F.sum("_i").cast("long").alias("impression_lines"))
    # The span is one row per hour between the extremes: small by nature.
    span = counts.agg(F.min("_h").alias("lo"), F.max("_h").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("_h"))
    return (span.join(counts, "_h", "left")
            .select(pday_of("_h").alias("pday"), phour_of("_h").alias("phour"),
                    F.coalesce("event_lines", F.lit(0)).alias("event_lines"),
                    F.coalesce("impression_lines", F.lit(0)).alias("impression_lines")))


def log_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, bytes and whether the job takes it, per log file and hour."""
    def inventory(lines: DataFrame, log: str, pattern: str) -> DataFrame:
        return (lines.groupBy("pday", "phour", "file_name")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.sum(F.octet_length("value")).cast("long").alias("bytes"))
                .select(F.lit(log).alias("log"), "pday", "phour", "file_name", "lines", "bytes",
                        glob_match("file_name", pattern).alias("taken")))
    return inventory(tb.event_log(spark, tables_dir), "event", EVENT_FILES).unionByName(
        inventory(tb.impression_log(spark, tables_dir), "impression", BID_FILES))


def duplicate_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event lines delivered more than once in the same hour."""
    lines = take_files(tb.event_log(spark, tables_dir), EVENT_FILES)
    return (lines.groupBy("pday", "phour", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("file_name").alias("files"))
            .where(F.col("copies") > 1))


def late_event_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition hour: lines, lines landing after their event's hour, max delay."""
    lines = take_files(tb.event_log(spark, tables_dir), EVENT_FILES)
    ms = fl.field_at("value", *fl.EVENT_TIME_MS)
    event_hour = F.when(ms.rlike(r"\A[0-9]+\z"), hour_of_epoch_ms(ms.try_cast("long")))
    delay = hour_number("pday", "phour") - event_hour
    late = delay >= 1
    return lines.groupBy("pday", "phour").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, F.lit(1))).alias("late_lines"),
        F.max(F.when(late, delay)).alias("max_delay_hours"))


def event_volume_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed events and distinct bid ids per hour and event type."""
    ev = well_formed_events(take_files(tb.event_log(spark, tables_dir), EVENT_FILES))
    return (ev.groupBy("pday", "phour", fl.field_at("value", *fl.EVENT_TYPE).alias("event_type"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("bid_uuid").alias("distinct_bid_ids")))


def user_event_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users produced exactly n well-formed events on a day."""
    ev = well_formed_events(take_files(tb.event_log(spark, tables_dir), EVENT_FILES))
    per_user = (ev.select("pday", fl.field_at("value", *fl.EVENT_USER).alias("user"))
                .where(F.col("user").isNotNull())
                .groupBy("pday", "user").agg(F.count(F.lit(1)).alias("events")))
    return per_user.groupBy("pday", "events").agg(F.count(F.lit(1)).alias("users"))


def approx_distinct_bid_ids_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct bid ids per impression hour (HyperLogLog++)."""
    lines = take_files(tb.impression_log(spark, tables_dir), BID_FILES)
    bid = fl.field_at("value", *fl.BID_RECORD)
    ids = lines.where(bid.isNotNull()).select(
        "pday", "phour", fl.field_at(bid, *fl.BID_ID_IN_BID).alias("bid_uuid"))
    return ids.groupBy("pday", "phour").agg(
        F.approx_count_distinct("bid_uuid", SKETCH_RSD)
        .alias("approx_bid_ids"))


def approx_distinct_users_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users among well-formed events per event hour."""
    ev = well_formed_events(take_files(tb.event_log(spark, tables_dir), EVENT_FILES))
    users = ev.select("pday", "phour", fl.field_at("value", *fl.EVENT_USER).alias("user"))
    return users.groupBy("pday", "phour").agg(
        F.approx_count_distinct("user", SKETCH_RSD).alias("approx_users"))


# ---------------------------------------------------------------------------
# DuckDB statements stating what the queries above return.

SLOT_TYPE_MIX_SQL = """WITH b AS (
  SELECT pday, phour, string_split(string_split(value, chr(3))[2], chr(1))[8] AS slot
  FROM impression_log WHERE file_name GLOB 'impression_bid*.lzo')
SELECT pday, phour, string_split(slot, chr(2))[2] AS slot_type, count(*) AS bids
FROM b WHERE slot IS NOT NULL GROUP BY ALL"""

HOUR_COMPLETENESS_SQL = """WITH c AS (
  SELECT strptime(pday || phour, '%Y%m%d%H') AS t,
         count(*) FILTER (WHERE log = 'e') AS event_lines,
         count(*) FILTER (WHERE log = 'i') AS impression_lines
  FROM (SELECT pday, phour, 'e' AS log FROM event_log WHERE file_name GLOB 'vcvr*.lzo'
        UNION ALL
        SELECT pday, phour, 'i' FROM impression_log WHERE file_name GLOB 'impression_bid*.lzo')
  GROUP BY 1),
s AS (SELECT unnest(generate_series(min(t), max(t), INTERVAL 1 HOUR)) AS t FROM c)
SELECT strftime(s.t, '%Y%m%d') AS pday, strftime(s.t, '%H') AS phour,
       coalesce(c.event_lines, 0) AS event_lines, coalesce(c.impression_lines, 0) AS impression_lines
FROM s LEFT JOIN c ON s.t = c.t"""

LOG_FILE_INVENTORY_SQL = """SELECT 'event' AS log, pday, phour, file_name, count(*) AS lines,
       sum(octet_length(encode(value)))::BIGINT AS bytes, file_name GLOB 'vcvr*.lzo' AS taken
FROM event_log GROUP BY ALL
UNION ALL
SELECT 'impression', pday, phour, file_name, count(*), sum(octet_length(encode(value)))::BIGINT,
       file_name GLOB 'impression_bid*.lzo'
FROM impression_log GROUP BY ALL"""

DUPLICATE_EVENT_LINES_SQL = """SELECT pday, phour, value, count(*) AS copies,
       count(DISTINCT file_name) AS files
FROM event_log WHERE file_name GLOB 'vcvr*.lzo' GROUP BY ALL HAVING count(*) > 1"""

LATE_EVENT_ARRIVALS_SQL = """WITH l AS (
  SELECT pday, phour, string_split(string_split(value, chr(1))[1], chr(2))[3] AS ms
  FROM event_log WHERE file_name GLOB 'vcvr*.lzo'),
d AS (
  SELECT pday, phour,
    CASE WHEN regexp_full_match(ms, '[0-9]+') THEN
      date_diff('hour', TIMESTAMP '1970-01-01', strptime(pday || phour, '%Y%m%d%H'))
      - floor(TRY_CAST(ms AS HUGEINT) / 3600000) END AS delay
  FROM l)
SELECT pday, phour, count(*) AS lines, count(*) FILTER (WHERE delay >= 1) AS late_lines,
       (max(delay) FILTER (WHERE delay >= 1))::BIGINT AS max_delay_hours
FROM d GROUP BY ALL"""

EVENT_VOLUME_BY_TYPE_SQL = """WITH e AS (
  SELECT pday, phour, string_split(string_split(value, chr(1))[1], chr(2))[2] AS event_type,
         string_split(string_split(value, chr(1))[2], chr(2))[14] AS bid_uuid
  FROM event_log WHERE file_name GLOB 'vcvr*.lzo')
SELECT pday, phour, event_type, count(*) AS events, count(DISTINCT bid_uuid) AS distinct_bid_ids
FROM e WHERE bid_uuid IS NOT NULL GROUP BY ALL"""

USER_EVENT_FREQUENCY_SQL = """WITH e AS (
  SELECT pday, string_split(string_split(value, chr(1))[3], chr(2))[1] AS u
  FROM event_log WHERE file_name GLOB 'vcvr*.lzo'
    AND string_split(string_split(value, chr(1))[2], chr(2))[14] IS NOT NULL),
c AS (SELECT pday, u, count(*) AS events FROM e WHERE u IS NOT NULL GROUP BY ALL)
SELECT pday, events, count(*) AS users FROM c GROUP BY ALL"""
