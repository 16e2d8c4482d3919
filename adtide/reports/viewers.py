"""Who watched, and when: viewing sessions, and distinct viewers over any period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtide.functions import fields as fl
from adtide.operators.parse import well_formed_events
from adtide.plans import tables as tb
from adtide.reports.views import CLICK, STAGES
from adtide.session import new_run_dir
from adtide.sources.logs import EVENT_FILES, take_files

HOUR_MS = 3_600_000
SESSION_GAP_MS = 3 * HOUR_MS
# 2 ** 14 registers: a standard error of 0.8%, at most 16 KB per sketch.
SKETCH_BITS = 14


def utc_time(millis: Column) -> Column:
    """Epoch milliseconds as a zone-free UTC timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=millis / F.lit(1000).cast("decimal(18,6)"))


def sessions(event_lines: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """One row per stretch of events of a bid id with less than ``gap_ms`` between neighbours.

    Lines that are equal byte for byte count once; they are told apart by
    digest, so long lines are not shuffled.  Events of one id that fall into
    the same slot of ``gap_ms`` always belong together.  They are summed up
    before sessions are cut, so an id that many viewers share is a few rows.
    """
    millis = fl.field_at("value", *fl.EVENT_TIME_MS)
    kind = F.coalesce(fl.field_at("value", *fl.EVENT_TYPE), F.lit(""))
    events = well_formed_events(event_lines).where(millis.rlike(r"\A[0-9]{13}\z")).select(
        F.col("bid_uuid").alias("bid_id"), millis.cast("long").alias("_time"), F.unhex(F.sha2("value", 256)).alias("_line"),
        F.array_position(F.array(*map(F.lit, STAGES)), kind).alias("_stage"), (kind == CLICK).alias("_click")).distinct()
    summed = [F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("events").alias("events"),
              F.max("_stage").alias("_stage"), F.max("clicked").alias("clicked")]
    slots = events.groupBy("bid_id", F.floor(F.col("_time") / gap_ms).alias("_slot")).agg(
        F.min("_time").alias("_first"), F.max("_time").alias("_last"), F.count(F.lit(1)).alias("events"),
        F.max("_stage").alias("_stage"), F.max("_click").alias("clicked"))
    in_time = Window.partitionBy("bid_id").orderBy("_slot")
    opens = F.coalesce(F.col("_first") - F.lag("_last").over(in_time) >= gap_ms, F.lit(True))
    numbered = slots.withColumn("_opens", opens.cast("int")).withColumn("_session", F.sum("_opens").over(in_time))
    rows = numbered.groupBy("bid_id", "_session").agg(*summed)
    stage = F.when(F.col("_stage") > 0, F.element_at(F.array(*map(F.lit, STAGES)), F.greatest("_stage", F.lit(1)).cast("int")))
    return rows.select("bid_id", utc_time(F.col("_first")).alias("started_at"), utc_time(F.col("_last")).alias("ended_at"),
                       "events", stage.alias("furthest_stage"), "clicked")


def viewing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each bid id was watched, how far, and whether it was clicked."""
    return sessions(take_files(tb.event_log(spark, tables_dir), EVENT_FILES))


def hourly_viewers(event_lines: DataFrame) -> DataFrame:
    """Per hour and partner a sketch of the distinct users (``pday, phour, partner, users``)."""
    user = fl.field_at("value", *fl.EVENT_USER)
    return (well_formed_events(event_lines).where(user != "")
            .groupBy("pday", "phour", fl.field_at("value", *fl.EVENT_PARTNER).alias("partner"))
            .agg(F.hll_sketch_agg(user, F.lit(SKETCH_BITS)).alias("users")))


def reach_over_periods(hourly: DataFrame, days: int = 7) -> DataFrame:
    """Distinct users per partner on each day, over ``days`` days up to it, and since the first day.

    ``hourly`` holds sketches of :func:`hourly_viewers`; nothing else is read.
    """
    daily = hourly.groupBy("pday", "partner").agg(F.hll_union_agg("users").alias("users"))
    by_day = Window.partitionBy("partner").orderBy(F.unix_date(F.to_date("pday", "yyyyMMdd")))
    reach = lambda sketch: F.hll_sketch_estimate(sketch)
    return daily.select("pday", "partner", reach(F.col("users")).alias("reach_day"),
                        reach(F.hll_union_agg("users").over(by_day.rangeBetween(1 - days, 0))).alias(f"reach_{days}d"),
                        reach(F.hll_union_agg("users").over(by_day.rangeBetween(Window.unboundedPreceding, 0)))
                        .alias("reach_to_date"))


def partner_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the hourly sketches of all partners, and answer each period from them."""
    root = new_run_dir(spark, "reach")
    found = hourly_viewers(take_files(tb.event_log(spark, tables_dir), EVENT_FILES))
    found.write.partitionBy("pday", "phour").parquet(root)
    return reach_over_periods(spark.read.schema(found.schema).parquet(root))


# DuckDB statements: the sessions, and the exact numbers of viewers that the sketches estimate.

_EVENTS_SQL = """e AS (SELECT value, pday, string_split(value, chr(1)) AS g FROM event_log
  WHERE file_name GLOB 'vcvr*.lzo' AND string_split(string_split(value, chr(1))[2], chr(2))[14] IS NOT NULL)"""

VIEWING_SESSIONS_SQL = f"""WITH {_EVENTS_SQL},
d AS (SELECT DISTINCT value, string_split(g[2], chr(2))[14] AS bid_id, string_split(g[1], chr(2))[2] AS kind,
        string_split(g[1], chr(2))[3] AS ms FROM e),
t AS (SELECT *, ms::BIGINT AS t FROM d WHERE regexp_full_match(ms, '[0-9]{{13}}')),
o AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY bid_id ORDER BY t) < 10800000 THEN 0 ELSE 1 END AS opens FROM t),
s AS (SELECT *, sum(opens) OVER (PARTITION BY bid_id ORDER BY t) AS session,
        list_position(['vstart', 'vq1', 'vmid', 'vq3', 'vcomplete'], kind) AS stage FROM o)
SELECT bid_id, make_timestamp(min(t) * 1000) AS started_at, make_timestamp(max(t) * 1000) AS ended_at, count(*) AS events,
  ['vstart', 'vq1', 'vmid', 'vq3', 'vcomplete'][max(stage)] AS furthest_stage,
  coalesce(bool_or(kind = 'vclick'), FALSE) AS clicked
FROM s GROUP BY bid_id, session"""

EXACT_REACH_SQL = f"""WITH {_EVENTS_SQL},
u AS (SELECT DISTINCT pday, strptime(pday, '%Y%m%d')::DATE AS day, string_split(g[2], chr(2))[1] AS partner,
        string_split(g[3], chr(2))[1] AS viewer FROM e WHERE string_split(g[3], chr(2))[1] != ''),
d AS (SELECT DISTINCT pday, day, partner FROM u)
SELECT d.pday, d.partner, count(DISTINCT viewer) FILTER (u.day = d.day) AS reach_day,
  count(DISTINCT viewer) FILTER (u.day > d.day - 7) AS reach_7d, count(DISTINCT viewer) AS reach_to_date
FROM d JOIN u ON u.partner = d.partner AND u.day <= d.day GROUP BY d.pday, d.partner"""
