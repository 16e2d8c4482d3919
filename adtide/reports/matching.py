"""How well events find their bids: rates, lags, reasons, hotspots, audits.

Counting reports never build the event x bid pairs.  Bids are first
counted per ``(bid_uuid, hour)`` and spread over the event hours they can
serve, events are counted per ``(bid_uuid, hour)`` too, and the two
aggregates are joined.  A hot id (the all-zero default id, the empty id)
is thus one row per hour on each side, however many lines carry it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtide.functions import fields as fl
from adtide.functions.hours import hour_number
from adtide.operators import lookback as lb
from adtide.operators.parse import video_bids, well_formed_events
from adtide.operators.sample import sampled_matches
from adtide.plans import tables as tb
from adtide.plans.enrich import LOGS_SQL
from adtide.sources.logs import BID_FILES, EVENT_FILES, take_files


def _events(spark: SparkSession, tables_dir: str, *extra) -> DataFrame:
    lines = take_files(tb.event_log(spark, tables_dir), EVENT_FILES)
    ev = well_formed_events(lines).withColumn("_hour", hour_number("pday", "phour"))
    for name, col in extra:
        ev = ev.withColumn(name, col)
    return ev


def _bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = take_files(tb.impression_log(spark, tables_dir), BID_FILES)
    return video_bids(lines).withColumn("_bid_hour", hour_number("pday", "phour"))


def shift_over_lags(df: DataFrame, keep: list[str], hour: str, out: str,
                    sign: int = 1) -> DataFrame:
    """Repeat each row once per lag with ``out = hour + sign * lag``."""
    lags = F.explode(F.sequence(F.lit(lb.MIN_LAG), F.lit(lb.MAX_LAG))).alias("_lag")
    x = df.select(*keep, hour, lags)
    return x.select(*keep, (F.col(hour) + sign * F.col("_lag")).alias(out))


def window_bid_counts(bids: DataFrame, min_lag: int = lb.MIN_LAG,
                      max_lag: int = lb.MAX_LAG) -> DataFrame:
    """Per ``(bid_uuid, event hour)``: video bids of that id in the window.

    ``bids`` needs ``bid_uuid`` and ``_bid_hour``.  Output ``bid_uuid,
    _hour, window_bids``; at most ``lags`` rows per ``(id, bid hour)``.
    """
    per_hour = bids.groupBy("bid_uuid", "_bid_hour").agg(F.count(F.lit(1)).alias("n"))
    lags = F.explode(F.sequence(F.lit(min_lag), F.lit(max_lag))).alias("_lag")
    spread = per_hour.select("bid_uuid", "n", "_bid_hour", lags).select(
        "bid_uuid", "n", (F.col("_bid_hour") + F.col("_lag")).alias("_hour"))
    return spread.groupBy("bid_uuid", "_hour").agg(F.sum("n").alias("window_bids"))


def event_match_counts(events: DataFrame, bids: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group: events, events with a bid, and matching pairs."""
    grouped = events.groupBy(*by, "bid_uuid", "_hour").agg(F.count(F.lit(1)).alias("m"))
    joined = grouped.join(window_bid_counts(bids), ["bid_uuid", "_hour"], "left")
    w = F.coalesce(F.col("window_bids"), F.lit(0))
    return joined.groupBy(*by).agg(
        F.sum("m").alias("events"),
        F.sum(F.when(w > 0, F.col("m")).otherwise(0)).alias("matched_events"),
        F.sum(F.col("m") * w).alias("matched_rows"))


def hot_bid_ids(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Per hour and log, the ids carrying at least ``share`` of its lines.

    These ids (the all-zero default id, the empty id) decide the join's
    fan-out and which keys the enrichment salts.  Counts per id are
    combined map-side and joined to per-hour totals; no task ever holds all
    ids of an hour.
    """
    ev = _events(spark, tables_dir).select(F.lit("event").alias("log"), "pday", "phour",
                                           "bid_uuid")
    bids = _bids(spark, tables_dir).select(F.lit("bid").alias("log"), "pday", "phour", "bid_uuid")
    both = ev.unionByName(bids)
    per_id = both.groupBy("log", "pday", "phour", "bid_uuid").agg(F.count(F.lit(1)).alias("lines"))
    totals = both.groupBy("log", "pday", "phour").agg(F.count(F.lit(1)).alias("_total"))
    x = per_id.join(totals, ["log", "pday", "phour"])
    return (x.where(F.col("lines") >= F.col("_total") * share)
            .select("log", "pday", "phour", "bid_uuid", "lines",
                    (F.col("lines") / F.col("_total")).alias("share")))


def enrich_hour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour, what an enrichment run of that hour produces.

    ``event_lines`` taken, ``rejected_events``, ``matched_events`` and
    ``unmatched_events`` (well-formed), ``matched_rows`` (pairs) and
    ``rejected_impressions`` (malformed impression lines in the window),
    all from aggregates, without building pairs.
    """
    lines = take_files(tb.event_log(spark, tables_dir), EVENT_FILES)
    per_hour = lines.groupBy("pday", "phour").agg(
        F.count(F.lit(1)).alias("event_lines"),
        F.count(F.when(fl.field_at("value", *fl.EVENT_BID_ID).isNull(), 1))
        .alias("rejected_events"))
    rates = event_match_counts(_events(spark, tables_dir), _bids(spark, tables_dir),
                               ["pday", "phour"])
    bid_lines = take_files(tb.impression_log(spark, tables_dir), BID_FILES)
    bad = (bid_lines.where(_bid_line_is_malformed())
           .groupBy(hour_number("pday", "phour").alias("_bid_hour"))
           .agg(F.count(F.lit(1)).alias("n")))
    bad = shift_over_lags(bad, ["n"], "_bid_hour", "_hour").groupBy("_hour").agg(
        F.sum("n").alias("rejected_impressions"))
    out = (per_hour.join(rates, ["pday", "phour"], "left")
           .withColumn("_hour", hour_number("pday", "phour"))
           .join(bad, "_hour", "left"))
    zero = F.lit(0).cast("long")
    return out.select(
        "pday", "phour", "event_lines", "rejected_events",
        F.coalesce("matched_events", zero).alias("matched_events"),
        (F.coalesce("events", zero) - F.coalesce("matched_events", zero)).alias("unmatched_events"),
        F.coalesce("matched_rows", zero).alias("matched_rows"),
        F.coalesce("rejected_impressions", zero).alias("rejected_impressions"))


def _bid_line_is_malformed():
    bid = fl.field_at("value", *fl.BID_RECORD)
    return bid.isNull() | fl.field_at(bid, *fl.SLOT_GROUP_IN_BID).isNull()


def match_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = event_match_counts(_events(spark, tables_dir), _bids(spark, tables_dir), ["pday", "phour"])
    return c.select("pday", "phour", "events", "matched_events", "matched_rows",
                    (F.col("matched_events") / F.col("events")).alias("match_rate"))


def partner_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = _events(spark, tables_dir, ("partner", fl.field_at("value", *fl.EVENT_PARTNER)))
    c = event_match_counts(ev, _bids(spark, tables_dir), ["partner"])
    return c.select("partner", "events", "matched_events",
                    (F.col("matched_events") / F.col("events")).alias("match_rate"))


def match_lag_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pairs per lag (event hour minus bid hour), 0..3, with shares."""
    ev = _events(spark, tables_dir).groupBy("bid_uuid", "_hour").agg(F.count(F.lit(1)).alias("m"))
    bids = _bids(spark, tables_dir).groupBy("bid_uuid", "_bid_hour").agg(
        F.count(F.lit(1)).alias("n"))
    spread = bids.select("bid_uuid", "n", F.explode(F.sequence(
        F.lit(lb.MIN_LAG), F.lit(lb.MAX_LAG))).alias("lag"), "_bid_hour")
    spread = spread.withColumn("_hour", F.col("_bid_hour") + F.col("lag"))
    per_lag = (ev.join(spread, ["bid_uuid", "_hour"])
               .groupBy("lag").agg(F.sum(F.col("m") * F.col("n")).alias("matched_rows")))
    lags = spark.range(lb.MIN_LAG, lb.MAX_LAG + 1).select(F.col("id").cast("int").alias("lag"))
    out = lags.join(per_lag, "lag", "left").fillna(0, ["matched_rows"])
    total = F.sum("matched_rows").over(Window.partitionBy())
    return out.select("lag", "matched_rows",
                      F.when(total > 0, F.col("matched_rows") / total).alias("share"))


def bid_fanout_hotspots(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ids producing the most matched rows (a top-``top`` report)."""
    ev_all = _events(spark, tables_dir)
    bids = _bids(spark, tables_dir)
    per_event = event_match_counts(ev_all, bids, ["bid_uuid"]).select(
        "bid_uuid", F.col("matched_rows"), F.col("matched_events").alias("events"))
    # A bid row is in some pair when an event of its id falls in bid hour .. bid hour + 3.
    ev_hours = ev_all.select("bid_uuid", "_hour").distinct()
    served = shift_over_lags(ev_hours, ["bid_uuid"], "_hour", "_bid_hour", -1).distinct()
    used = (bids.groupBy("bid_uuid", "_bid_hour").agg(F.count(F.lit(1)).alias("n"))
            .join(served, ["bid_uuid", "_bid_hour"], "left_semi")
            .groupBy("bid_uuid").agg(F.sum("n").alias("bids")))
    order = [F.col("matched_rows").desc(), F.col("bid_uuid").asc()]
    # orderBy + limit plans as a per-partition top-k merged on one task, so
    # only ``top`` rows per partition ever leave their executor.
    best = (per_event.where(F.col("matched_rows") > 0).orderBy(*order).limit(top)
            .join(used, "bid_uuid", "left"))
    return (best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select(F.col("rank").cast("int"), "bid_uuid", "matched_rows", "events",
                    F.coalesce("bids", F.lit(0)).alias("bids")))


def orphan_video_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per impression hour: video bids, and those no event claims."""
    ev_hours = _events(spark, tables_dir).select("bid_uuid", "_hour").distinct()
    served = shift_over_lags(ev_hours, ["bid_uuid"], "_hour", "_bid_hour", -1).distinct()
    served = served.withColumn("_claimed", F.lit(True))
    per = (_bids(spark, tables_dir).groupBy("pday", "phour", "bid_uuid", "_bid_hour")
           .agg(F.count(F.lit(1)).alias("n"))
           .join(served, ["bid_uuid", "_bid_hour"], "left"))
    return per.groupBy("pday", "phour").agg(
        F.sum("n").alias("video_bids"),
        F.sum(F.when(F.col("_claimed").isNull(), F.col("n")).otherwise(0)).alias("orphan_bids"))


def unmatched_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why unmatched events found no video bid, per event hour."""
    ev = _events(spark, tables_dir)
    bids_lines = take_files(tb.impression_log(spark, tables_dir), BID_FILES)
    bid = fl.field_at("value", *fl.BID_RECORD)
    slot_group = fl.field_at(bid, *fl.SLOT_GROUP_IN_BID)
    cand = bids_lines.where(slot_group.isNotNull()).select(
        fl.field_at(bid, *fl.BID_ID_IN_BID).alias("bid_uuid"),
        fl.field_at(slot_group, *fl.SLOT_TYPE_IN_SLOT).alias("slot_type"),
        hour_number("pday", "phour").alias("_bid_hour"))
    video = cand.where(F.col("slot_type") == "video")
    span = video.groupBy("bid_uuid").agg(F.min("_bid_hour").alias("_first"),
                                         F.max("_bid_hour").alias("_last"))
    other_hours = (cand.where(~F.coalesce(F.col("slot_type") == "video", F.lit(False)))
                   .select("bid_uuid", "_bid_hour").distinct())
    other = (shift_over_lags(other_hours, ["bid_uuid"], "_bid_hour", "_hour").distinct()
             .withColumn("_other", F.lit(True)))
    grouped = ev.groupBy("pday", "phour", "bid_uuid", "_hour").agg(F.count(F.lit(1)).alias("m"))
    x = (grouped.join(window_bid_counts(video.select("bid_uuid", "_bid_hour")),
                      ["bid_uuid", "_hour"], "left")
         .where(F.col("window_bids").isNull())
         .join(span, "bid_uuid", "left").join(other, ["bid_uuid", "_hour"], "left"))
    reason = (F.when(F.col("_last") > F.col("_hour"), F.lit("bid_after_event"))
              .when(F.col("_first") < F.col("_hour") - lb.MAX_LAG, F.lit("bid_too_old"))
              .when(F.col("_other"), F.lit("not_video"))
              .otherwise(F.lit("no_bid")))
    return x.groupBy("pday", "phour", reason.alias("reason")).agg(F.sum("m").alias("events"))


def rematch_unmatched_events(spark: SparkSession, tables_dir: str,
                             max_after: int = 2) -> DataFrame:
    """Retry unmatched events against bids logged 1, then 2, hours after them."""
    events = _events(spark, tables_dir).drop("_hour")
    bids = _bids(spark, tables_dir)
    pending = lb.unmatched_events(events, bids.drop("_bid_hour")).withColumn(
        "_hour", hour_number("pday", "phour"))
    keyed = bids.select("bid_uuid", "bid", "_bid_hour")
    found = None
    for k in range(1, max_after + 1):
        pass_k = keyed.select("bid_uuid", "bid", (F.col("_bid_hour") - k).alias("_hour"))
        pairs = pending.join(pass_k, ["bid_uuid", "_hour"]).select(
            F.concat("value", F.lit(fl.RECORD_SEP), "bid").alias("value"), "pday", "phour",
            F.lit(k).alias("found_after_hours"))
        found = pairs if found is None else found.unionByName(pairs)
        pending = pending.join(pass_k.select("bid_uuid", "_hour").distinct(),
                               ["bid_uuid", "_hour"], "left_anti")
    return found


def sampled_matched_audit(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                          seed: int = 17) -> DataFrame:
    """A reproducible sample of the enriched lines, each kept with probability ``fraction``.

    Only the sampled lines are ever built.
    """
    return lb.append_bid(sampled_matches(_events(spark, tables_dir).drop("_hour"),
                                         _bids(spark, tables_dir).drop("_bid_hour"), fraction, seed))


# ---------------------------------------------------------------------------
# DuckDB statements stating what the queries above return.

_PAIRS = LOGS_SQL + """,
pairs AS (SELECT * FROM j WHERE bid IS NOT NULL)
"""

MATCH_RATE_BY_HOUR_SQL = LOGS_SQL + """,
e AS (SELECT row_number() OVER () AS rid, * FROM ev WHERE bid_uuid IS NOT NULL),
p AS (SELECT e.rid, e.pday, e.phour, count(vb.bid) AS n FROM e
      LEFT JOIN vb ON e.bid_uuid = vb.bid_uuid AND vb.bid_hr BETWEEN e.hr - 3 AND e.hr
      GROUP BY e.rid, e.pday, e.phour)
SELECT pday, phour, count(*) AS events, count(*) FILTER (WHERE n > 0) AS matched_events,
       sum(n)::BIGINT AS matched_rows,
       (count(*) FILTER (WHERE n > 0))::DOUBLE / count(*) AS match_rate
FROM p GROUP BY pday, phour"""

PARTNER_MATCH_RATE_SQL = LOGS_SQL + """,
e AS (SELECT row_number() OVER () AS rid, string_split(string_split(value, chr(1))[2], chr(2))[1] AS partner, *
      FROM ev WHERE bid_uuid IS NOT NULL),
p AS (SELECT e.rid, e.partner, count(vb.bid) AS n FROM e
      LEFT JOIN vb ON e.bid_uuid = vb.bid_uuid AND vb.bid_hr BETWEEN e.hr - 3 AND e.hr
      GROUP BY e.rid, e.partner)
SELECT partner, count(*) AS events, count(*) FILTER (WHERE n > 0) AS matched_events,
       (count(*) FILTER (WHERE n > 0))::DOUBLE / count(*) AS match_rate
FROM p GROUP BY partner"""

MATCH_LAG_DISTRIBUTION_SQL = _PAIRS + """,
c AS (SELECT hr - bid_hr AS lag, count(*) AS n FROM (
        SELECT j.hr, vb.bid_hr FROM ev JOIN vb ON ev.bid_uuid = vb.bid_uuid
          AND vb.bid_hr BETWEEN ev.hr - 3 AND ev.hr) GROUP BY 1),
l AS (SELECT range AS lag FROM range(0, 4))
SELECT l.lag::INTEGER AS lag, coalesce(c.n, 0) AS matched_rows,
       CASE WHEN sum(coalesce(c.n, 0)) OVER () > 0
            THEN coalesce(c.n, 0)::DOUBLE / sum(coalesce(c.n, 0)) OVER () END AS share
FROM l LEFT JOIN c ON l.lag = c.lag""".replace("SELECT j.hr,", "SELECT ev.hr,")

BID_FANOUT_HOTSPOTS_SQL = LOGS_SQL + """,
e AS (SELECT row_number() OVER () AS rid, * FROM ev WHERE bid_uuid IS NOT NULL),
b AS (SELECT row_number() OVER () AS bid_rid, * FROM vb),
p AS (SELECT e.bid_uuid, e.rid, b.bid_rid FROM e JOIN b
      ON e.bid_uuid = b.bid_uuid AND b.bid_hr BETWEEN e.hr - 3 AND e.hr),
s AS (SELECT bid_uuid, count(*) AS matched_rows, count(DISTINCT rid) AS events,
             count(DISTINCT bid_rid) AS bids FROM p GROUP BY bid_uuid)
SELECT (row_number() OVER (ORDER BY matched_rows DESC, bid_uuid ASC))::INTEGER AS rank,
       bid_uuid, matched_rows, events, bids
FROM s QUALIFY rank <= 20"""

ORPHAN_VIDEO_BIDS_SQL = LOGS_SQL + """
SELECT bid_pday AS pday, bid_phour AS phour, count(*) AS video_bids,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM ev WHERE ev.bid_uuid = vb.bid_uuid AND ev.hr BETWEEN vb.bid_hr AND vb.bid_hr + 3))
         AS orphan_bids
FROM vb GROUP BY bid_pday, bid_phour"""

UNMATCHED_REASONS_SQL = LOGS_SQL + """,
cand AS (SELECT * FROM bids WHERE has_slot_group),
u AS (SELECT * FROM j WHERE bid IS NULL),
r AS (SELECT u.pday, u.phour,
  CASE WHEN EXISTS (SELECT 1 FROM vb WHERE vb.bid_uuid = u.bid_uuid AND vb.bid_hr > u.hr)
         THEN 'bid_after_event'
       WHEN EXISTS (SELECT 1 FROM vb WHERE vb.bid_uuid = u.bid_uuid AND vb.bid_hr < u.hr - 3)
         THEN 'bid_too_old'
       WHEN EXISTS (SELECT 1 FROM cand c WHERE c.bid_uuid = u.bid_uuid
                    AND c.hr BETWEEN u.hr - 3 AND u.hr AND c.slot_type IS DISTINCT FROM 'video')
         THEN 'not_video'
       ELSE 'no_bid' END AS reason
  FROM u)
SELECT pday, phour, reason, count(*) AS events FROM r GROUP BY ALL"""

REMATCH_UNMATCHED_EVENTS_SQL = LOGS_SQL + """,
u AS (SELECT * FROM j WHERE bid IS NULL),
p1 AS (SELECT u.value || chr(3) || vb.bid AS value, u.pday, u.phour, 1 AS found_after_hours
       FROM u JOIN vb ON u.bid_uuid = vb.bid_uuid AND vb.bid_hr = u.hr + 1),
u2 AS (SELECT * FROM u WHERE NOT EXISTS (
        SELECT 1 FROM vb WHERE vb.bid_uuid = u.bid_uuid AND vb.bid_hr = u.hr + 1)),
p2 AS (SELECT u2.value || chr(3) || vb.bid AS value, u2.pday, u2.phour, 2 AS found_after_hours
       FROM u2 JOIN vb ON u2.bid_uuid = vb.bid_uuid AND vb.bid_hr = u2.hr + 2)
SELECT * FROM p1 UNION ALL SELECT * FROM p2"""


HOT_BID_IDS_SQL = LOGS_SQL + """,
l AS (SELECT 'event' AS log, pday, phour, bid_uuid FROM ev WHERE bid_uuid IS NOT NULL
      UNION ALL SELECT 'bid', bid_pday, bid_phour, bid_uuid FROM vb),
n AS (SELECT log, pday, phour, bid_uuid, count(*) AS lines FROM l
      GROUP BY log, pday, phour, bid_uuid),
c AS (SELECT *, sum(lines) OVER (PARTITION BY log, pday, phour) AS total FROM n)
SELECT log, pday, phour, bid_uuid, lines, lines::DOUBLE / total AS share
FROM c WHERE lines >= total * 0.01"""

ENRICH_HOUR_REPORT_SQL = LOGS_SQL + """,
h AS (SELECT pday, phour, hr, count(*) AS event_lines,
             count(*) FILTER (WHERE bid_uuid IS NULL) AS rejected_events
      FROM ev GROUP BY ALL),
e AS (SELECT row_number() OVER () AS rid, * FROM ev WHERE bid_uuid IS NOT NULL),
p AS (SELECT e.rid, e.pday, e.phour, count(vb.bid) AS n FROM e
      LEFT JOIN vb ON e.bid_uuid = vb.bid_uuid AND vb.bid_hr BETWEEN e.hr - 3 AND e.hr
      GROUP BY e.rid, e.pday, e.phour),
m AS (SELECT pday, phour, count(*) FILTER (WHERE n > 0) AS matched_events,
             count(*) FILTER (WHERE n = 0) AS unmatched_events, sum(n) AS matched_rows
      FROM p GROUP BY ALL),
b AS (SELECT h.pday, h.phour, count(x.value) AS rejected_impressions FROM h
      LEFT JOIN (SELECT * FROM bids WHERE bid IS NULL OR NOT has_slot_group) x
        ON x.hr BETWEEN h.hr - 3 AND h.hr GROUP BY ALL)
SELECT h.pday, h.phour, h.event_lines, h.rejected_events,
       coalesce(m.matched_events, 0) AS matched_events,
       coalesce(m.unmatched_events, 0) AS unmatched_events,
       coalesce(m.matched_rows, 0)::BIGINT AS matched_rows, b.rejected_impressions
FROM h LEFT JOIN m USING (pday, phour) JOIN b USING (pday, phour)"""
