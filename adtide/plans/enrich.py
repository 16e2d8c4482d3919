"""Enrichment: attach to each event line the video bid it came from.

For every event hour ``H`` the bids logged in hours ``H - max_lag .. H -
min_lag`` are searched (default: the same hour and the three before).  The
job writes three outputs per event hour:

* matched lines (event line, ``\\x03``, bid record) under ``pday=/phour=``,
  at most ``max_files_per_hour`` files per hour;
* unmatched well-formed event lines, verbatim, under a second root;
* malformed lines of either log, kept apart with their own hour.

A range run judges every event against its own window, so it equals the
union of single-hour runs, in one job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.hours import hour_number, ptime_hour_number, ptime_of, shift_ptime
from adtide.operators import lookback as lb
from adtide.operators.parse import (VIDEO, parse_event_lines, parse_impression_lines,
                                    video_bids, well_formed_events)
from adtide.plans import tables as tb
from adtide.session import new_run_dir
from adtide.sinks.files import replacing, write_hour_lines
from adtide.sources.logs import (BID_FILES, EVENT_FILES, read_partitioned_text,
                                 read_written_lines, scan_hours, take_files)

DEFAULT_HOUR = "2026030101"
MAX_FILES_PER_HOUR = 20
OUTCOME_LINE_SCHEMA = "value string, outcome string, pday string, phour string"


class NoEventFiles(RuntimeError):
    """The requested hours have no event files; nothing is replaced."""


class MalformedLines(RuntimeError):
    """Strict mode found lines that cannot be parsed."""


def window_hours(spark: SparkSession, hours: list[str], min_lag: int = lb.MIN_LAG,
                 max_lag: int = lb.MAX_LAG) -> DataFrame:
    """Hour numbers that the windows of event ``hours`` cover (one column ``_hour``)."""
    covered = {ptime_hour_number(h) - lag for h in hours for lag in range(min_lag, max_lag + 1)}
    return spark.createDataFrame([(h,) for h in sorted(covered)], "_hour long")


def event_hours(lines: DataFrame) -> list[str]:
    """The partition hours of some lines, in order."""
    return sorted(r.h for r in lines.select(ptime_of("pday", "phour").alias("h")).distinct().collect())


def enrich(event_lines: DataFrame, impression_lines: DataFrame, min_lag: int = lb.MIN_LAG,
           max_lag: int = lb.MAX_LAG, slot_type: str = VIDEO) -> lb.Enriched:
    """Enrich event-file lines against impression-bid-file lines.

    ``event_lines`` are the lines of the event hours to enrich;
    ``impression_lines`` must cover their windows (extra hours are
    harmless).  Rejected impression lines are reported for hours inside
    some event hour's window only.
    """
    events = parse_event_lines(event_lines)
    impressions = parse_impression_lines(impression_lines, slot_type)
    return _outputs(events, impressions, event_hours(event_lines), min_lag, max_lag)


def _outputs(events: DataFrame, impressions: DataFrame, hours: list[str],
             min_lag: int, max_lag: int) -> lb.Enriched:
    good = events.where(F.col("bid_uuid").isNotNull())
    bids = impressions.where(F.col("bid").isNotNull()).select("bid_uuid", "bid", "pday", "phour")
    matched = lb.append_bid(lb.matched_events(good, bids, min_lag, max_lag))
    unmatched = lb.unmatched_events(good, bids, min_lag, max_lag).select("value", "pday", "phour")
    bad_events = events.where(F.col("bid_uuid").isNull()).select(
        F.lit("rejected_event").alias("outcome"), "value", "pday", "phour")
    # The window hours are a size fixed by the run's hour range, so broadcasting them is safe.
    in_window = (impressions.where(F.col("reason").isNotNull())
                 .withColumn("_hour", hour_number("pday", "phour"))
                 .join(F.broadcast(window_hours(events.sparkSession, hours, min_lag, max_lag)),
                       "_hour", "left_semi"))
    bad_bids = in_window.select(F.lit("rejected_impression").alias("outcome"),
                                "value", "pday", "phour")
    return lb.Enriched(matched, unmatched, bad_events.unionByName(bad_bids))


def run_enrich(event_lines: DataFrame, impression_lines: DataFrame, first: str,
               last: str | None, matched_root: str, unmatched_root: str,
               rejected_root: str | None = None, *, hours: list[str] | None = None,
               min_lag: int = lb.MIN_LAG, max_lag: int = lb.MAX_LAG,
               slot_type: str = VIDEO, strict: bool = False,
               max_files_per_hour: int = MAX_FILES_PER_HOUR,
               cache_parsed: bool = False) -> list[str]:
    """Enrich hours ``first..last`` (optionally only ``hours``) and write them.

    Reads only ``vcvr*.lzo`` files of the event hours and
    ``impression_bid*.lzo`` files of their windows.  Refuses to run when the
    hours have no event files, and in strict mode when any line is
    malformed.  Old output of an hour is replaced only when the new output
    of that hour has been written, and then entirely: where the hour has no
    lines of an outcome any more, the old ones are cleared.  Hours without
    event files are left alone.  Returns the event hours found.

    The outputs read each log several times.  With ``cache_parsed`` every
    line is decompressed and parsed once and the parsed events and the slim
    impression frame (video bids and malformed lines only) are cached:
    worth it for compressed text logs, while a columnar log table is
    cheaper to re-read than to cache.
    """
    last = last or first
    lines = scan_hours(event_lines, first, last, EVENT_FILES)
    if hours is not None:
        lines = lines.where(ptime_of("pday", "phour").isin(list(hours)))
    bid_lines = scan_hours(impression_lines, shift_ptime(first, -max_lag),
                           shift_ptime(last, -min_lag), BID_FILES)
    events = parse_event_lines(lines)
    impressions = parse_impression_lines(bid_lines, slot_type)
    if cache_parsed:
        events = events.persist(StorageLevel.MEMORY_AND_DISK)
        impressions = impressions.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        present = event_hours(lines)
        if not present:
            raise NoEventFiles(f"no event files for hours {first}..{last}")
        out = _outputs(events, impressions, present, min_lag, max_lag)
        if strict and out.rejected.limit(1).count() > 0:
            raise MalformedLines(f"malformed lines in hours {first}..{last}")
        roots = [matched_root, unmatched_root] + ([f"{rejected_root}/outcome=*"] if rejected_root else [])
        old = [f"{root}/pday={h[:8]}/phour={h[8:]}" for root in roots for h in present]
        with replacing(event_lines.sparkSession, old, "text", "value string"):
            write_hour_lines(out.matched, matched_root, max_files_per_hour)
            write_hour_lines(out.unmatched, unmatched_root)
            if rejected_root:
                write_hour_lines(out.rejected, rejected_root,
                                 partition_cols=("outcome", "pday", "phour"))
    finally:
        if cache_parsed:
            events.unpersist()
            impressions.unpersist()
    return present


def read_enriched(spark: SparkSession, matched_root: str, unmatched_root: str,
                  rejected_root: str | None = None) -> DataFrame:
    """Outputs written by ``run_enrich`` as ``outcome, value, pday, phour``."""
    parts = [read_written_lines(spark, matched_root).select(
                 F.lit("matched").alias("outcome"), "value", "pday", "phour"),
             read_written_lines(spark, unmatched_root).select(
                 F.lit("unmatched").alias("outcome"), "value", "pday", "phour")]
    if rejected_root:
        parts.append(read_partitioned_text(spark, rejected_root, OUTCOME_LINE_SCHEMA)
                     .select("outcome", "value", "pday", "phour"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Named queries over a folder of tables.

def _logs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tb.event_log(spark, tables_dir), tb.impression_log(spark, tables_dir)


def _all_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return well_formed_events(take_files(tb.event_log(spark, tables_dir), EVENT_FILES))


def _all_video_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_bids(take_files(tb.impression_log(spark, tables_dir), BID_FILES))


def _run_roots(spark: SparkSession, job: str) -> tuple[str, str, str]:
    base = new_run_dir(spark, job)
    return f"{base}/matched", f"{base}/unmatched", f"{base}/rejected"


def enrich_events(spark: SparkSession, tables_dir: str, hour: str = DEFAULT_HOUR) -> DataFrame:
    """Enrich one hour, write its outputs, and return what was written.

    An hour without event files is refused: nothing is written or replaced
    and the result is empty.
    """
    event_lines, impression_lines = _logs(spark, tables_dir)
    m, u, r = _run_roots(spark, "enrich")
    try:
        run_enrich(event_lines, impression_lines, hour, hour, m, u, r)
    except NoEventFiles:
        return spark.createDataFrame([], "outcome string, value string, pday string, phour string")
    return read_enriched(spark, m, u, r)


def enrich_events_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich every event hour present, in one job, and return the outputs."""
    event_lines, impression_lines = _logs(spark, tables_dir)
    taken = take_files(event_lines, EVENT_FILES)
    first, last = taken.select(F.min(ptime_of("pday", "phour")),
                               F.max(ptime_of("pday", "phour"))).first()
    if first is None:
        return spark.createDataFrame([], "outcome string, value string, pday string, phour string")
    m, u, r = _run_roots(spark, "enrich_range")
    run_enrich(event_lines, impression_lines, first, last, m, u, r)
    return read_enriched(spark, m, u, r)


def rerun_into_store(spark: SparkSession, tables_dir: str) -> tuple[str, str, list[str]]:
    """Rerun all event hours into a store that holds an earlier run's lines.

    Returns the roots of its matched and unmatched lines and the rerun hours.
    """
    stored = tb.table(spark, tables_dir, "enriched_prev")
    m, u, _ = _run_roots(spark, "rerun")
    for outcome, root in (("matched", m), ("unmatched", u)):
        write_hour_lines(stored.where(F.col("outcome") == outcome), root)
    return m, u, enrich_all_hours(spark, tables_dir, m, u)


def enrich_all_hours(spark: SparkSession, tables_dir: str, matched_root: str, unmatched_root: str) -> list[str]:
    """Enrich every event hour present into the given roots; returns these hours."""
    event_lines, impression_lines = _logs(spark, tables_dir)
    hours = event_hours(take_files(event_lines, EVENT_FILES))
    if hours:
        run_enrich(event_lines, impression_lines, hours[0], hours[-1], matched_root, unmatched_root)
    return hours


def rerun_enriched_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole store after a rerun: new lines alone in rerun hours, earlier ones in all others."""
    m, u, _ = rerun_into_store(spark, tables_dir)
    return read_enriched(spark, m, u)


def key_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    from adtide.operators.parse import key_events as _key
    return _key(take_files(tb.event_log(spark, tables_dir), EVENT_FILES))


def extract_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    from adtide.operators.parse import extract_bids as _extract
    return _extract(take_files(tb.impression_log(spark, tables_dir), BID_FILES))


def filter_video_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _all_video_bids(spark, tables_dir)


def distinct_event_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lb.distinct_event_keys(_all_events(spark, tables_dir))


def semi_join_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lb.semi_join_bids(_all_video_bids(spark, tables_dir), _all_events(spark, tables_dir))


def lookback_join(spark: SparkSession, tables_dir: str, min_lag: int = lb.MIN_LAG,
                  max_lag: int = lb.MAX_LAG) -> DataFrame:
    return lb.lookback_join(_all_events(spark, tables_dir), _all_video_bids(spark, tables_dir),
                            min_lag, max_lag)


def left_join_bids(spark: SparkSession, tables_dir: str, hour: str = DEFAULT_HOUR) -> DataFrame:
    """One hour's events left-joined to the video bids of its lookback hours."""
    event_lines, impression_lines = _logs(spark, tables_dir)
    events = well_formed_events(scan_hours(event_lines, hour, hour, EVENT_FILES))
    bids = video_bids(scan_hours(impression_lines, shift_ptime(hour, -lb.MAX_LAG), hour, BID_FILES))
    return lb.lookback_join(events, bids).select("bid_uuid", "value", "bid", "pday", "phour")


def filter_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    matched = lb.matched_events(_all_events(spark, tables_dir), _all_video_bids(spark, tables_dir))
    return matched.select("bid_uuid", "value", "bid", "pday", "phour")


def append_bid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lb.append_bid(filter_matched(spark, tables_dir))


def anti_join_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    alone = lb.unmatched_events(_all_events(spark, tables_dir), _all_video_bids(spark, tables_dir))
    return alone.select("value", "pday", "phour")


def sink_matched_text(spark: SparkSession, tables_dir: str,
                      hour: str = DEFAULT_HOUR) -> DataFrame:
    """Write one hour's enriched lines (<= 20 files) and read the hour back."""
    event_lines, impression_lines = _logs(spark, tables_dir)
    m, u, _ = _run_roots(spark, "sink_matched")
    ev = scan_hours(event_lines, hour, hour, EVENT_FILES)
    im = scan_hours(impression_lines, shift_ptime(hour, -lb.MAX_LAG), hour, BID_FILES)
    write_hour_lines(enrich(ev, im).matched, m, MAX_FILES_PER_HOUR)
    return read_written_lines(spark, m).where(ptime_of("pday", "phour") == hour)


def sink_unmatched_text(spark: SparkSession, tables_dir: str,
                        hour: str = DEFAULT_HOUR) -> DataFrame:
    """Write one hour's unmatched event lines verbatim and read them back."""
    event_lines, impression_lines = _logs(spark, tables_dir)
    _, u, _ = _run_roots(spark, "sink_unmatched")
    ev = scan_hours(event_lines, hour, hour, EVENT_FILES)
    im = scan_hours(impression_lines, shift_ptime(hour, -lb.MAX_LAG), hour, BID_FILES)
    write_hour_lines(enrich(ev, im).unmatched, u)
    return read_written_lines(spark, u).where(ptime_of("pday", "phour") == hour)


def single_bid_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For billing: every distinct event of all hours once, with its latest video bid."""
    return lb.latest_bid(_all_events(spark, tables_dir), _all_video_bids(spark, tables_dir))


def rejected_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed line of both logs with its reason; written apart too."""
    from adtide.operators.parse import rejected_log_lines as _rejected
    event_lines, impression_lines = _logs(spark, tables_dir)
    out = _rejected(take_files(event_lines, EVENT_FILES), take_files(impression_lines, BID_FILES))
    root = new_run_dir(spark, "quarantine")
    out.write.mode("overwrite").partitionBy("log", "pday", "phour").parquet(root)
    return (spark.read.schema("reason string, value string, file_name string, log string, "
                              "pday string, phour string").parquet(root)
            .select("log", "reason", "value", "pday", "phour", "file_name"))


def approx_bid_prefilter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video bids that pass a Bloom filter of the events' ids."""
    from adtide.operators.prefilter import bloom_prefilter
    return bloom_prefilter(_all_video_bids(spark, tables_dir), _all_events(spark, tables_dir))


# ---------------------------------------------------------------------------
# DuckDB statements stating what the queries above return, over views named
# after the tables.  Hour numbers count hours since 1970-01-01 00.

def _hour_sql(d: str, h: str) -> str:
    return (f"(date_diff('day', DATE '1970-01-01', strptime({d}, '%Y%m%d')::DATE) * 24 "
            f"+ CAST({h} AS INTEGER))")


EVENT_LINES_SQL = f"""ev AS (
  SELECT value, pday, phour, file_name,
         string_split(string_split(value, chr(1))[2], chr(2))[14] AS bid_uuid,
         {_hour_sql('pday', 'phour')} AS hr
  FROM event_log WHERE file_name GLOB 'vcvr*.lzo')"""

BID_LINES_SQL = f"""im AS (
  SELECT value, pday, phour, file_name, string_split(value, chr(3))[2] AS bid,
         {_hour_sql('pday', 'phour')} AS hr
  FROM impression_log WHERE file_name GLOB 'impression_bid*.lzo'),
bids AS (
  SELECT string_split(string_split(bid, chr(1))[2], chr(2))[1] AS bid_uuid, bid,
         string_split(string_split(bid, chr(1))[8], chr(2))[2] AS slot_type,
         string_split(bid, chr(1))[8] IS NOT NULL AS has_slot_group,
         value, pday, phour, file_name, hr
  FROM im),
vb AS (
  SELECT bid_uuid, bid, pday AS bid_pday, phour AS bid_phour, hr AS bid_hr
  FROM bids WHERE slot_type = 'video')"""

JOINED_SQL = """j AS (
  SELECT ev.bid_uuid, ev.value, ev.pday, ev.phour, ev.hr,
         vb.bid, vb.bid_pday, vb.bid_phour, vb.bid_hr
  FROM ev LEFT JOIN vb
    ON ev.bid_uuid = vb.bid_uuid AND vb.bid_hr BETWEEN ev.hr - 3 AND ev.hr
  WHERE ev.bid_uuid IS NOT NULL)"""

LOGS_SQL = f"WITH {EVENT_LINES_SQL},\n{BID_LINES_SQL},\n{JOINED_SQL}\n"


def _enrich_outputs_sql(event_filter: str) -> str:
    on_j = event_filter.replace("pday", "j.pday").replace("phour", "j.phour")
    return LOGS_SQL + f""",
sel AS (SELECT * FROM ev WHERE {event_filter}),
win AS (SELECT DISTINCT hr - k AS hr FROM sel, range(0, 4) t(k))
SELECT 'matched' AS outcome, j.value || chr(3) || j.bid AS value, j.pday, j.phour
FROM j WHERE j.bid IS NOT NULL AND {on_j}
UNION ALL
SELECT 'unmatched', j.value, j.pday, j.phour
FROM j WHERE j.bid IS NULL AND {on_j}
UNION ALL
SELECT 'rejected_event', value, pday, phour FROM sel WHERE bid_uuid IS NULL
UNION ALL
SELECT 'rejected_impression', value, pday, phour FROM bids
WHERE (bid IS NULL OR NOT has_slot_group) AND hr IN (SELECT hr FROM win)
"""


ENRICH_EVENTS_SQL = _enrich_outputs_sql("pday = '20260301' AND phour = '01'")
ENRICH_EVENTS_RANGE_SQL = _enrich_outputs_sql("TRUE")

KEY_EVENTS_SQL = LOGS_SQL + "SELECT bid_uuid, value, pday, phour FROM ev"

EXTRACT_BIDS_SQL = LOGS_SQL + "SELECT bid_uuid, bid, slot_type, pday, phour FROM bids"

FILTER_VIDEO_BIDS_SQL = LOGS_SQL + (
    "SELECT bid_uuid, bid, bid_pday AS pday, bid_phour AS phour FROM vb")

DISTINCT_EVENT_KEYS_SQL = LOGS_SQL + (
    "SELECT DISTINCT bid_uuid FROM ev WHERE bid_uuid IS NOT NULL")

SEMI_JOIN_BIDS_SQL = LOGS_SQL + """SELECT bid_uuid, bid, bid_pday AS pday, bid_phour AS phour
FROM vb WHERE bid_uuid IN (SELECT bid_uuid FROM ev WHERE bid_uuid IS NOT NULL)"""

LOOKBACK_JOIN_SQL = LOGS_SQL + (
    "SELECT bid_uuid, value, pday, phour, bid, bid_pday, bid_phour FROM j")

LEFT_JOIN_BIDS_SQL = LOGS_SQL + """SELECT ev.bid_uuid, ev.value, vb.bid, ev.pday, ev.phour
FROM ev LEFT JOIN vb ON ev.bid_uuid = vb.bid_uuid
  AND vb.bid_hr BETWEEN {h} - 3 AND {h}
WHERE ev.bid_uuid IS NOT NULL AND ev.pday = '20260301' AND ev.phour = '01'
""".replace("{h}", _hour_sql("'20260301'", "'01'"))

FILTER_MATCHED_SQL = LOGS_SQL + (
    "SELECT bid_uuid, value, bid, pday, phour FROM j WHERE bid IS NOT NULL")

APPEND_BID_SQL = LOGS_SQL + (
    "SELECT value || chr(3) || bid AS value, pday, phour FROM j WHERE bid IS NOT NULL")

ANTI_JOIN_EVENTS_SQL = LOGS_SQL + "SELECT value, pday, phour FROM j WHERE bid IS NULL"

SINK_MATCHED_TEXT_SQL = LOGS_SQL + """SELECT value || chr(3) || bid AS value, pday, phour
FROM j WHERE bid IS NOT NULL AND pday = '20260301' AND phour = '01'"""

SINK_UNMATCHED_TEXT_SQL = LOGS_SQL + """SELECT value, pday, phour
FROM j WHERE bid IS NULL AND pday = '20260301' AND phour = '01'"""

SINGLE_BID_ENRICHMENT_SQL = LOGS_SQL + """SELECT value, pday, phour, bid FROM (
  SELECT e.value, e.pday, e.phour, vb.bid,
    row_number() OVER (PARTITION BY e.value ORDER BY vb.bid_hr DESC NULLS LAST, vb.bid DESC) AS place
  FROM (SELECT bid_uuid, value, min(pday || phour)[1:8] AS pday, min(pday || phour)[9:10] AS phour
        FROM ev WHERE bid_uuid IS NOT NULL GROUP BY bid_uuid, value) e
  LEFT JOIN vb ON e.bid_uuid = vb.bid_uuid AND vb.bid_hr BETWEEN {h} - 3 AND {h})
WHERE place = 1""".replace("{h}", _hour_sql("e.pday", "e.phour"))

REJECTED_LOG_LINES_SQL = LOGS_SQL + """SELECT 'event' AS log, 'no_bid_id' AS reason, value, pday, phour, file_name
FROM ev WHERE bid_uuid IS NULL
UNION ALL
SELECT 'impression', CASE WHEN bid IS NULL THEN 'no_bid_record' ELSE 'no_slot_group' END,
       value, pday, phour, file_name
FROM bids WHERE bid IS NULL OR NOT has_slot_group"""
