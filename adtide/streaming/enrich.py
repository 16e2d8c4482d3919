"""Streaming enrichment and match rates with durable per-batch state.

Each micro-batch writes its well-formed events and video bids as deltas
under ``<state>/events`` and ``<state>/bids``, partitioned by hour and by
batch id.  Re-running a batch overwrites exactly its own folders, so a
restart from the checkpoint never counts a line twice.

Matched pairs of batch ``b`` are (events of ``b`` x bids of batches <= ``b``)
plus (events of batches < ``b`` x bids of ``b``): every pair is emitted once,
in the batch where its later side arrives, whatever the arrival order.
Only the hours a batch can touch are read back, so a batch costs work in
proportion to its own hours, not to the stream's history.

Unmatched events are emitted per event hour once the hour's window has
closed: when the latest bid hour seen, minus ``lateness_hours``, has passed
it.  The unmatched lines of a closed hour are kept as that hour's folder
and recomputed from the deltas whenever a later line touches the hour,
so a late bid withdraws an event from the unmatched set instead of
contradicting it.  ``flush`` closes every remaining hour when the input is
exhausted; from then on the result equals the batch enrichment.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.fields import RECORD_SEP
from adtide.functions.hours import hour_number, pday_of
from adtide.operators.lookback import MAX_LAG, MIN_LAG, window_bids
from adtide.operators.parse import video_bids, well_formed_events
from adtide.sinks.files import spread_by_folder
from adtide.sources.logs import BID_FILES, EVENT_FILES, take_files
from adtide.streaming.sources import run_available, stream_table

LATENESS_HOURS = 6
EVENT_DELTA = "bid_uuid string, value string, _hour bigint, pday string, phour string, batch bigint"
BID_DELTA = ("bid_uuid string, bid string, _bid_hour bigint, bid_pday string, bid_phour string, "
             "pday string, phour string, batch bigint")
OUT_SCHEMA = "outcome string, value string, pday string, phour string, batch bigint"
UNMATCHED_SCHEMA = "outcome string, value string, pday string, phour string"
MARK_SCHEMA = "max_bid_hour bigint, batch bigint"
HOUR_MARK = "_hour"


class EnrichState:
    """Folders of one streaming enrichment's state and output."""

    def __init__(self, spark: SparkSession, root: str, lateness_hours: int = LATENESS_HOURS):
        self.spark, self.root, self.lateness = spark, root.rstrip("/"), lateness_hours

    # -- deltas ------------------------------------------------------------
    def _write(self, df: DataFrame, name: str, parts: tuple[str, ...]) -> None:
        """Replace the folders of ``df``; every task writes the rows it holds."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(f"{self.root}/{name}"))

    def _write_hours(self, df: DataFrame, name: str, parts: tuple[str, ...]) -> None:
        """Replace hour folders of ``df``: one file for a small hour, several tasks for a large one."""
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._write(spread_by_folder(df, list(parts), few_folders=True), name, parts)
        finally:
            df.unpersist()

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as exc:  # nothing written yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def events(self) -> DataFrame:
        return self._read("events", EVENT_DELTA)

    def bids(self) -> DataFrame:
        return self._read("bids", BID_DELTA)

    def outputs(self) -> DataFrame:
        """Matched pairs emitted so far and the unmatched lines of closed hours."""
        matched = self._read("out", OUT_SCHEMA).select("outcome", "value", "pday", "phour")
        unmatched = self._read("unmatched", UNMATCHED_SCHEMA).where(
            F.col("outcome") != HOUR_MARK).select("outcome", "value", "pday", "phour")
        return matched.unionByName(unmatched)

    def watermark(self, upto: int) -> int | None:
        """Latest bid hour seen in batches ``<= upto``, minus the lateness."""
        row = self._read("marks", MARK_SCHEMA).where(F.col("batch") <= upto).agg(
            F.max("max_bid_hour")).first()
        return None if row[0] is None else row[0] - self.lateness

    # -- one micro-batch -----------------------------------------------------
    def store(self, event_lines: DataFrame, impression_lines: DataFrame, batch: int) -> tuple[tuple, tuple]:
        """Write a batch's deltas and mark; returns the hour spans of its events and bids."""
        ev = (well_formed_events(take_files(event_lines, EVENT_FILES))
              .withColumn("_hour", hour_number("pday", "phour")).withColumn("batch", F.lit(batch)))
        vb = (video_bids(take_files(impression_lines, BID_FILES))
              .select("bid_uuid", "bid", hour_number("pday", "phour").alias("_bid_hour"),
                      F.col("pday").alias("bid_pday"), F.col("phour").alias("bid_phour"),
                      "pday", "phour").withColumn("batch", F.lit(batch)))
        self._write_hours(ev.select("bid_uuid", "value", "_hour", "pday", "phour", "batch"),
                          "events", ("pday", "phour", "batch"))
        self._write_hours(vb, "bids", ("pday", "phour", "batch"))
        # One pass over the cached micro-batch: the hour spans of its events
        # and bids (the latter also advances the watermark).
        ev_span, bid_span = _spans(ev, vb)
        self._write(self.spark.createDataFrame([(bid_span[1], batch)], MARK_SCHEMA),
                    "marks", ("batch",))
        return ev_span, bid_span

    def process(self, event_lines: DataFrame, impression_lines: DataFrame, batch: int) -> None:
        """Store a batch and emit the pairs it completes and the hours it closes."""
        ev_span, bid_span = self.store(event_lines, impression_lines, batch)
        new_ev = self.events().where(F.col("batch") == batch)
        new_b = self.bids().where(F.col("batch") == batch)
        old_ev = _near(self.events().where(F.col("batch") < batch), "_hour", bid_span,
                       MIN_LAG, MAX_LAG)
        upto_b = _near(self.bids().where(F.col("batch") <= batch), "_bid_hour", ev_span,
                       -MAX_LAG, -MIN_LAG)
        matched = self._pairs(new_ev, upto_b).unionByName(
            self._pairs(old_ev, new_b.select(*upto_b.columns)))
        self._write(matched.withColumn("batch", F.lit(batch)), "out", ("batch",))
        before = self.watermark(batch - 1)
        latest = [h for h in (bid_span[1], before + self.lateness if before is not None else None)
                  if h is not None]
        now = max(latest) - self.lateness if latest else None
        self._close(self._hours_to_close(batch, new_ev, new_b, now, before), batch)

    def flush(self, final_batch: int) -> None:
        """Close every hour still open once the input is exhausted."""
        now = self.watermark(final_batch)
        ev = self.events().where(F.col("batch") <= final_batch)
        still_open = ev if now is None else ev.where(
            (F.col("_hour") > now) & (F.col("pday") >= pday_of(F.lit(now + 1))))
        self._close(sorted(r[0] for r in still_open.select("_hour").distinct().collect()),
                    final_batch)

    # -- helpers -------------------------------------------------------------
    @staticmethod
    def _pairs(ev: DataFrame, bids: DataFrame) -> DataFrame:
        wb = window_bids(bids.select("bid_uuid", "bid", "pday", "phour"))
        j = ev.select("bid_uuid", "value", "_hour", "pday", "phour").join(wb, ["bid_uuid", "_hour"])
        return j.select(F.lit("matched").alias("outcome"),
                        F.concat("value", F.lit(RECORD_SEP), "bid").alias("value"), "pday", "phour")

    def _hours_to_close(self, batch: int, new_ev: DataFrame, new_b: DataFrame,
                        now: int | None, before: int | None) -> list[int]:
        """Closed event hours whose unmatched set this batch may change.

        Those are the hours closing now, and closed hours that receive a
        late event or could be served by a late bid.  Each is one row per
        hour, a handful per batch.  ``now`` and ``before`` are the watermarks
        after this batch and after the previous one.
        """
        if now is None:
            return []
        events = self.events().where(F.col("batch") <= batch)
        if before is None:
            closing = events.where(F.col("_hour") <= now)
        else:
            # Only hours between the two watermarks close now: read just those days.
            closing = events.where((F.col("_hour") > before) & (F.col("_hour") <= now)
                                   & _day_range(before + 1, now))
        closing = closing.select("_hour")
        late_ev = new_ev.where(F.col("_hour") <= now).select("_hour")
        lags = F.explode(F.sequence(F.lit(MIN_LAG), F.lit(MAX_LAG))).alias("_lag")
        served = new_b.select("_bid_hour", lags).select(
            (F.col("_bid_hour") + F.col("_lag")).alias("_hour"))
        late_b = served.where(F.col("_hour") <= now)
        hours = closing.unionByName(late_ev).unionByName(late_b).distinct()
        return sorted(r[0] for r in hours.collect())

    def _close(self, hours: list[int], upto: int) -> None:
        """Rewrite the unmatched folder of each of ``hours`` from the deltas."""
        if not hours:
            return
        lo, hi = hours[0], hours[-1]
        ev = self.events().where(F.col("batch") <= upto).where(
            F.col("_hour").isin(hours) & _day_range(lo, hi))
        bids = self.bids().where(F.col("batch") <= upto).where(
            F.col("_bid_hour").between(lo - MAX_LAG, hi - MIN_LAG)
            & _day_range(lo - MAX_LAG, hi - MIN_LAG))
        keys = window_bids(bids.select("bid_uuid", "bid", "pday", "phour")).select(
            "bid_uuid", "_hour").distinct()
        unmatched = ev.join(keys, ["bid_uuid", "_hour"], "left_anti").select(
            F.lit("unmatched").alias("outcome"), "value", "pday", "phour")
        # One marker row per hour makes every listed hour's folder rewritten,
        # also when none of its events is unmatched any more.
        marks = self.spark.createDataFrame([(h,) for h in hours], "_hour bigint").select(
            F.lit(HOUR_MARK).alias("outcome"), F.lit(None).cast("string").alias("value"),
            pday_of("_hour").alias("pday"),
            F.lpad(F.pmod(F.col("_hour"), F.lit(24)).cast("string"), 2, "0").alias("phour"))
        self._write_hours(unmatched.unionByName(marks), "unmatched", ("pday", "phour"))


def _spans(ev: DataFrame, vb: DataFrame) -> tuple[tuple, tuple]:
    """(min, max) event hour and (min, max) bid hour of one micro-batch."""
    hours = ev.select(F.lit(True).alias("_e"), F.col("_hour").alias("_h")).unionByName(
        vb.select(F.lit(False).alias("_e"), F.col("_bid_hour").alias("_h")))
    r = hours.agg(F.min(F.when(F.col("_e"), F.col("_h"))), F.max(F.when(F.col("_e"), F.col("_h"))),
                  F.min(F.when(~F.col("_e"), F.col("_h"))),
                  F.max(F.when(~F.col("_e"), F.col("_h")))).first()
    return (r[0], r[1]), (r[2], r[3])


def _near(df: DataFrame, hour: str, span: tuple, lo: int, hi: int) -> DataFrame:
    """Rows of ``df`` whose ``hour`` lies within ``span`` widened by ``lo..hi``."""
    if span[0] is None:
        return df.where(F.lit(False))
    first, last = span[0] + lo, span[1] + hi
    return df.where(F.col(hour).between(first, last) & _day_range(first, last))


def _day_range(first: int, last: int):
    """Partition filter on ``pday`` for hour numbers ``first..last``."""
    lo = F.lit(first)
    hi = F.lit(last)
    return (F.col("pday") >= pday_of(lo)) & (F.col("pday") <= pday_of(hi))


def _run_batches(events_stream: DataFrame, impressions_stream: DataFrame, state_root: str,
                 take: Callable[[DataFrame, DataFrame, int], object]) -> int:
    """Give both logs' new lines to ``take`` batch by batch; returns the last batch id, or -1.

    The two streams are unioned (with a side marker) into one query so each
    micro-batch sees the new lines of both logs together.
    """
    both = (events_stream.select(F.lit("e").alias("_log"), "value", "pday", "phour", "file_name")
            .unionByName(impressions_stream.select(F.lit("i").alias("_log"), "value", "pday",
                                                   "phour", "file_name")))
    last = {"batch": -1}

    def each(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.persist()
        try:
            take(batch_df.where(F.col("_log") == "e"), batch_df.where(F.col("_log") == "i"), batch_id)
        finally:
            batch_df.unpersist()
        last["batch"] = max(last["batch"], batch_id)

    query = (both.writeStream.foreachBatch(each).trigger(availableNow=True)
             .option("checkpointLocation", f"{state_root}/_checkpoint").start())
    run_available(query)
    return last["batch"]


def run_streaming_enrich(spark: SparkSession, events_stream: DataFrame,
                         impressions_stream: DataFrame, state_root: str,
                         lateness_hours: int = LATENESS_HOURS) -> EnrichState:
    """Run both log streams to exhaustion through the enrichment state."""
    state = EnrichState(spark, state_root, lateness_hours)
    last = _run_batches(events_stream, impressions_stream, state_root, state.process)
    final = state.events().agg(F.max("batch")).first()[0]
    state.flush(max(last, final if final is not None else -1))
    return state


def streaming_enrich_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich both logs read as streams; returns matched and unmatched lines."""
    from adtide.session import new_run_dir
    from adtide.sources.logs import LOG_SCHEMA
    root = new_run_dir(spark, "stream_enrich")
    ev = stream_table(spark, tables_dir, "event_log", LOG_SCHEMA)
    im = stream_table(spark, tables_dir, "impression_log", LOG_SCHEMA)
    state = run_streaming_enrich(spark, ev, im, root)
    return state.outputs().select("outcome", "value", "pday", "phour")


def match_rates(state: EnrichState) -> DataFrame:
    """Per event hour: events, events with a bid, share; from the state deltas."""
    ev = state.events().groupBy("pday", "phour", "bid_uuid", "_hour").agg(
        F.count(F.lit(1)).alias("m"))
    keys = window_bids(state.bids().select("bid_uuid", "bid", "pday", "phour")).select(
        "bid_uuid", "_hour").distinct().withColumn("_hit", F.lit(True))
    per = ev.join(keys, ["bid_uuid", "_hour"], "left")
    return per.groupBy("pday", "phour").agg(
        F.sum("m").alias("events"),
        F.sum(F.when(F.col("_hit"), F.col("m")).otherwise(0)).alias("matched_events")).select(
        "pday", "phour", "events", "matched_events",
        (F.col("matched_events") / F.col("events")).alias("match_rate"))


def streaming_hourly_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match counts per event hour kept up to date while both logs stream in."""
    from adtide.session import new_run_dir
    from adtide.sources.logs import LOG_SCHEMA
    root = new_run_dir(spark, "stream_match_rate")
    ev = stream_table(spark, tables_dir, "event_log", LOG_SCHEMA)
    im = stream_table(spark, tables_dir, "impression_log", LOG_SCHEMA)
    # Rates need the stored lines only, so no pairs are built.
    state = EnrichState(spark, root)
    _run_batches(ev, im, root, state.store)
    return match_rates(state)


# ---------------------------------------------------------------------------
# DuckDB statements of the final results once both streams are exhausted.

def _logs_sql() -> str:
    from adtide.plans.enrich import LOGS_SQL
    return LOGS_SQL


STREAMING_ENRICH_EVENTS_SQL = _logs_sql() + """SELECT 'matched' AS outcome, value || chr(3) || bid AS value, pday, phour
FROM j WHERE bid IS NOT NULL
UNION ALL
SELECT 'unmatched', value, pday, phour FROM j WHERE bid IS NULL"""

STREAMING_HOURLY_MATCH_RATE_SQL = _logs_sql() + """,
e AS (SELECT row_number() OVER () AS rid, * FROM ev WHERE bid_uuid IS NOT NULL),
p AS (SELECT e.rid, e.pday, e.phour, count(vb.bid) AS n FROM e
      LEFT JOIN vb ON e.bid_uuid = vb.bid_uuid AND vb.bid_hr BETWEEN e.hr - 3 AND e.hr
      GROUP BY e.rid, e.pday, e.phour)
SELECT pday, phour, count(*) AS events, count(*) FILTER (WHERE n > 0) AS matched_events,
       (count(*) FILTER (WHERE n > 0))::DOUBLE / count(*) AS match_rate
FROM p GROUP BY pday, phour"""
