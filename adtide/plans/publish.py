"""Publishing: every line of an hour's text partition becomes one message.

Messages are keyless strings.  With brokers given they go to Kafka with
leader-only acknowledgement from at most 50 concurrent producers;
otherwise they are appended to an outbox folder that a relay forwards.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession

from adtide.functions.hours import ptime_of
from adtide.plans import tables as tb
from adtide.session import new_run_dir
from adtide.sinks.messages import MAX_SENDERS, build_messages, send_messages, write_outbox
from adtide.sources.logs import read_written_lines, scan_text_partition

TOPIC = "vcvr"
DEFAULT_HOUR = "2026030101"


def deliver(messages: DataFrame, brokers: str | None = None, outbox: str | None = None,
            max_senders: int = MAX_SENDERS) -> None:
    """Send to Kafka when ``brokers`` is given, else append to ``outbox``."""
    if brokers:
        send_messages(messages, brokers, max_senders=max_senders)
    elif outbox:
        write_outbox(messages, outbox, max_senders)
    else:
        raise ValueError("give brokers or an outbox folder")


def publish_lines(lines: DataFrame, topic: str = TOPIC, brokers: str | None = None,
                  outbox: str | None = None) -> DataFrame:
    """Publish ``value`` lines and return the messages handed to the sink."""
    messages = build_messages(lines, topic)
    deliver(messages, brokers, outbox)
    return messages


def read_outbox(spark: SparkSession, outbox: str | list[str]) -> DataFrame:
    return spark.read.schema("topic string, value string").parquet(*([outbox] if isinstance(outbox, str) else outbox))


def publish_hour(spark: SparkSession, tables_dir: str, hour: str = DEFAULT_HOUR,
                 topic: str = TOPIC, brokers: str | None = None) -> DataFrame:
    """Publish every line of one hour, whatever file held it."""
    lines = scan_text_partition(tb.event_log(spark, tables_dir), hour)
    outbox = None if brokers else new_run_dir(spark, "outbox")
    messages = publish_lines(lines, topic, brokers, outbox)
    return read_outbox(spark, outbox) if outbox else messages


def sink_kafka(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    """The message rows for all enriched lines (built, not sent)."""
    from adtide.plans.enrich import append_bid
    return build_messages(append_bid(spark, tables_dir), topic)


def enrich_and_publish_hour(spark: SparkSession, tables_dir: str, hour: str = DEFAULT_HOUR,
                            topic: str = TOPIC, brokers: str | None = None,
                            root: str | None = None, history: str | None = None) -> DataFrame:
    """Enrich one hour, then publish its matched lines if enrichment succeeded.

    Both outcomes are appended to the run history in folder ``history``, where
    later runs and backlog reports find them; outputs go below ``root``.
    Either is a fresh folder when not given.  If enrichment fails, the cause
    is logged, nothing is sent and the result is empty.
    """
    from adtide.plans.enrich import run_enrich
    from adtide.plans.runs import FAILED, SUCCEEDED, record_runs
    base = root or new_run_dir(spark, "enrich_publish")
    m, u, r = f"{base}/matched", f"{base}/unmatched", f"{base}/rejected"
    history = history or f"{base}/job_runs"
    outbox = None if brokers else f"{base}/outbox"
    t0 = _dt.datetime.now().replace(microsecond=0)
    try:
        run_enrich(tb.event_log(spark, tables_dir), tb.impression_log(spark, tables_dir),
                   hour, hour, m, u, r)
    except Exception:
        logging.getLogger(__name__).exception("enriching hour %s failed", hour)
        record_runs(spark, history, "enrich", [(hour, FAILED, t0, _now())])
        return spark.createDataFrame([], "topic string, value string")
    record_runs(spark, history, "enrich", [(hour, SUCCEEDED, t0, _now())])
    t1 = _now()
    lines = read_written_lines(spark, m).where(ptime_of("pday", "phour") == hour)
    try:
        messages = publish_lines(lines, topic, brokers, outbox)
    except Exception:
        record_runs(spark, history, "publish", [(hour, FAILED, t1, _now())])
        raise
    record_runs(spark, history, "publish", [(hour, SUCCEEDED, t1, _now())])
    return read_outbox(spark, outbox) if outbox else messages


def _now() -> _dt.datetime:
    return _dt.datetime.now().replace(microsecond=0)


# ---------------------------------------------------------------------------
# DuckDB statements stating what the queries above return.

def _logs_sql() -> str:
    from adtide.plans.enrich import LOGS_SQL
    return LOGS_SQL


PUBLISH_HOUR_SQL = """SELECT 'vcvr' AS topic, value FROM event_log
WHERE pday = '20260301' AND phour = '01'"""

SINK_KAFKA_SQL = _logs_sql() + (
    "SELECT 'vcvr' AS topic, value || chr(3) || bid AS value FROM j WHERE bid IS NOT NULL")

ENRICH_AND_PUBLISH_HOUR_SQL = _logs_sql() + """SELECT 'vcvr' AS topic, value || chr(3) || bid AS value
FROM j WHERE bid IS NOT NULL AND pday = '20260301' AND phour = '01'"""
