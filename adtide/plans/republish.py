"""Publish after a rerun: only lines that consumers have not received yet.

A rerun of the enrichment yields mostly the lines of the run before it.  The
record of sent lines holds, for each, the SHA-256 digest of its bytes and how
often it was sent.  A line that now exists ``n`` times and was sent ``s``
times gives ``max(n - s, 0)`` messages.

The messages are written down before they are sent and recorded after that.
A run that stops in between leaves its batch, and the next run sends this
batch again before it looks for more, since nobody knows how much of it
arrived.  Consumers may so get a line twice after a failure, but never miss one.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.operators.copies import numbered_copies
from adtide.plans import tables as tb
from adtide.plans.enrich import LOGS_SQL, append_bid
from adtide.plans.publish import TOPIC, deliver, read_outbox
from adtide.session import new_run_dir
from adtide.sinks.messages import build_messages

SENT_SCHEMA = "digest binary, times long, batch string"


def line_digest(value: Column | str = "value") -> Column:
    return F.unhex(F.sha2(value, 256))


def _parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet folder, empty as long as nothing was written to it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def record_sent(lines: DataFrame, record: str, batch: str) -> None:
    """Add ``value`` lines to the record as sent in ``batch``."""
    (lines.groupBy(line_digest().alias("digest")).agg(F.count(F.lit(1)).alias("times"))
     .withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{record}/sent"))


def unsent_lines(lines: DataFrame, sent: DataFrame) -> DataFrame:
    """``value`` lines beyond the copies that ``sent`` (``digest, times``) counts.

    Repeats are counted before the shuffle; of the record only digests move.
    """
    now = lines.groupBy(line_digest().alias("digest")).agg(F.first("value").alias("value"), F.count(F.lit(1)).alias("_now"))
    before = sent.groupBy("digest").agg(F.sum("times").alias("_before"))
    left = F.col("_now") - F.coalesce("_before", F.lit(0))
    return numbered_copies(now.join(before, "digest", "left"), left, "_copy").select("value")


def _pending(spark: SparkSession, record: str) -> list[str]:
    """Batches written down but not recorded as sent."""
    done = {r.batch for r in _parquet(spark, f"{record}/done", "batch string").collect()}
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{record}/batches/*/_SUCCESS")
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder) or []
    return sorted({f.getPath().getParent().getName() for f in found} - done)


def publish_unsent(lines: DataFrame, record: str, topic: str = TOPIC, brokers: str | None = None,
                   outbox: str | None = None) -> list[str]:
    """Send the lines that ``record`` does not hold yet, and record them; returns the batches sent.

    ``record`` is a folder that lasts from run to run; one run at a time may use it.
    """
    spark = lines.sparkSession

    def send(batch: str) -> None:
        messages = read_outbox(spark, f"{record}/batches/{batch}")
        deliver(messages, brokers, outbox)
        known = _parquet(spark, f"{record}/sent", SENT_SCHEMA).where(F.col("batch") == batch)
        if known.isEmpty():
            record_sent(messages, record, batch)
        spark.createDataFrame([(batch,)], "batch string").write.mode("append").parquet(f"{record}/done")

    pending = _pending(spark, record)
    for batch in pending:
        send(batch)
    fresh = uuid.uuid4().hex
    messages = build_messages(unsent_lines(lines, _parquet(spark, f"{record}/sent", SENT_SCHEMA)), topic)
    messages.write.parquet(f"{record}/batches/{fresh}")
    send(fresh)
    return [*pending, fresh]


def republish_after_rerun(spark: SparkSession, tables_dir: str, topic: str = TOPIC, brokers: str | None = None,
                          record: str | None = None) -> DataFrame:
    """Enrich all hours anew and send the matched lines that the earlier run had not produced.

    Without a ``record`` folder one is made from the earlier run's output.
    Returns the messages sent.
    """
    if record is None:
        record = new_run_dir(spark, "republish")
        earlier = tb.table(spark, tables_dir, "enriched_prev").where(F.col("outcome") == "matched")
        record_sent(earlier, record, "earlier run")
    outbox = None if brokers else new_run_dir(spark, "outbox")
    sent = publish_unsent(append_bid(spark, tables_dir), record, topic, brokers, outbox)
    return read_outbox(spark, [f"{record}/batches/{batch}" for batch in sent])


# DuckDB statement of what the query returns.
REPUBLISH_AFTER_RERUN_SQL = LOGS_SQL + """,
n AS (SELECT value || chr(3) || bid AS value, count(*) AS now FROM j WHERE bid IS NOT NULL GROUP BY 1),
s AS (SELECT value, count(*) AS before FROM enriched_prev WHERE outcome = 'matched' GROUP BY 1)
SELECT 'vcvr' AS topic, n.value FROM n LEFT JOIN s USING (value), range(n.now - coalesce(s.before, 0))"""
