"""Forward log lines to the message topic as they arrive.

With brokers, Spark's Kafka sink sends keyless values with leader-only
acknowledgement.  Without, each micro-batch is written to
``outbox/batch=<id>``; a replayed batch overwrites its own folder, so the
outbox holds every input line exactly once even when delivery is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.sinks.messages import build_messages
from adtide.sources.logs import LOG_SCHEMA
from adtide.streaming.sources import run_available, stream_table

TOPIC = "vcvr"


def run_streaming_publish(lines: DataFrame, checkpoint: str, topic: str = TOPIC,
                          brokers: str | None = None, outbox: str | None = None):
    messages = build_messages(lines, topic)
    if brokers:
        writer = (messages.writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", brokers).option("kafka.acks", "1"))
    else:
        def each(batch_df: DataFrame, batch_id: int) -> None:
            (batch_df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(outbox))
        writer = messages.writeStream.foreachBatch(each)
    query = (writer.trigger(availableNow=True).option("checkpointLocation", checkpoint).start())
    run_available(query)


def streaming_publish_events(spark: SparkSession, tables_dir: str, topic: str = TOPIC) -> DataFrame:
    """Stream every event log line to the topic; return the outbox contents."""
    from adtide.session import new_run_dir
    root = new_run_dir(spark, "stream_publish")
    lines = stream_table(spark, tables_dir, "event_log", LOG_SCHEMA)
    run_streaming_publish(lines, f"{root}/_checkpoint", topic, outbox=f"{root}/outbox")
    return spark.read.parquet(f"{root}/outbox").select("topic", "value")


# DuckDB statement of what the stream delivers once its input is exhausted.
STREAMING_PUBLISH_EVENTS_SQL = "SELECT 'vcvr' AS topic, value FROM event_log"
