"""Lines as keyless string messages for a topic.

``build_messages`` is the part every caller can check; ``send_messages``
hands the rows to Spark's Kafka sink with leader-only acknowledgement and a
bounded number of concurrent producers.  Delivery is at least once: a task
retry may send a message again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SENDERS = 50


def build_messages(lines: DataFrame, topic: str) -> DataFrame:
    """One message per line: ``topic, value``, no key."""
    return lines.select(F.lit(topic).alias("topic"), F.col("value").cast("string"))


def send_messages(messages: DataFrame, brokers: str, topic: str | None = None,
                  max_senders: int = MAX_SENDERS, acks: str = "1") -> None:
    """Send ``messages`` (``topic``/``value`` columns) to Kafka.

    ``coalesce`` caps the number of concurrent producers without a shuffle.
    Requires the ``spark-sql-kafka`` package on the classpath.
    """
    writer = (messages.select("topic", "value").coalesce(max_senders).write.format("kafka")
              .option("kafka.bootstrap.servers", brokers).option("kafka.acks", acks))
    if topic:
        writer = writer.option("topic", topic)
    writer.save()


def write_outbox(messages: DataFrame, root: str, max_senders: int = MAX_SENDERS) -> None:
    """Append messages to an outbox folder (Parquet) instead of a broker.

    Used where no broker is configured; a relay can forward the folder.
    """
    messages.select("topic", "value").coalesce(max_senders).write.mode("append").parquet(root)
