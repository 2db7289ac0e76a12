"""Sinks: JSON messages to a Kafka topic or to files.

Messages are keyless unless a key column is given. Kafka writes are
at-least-once; file writes of a micro-batch overwrite that batch's folder,
so a replayed batch is written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kafka_sink_options(servers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def publish_messages(messages: DataFrame, brokers: str | None = None, topic: str | None = None,
                     path: str | None = None, key: str | None = None) -> None:
    """Write the ``message`` column to ``topic`` (when brokers are given) or to
    JSON-lines files under ``path``."""
    if brokers:
        if not topic:
            raise ValueError("a topic is needed to publish to Kafka")
        cols = [F.col("message").alias("value")]
        if key:
            cols.append(F.col(key).cast("string").alias("key"))
        messages.select(*cols).write.format("kafka").options(
            **kafka_sink_options(brokers, topic)).save()
    elif path:
        messages.select("message").write.mode("overwrite").text(path)
    else:
        raise ValueError("give brokers and a topic, or a path")
