"""Publishing activities to a topic.

With the Kafka connector on the classpath, messages go to the broker with
``acks=all``; the Kafka sink fails the job when a send fails.  Without it (an
offline run), the same ``key, value, topic`` rows are written to a folder of
Parquet files that the envelope file stream reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.retries": "2147483647",
}


def kafka_publish(messages: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Send ``key, value[, topic]`` rows to Kafka, acknowledged by all replicas."""
    writer = messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in KAFKA_PRODUCER_OPTIONS.items():
        writer = writer.option(k, v)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()


def file_publish(messages: DataFrame, path: str) -> None:
    """Offline stand-in for the broker: append the message rows as Parquet files."""
    messages.write.mode("append").parquet(path)
