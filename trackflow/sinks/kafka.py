"""Publishing records to Kafka topics (when a Kafka connector is on the classpath)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_to_kafka(records: DataFrame, options: dict[str, str]) -> None:
    """Append records with ``topic``, ``key`` and ``value`` columns to their Kafka topics.

    ``options`` carries at least ``kafka.bootstrap.servers``. Records without a
    key are spread over the topic's partitions by the producer.
    """
    records.select("topic", "key", "value").write.format("kafka").options(**options).save()


def stream_to_kafka(records: DataFrame, options: dict[str, str], checkpoint: str):
    """The streaming form of ``publish_to_kafka``; returns the started query."""
    return (
        records.select("topic", "key", "value")
        .writeStream.format("kafka")
        .options(**options)
        .option("checkpointLocation", checkpoint)
        .start()
    )
