"""Batch lineage of archived readings: the offset range of their micro-batch.

Every archived reading carries the half-open range [fromOffset, untilOffset)
of offsets that its micro-batch read from its partition: the smallest and the
largest offset + 1 among all records of the same topic, partition and
batch_time, rejected records included. The range is a window aggregate over
(topic, partition, batch_time), so it needs one shuffle on those keys and no
join; a group holds one partition's records of one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.schemas import ARCHIVE_COLUMNS


def attach_lineage(records: DataFrame) -> DataFrame:
    """Add ``fromOffset`` and ``untilOffset`` to records with topic, partition, offset, batch_time."""
    group = Window.partitionBy("topic", "partition", "batch_time")
    return records.withColumns(
        {
            "fromOffset": F.min("offset").over(group),
            "untilOffset": F.max("offset").over(group) + F.lit(1),
        }
    )


def archive_project(with_lineage: DataFrame) -> DataFrame:
    """The archive's columns from accepted readings that carry lineage."""
    return with_lineage.select(
        "lat", "lon", "fuel", "speed", "fromOffset", "untilOffset",
        F.col("partition").alias("kafkaPartition"), "topic", "id", "protocol", "offset", "timestamp",
    ).select(*ARCHIVE_COLUMNS)


def archive_rows(records: DataFrame, accepted_col: str = "accepted") -> DataFrame:
    """Archive rows for the accepted records; lineage counts every record."""
    return archive_project(attach_lineage(records).filter(F.col(accepted_col)))


def offset_high_water(archive: DataFrame) -> DataFrame:
    """Next offset to read per (topic, kafkaPartition): the numeric maximum of untilOffset.

    Accepts offsets stored as text (an older archive) or as integers; text is
    cast before the maximum, so "100" ranks above "99". Text that is not a
    number is ignored rather than failing the job.
    """
    return archive.groupBy(
        "topic", F.col("kafkaPartition").try_cast("int").alias("kafkaPartition")
    ).agg(F.max(F.col("untilOffset").try_cast("long")).alias("untilOffset"))


def exact_rows(archive: DataFrame) -> DataFrame:
    """One row per (topic, kafkaPartition, offset) of an at-least-once archive.

    Copies of a record are identical, so any copy serves; the deduplication is
    a partial aggregation keyed by the record position.
    """
    return archive.dropDuplicates(["topic", "kafkaPartition", "offset"]).select(*ARCHIVE_COLUMNS)
