"""Streaming sources for the message log.

With a Kafka connector on the classpath the log is read with
``format("kafka")``; offline, a folder (or file) of Parquet envelopes is read
as a file stream with the same columns.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.schemas import ENVELOPE


def read_log_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka_options: dict[str, str] | None = None,
    topics: list[str] | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """The message log as a streaming DataFrame of envelopes.

    ``kafka_options`` (bootstrap servers, ``subscribe`` or ``assign``,
    ``startingOffsets``) selects the Kafka source; otherwise the folder
    ``path`` is read as a Parquet file stream, limited to file names matching
    ``file_glob`` when given. ``topics`` keeps only those topics (for files;
    Kafka subscribes to them).
    """
    if kafka_options is not None:
        opts = {"startingOffsets": "earliest", **kafka_options}
        if topics and "subscribe" not in opts and "assign" not in opts:
            opts["subscribe"] = ",".join(topics)
        return spark.readStream.format("kafka").options(**opts).load().select(*ENVELOPE.fieldNames())
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    df = reader.parquet(path)
    if topics:
        df = df.filter(F.col("topic").isin(topics))
    return df


def starting_offsets_json(positions: list[tuple[str, int, int]], partitions: dict[str, list[int]]) -> str:
    """Kafka ``startingOffsets`` for resuming: saved positions, earliest (-2) elsewhere.

    ``positions`` are (topic, partition, next offset); ``partitions`` lists
    every partition of each topic to read.
    """
    saved = {(t, p): o for t, p, o in positions}
    spec: dict[str, dict[str, int]] = {}
    for topic, parts in partitions.items():
        spec[topic] = {str(p): int(saved.get((topic, p), -2)) for p in parts}
    return json.dumps(spec)


def from_positions(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep records at or after their partition's saved position (inclusive start).

    ``positions`` has (topic, partition, position); partitions without one are
    read from their earliest record. The positions table has one row per
    partition.
    """
    pos = positions.select(
        F.col("topic").alias("_pt"), F.col("partition").alias("_pp"), F.col("position").alias("_pos")
    )
    joined = log.join(pos, (log["topic"] == pos["_pt"]) & (log["partition"] == pos["_pp"]), "left")
    return joined.filter(F.col("offset") >= F.coalesce(F.col("_pos"), F.lit(0))).drop("_pt", "_pp", "_pos")

