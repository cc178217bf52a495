"""Batch readers for the library's tables.

Every reader passes an explicit schema, so Parquet footers are not merged and
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackflow import schemas
from trackflow.session import path_exists, table_path


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log: one row per Kafka-shaped record (the envelope)."""
    return _read(spark, table_path(data_dir, "message_log"), schemas.ENVELOPE)


def read_legacy_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive an older job wrote, with offsets and partition as text."""
    return _read(spark, table_path(data_dir, "legacy_archive"), schemas.LEGACY_ARCHIVE)


def read_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets committed by consumer groups, in commit-time order."""
    return _read(spark, table_path(data_dir, "consumer_commits"), schemas.CONSUMER_COMMITS)


def read_trace_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed trace files, one row per file with its raw body."""
    return _read(spark, table_path(data_dir, "trace_files"), schemas.TRACE_FILES)


def read_trace_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which device and protocol each trace file belongs to."""
    return _read(spark, table_path(data_dir, "trace_manifest"), schemas.TRACE_MANIFEST)


def read_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protocol routing table: protocol -> topic and listener port."""
    return _read(spark, table_path(data_dir, "protocol_routes"), schemas.PROTOCOL_ROUTES)


def read_archive(spark: SparkSession, path: str, schema=schemas.ARCHIVE) -> DataFrame:
    """Scan an archive folder partitioned by topic and kafkaPartition.

    A missing or empty archive yields an empty DataFrame with the schema: it
    means "no position". Any other failure to read it propagates.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
