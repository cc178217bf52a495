"""The job's individual steps, each runnable on its own over the whole tables.

Every function here takes (spark, data_dir) and returns the output of one step
of the connected-devices job (scan, decode, filter, stamp, route, encode,
lineage, deduplicate, flag, count, total, publish, archive, commit), so a
step can be inspected or reused without running the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.defaults import DEFAULT_TOPIC
from trackflow.functions.columns import batch_time
from trackflow.functions.decode import decode_values
from trackflow.functions.encode import encode_reading
from trackflow.operators import presence as P
from trackflow.operators.lineage import attach_lineage, offset_high_water
from trackflow.plans.archive import ARCHIVE_ROWS_SQL, archive_log_batch, resume_positions
from trackflow.plans.presence import BATCH_GAPS_SQL, CONNECTED_DEVICES_SQL, DEVICE_ARRIVALS_SQL
from trackflow.plans.readings import load_readings, load_rejects, readings_cte
from trackflow.plans.streams import CONNECTED_DEVICES_STREAM_SQL, log_stream, run_archive, run_connected_devices
from trackflow.plans.traces import load_traces, stamp_and_route, trace_backfill_publish
from trackflow.schemas import ENVELOPE, LEGACY_ARCHIVE
from trackflow.session import run_folder, table_path
from trackflow.sources.tables import (
    read_archive,
    read_message_log,
    read_routes,
    read_trace_files,
    read_trace_manifest,
)
from trackflow.streaming.connected_devices import totals_rows
from trackflow.streaming.source import from_positions

# Deduplicated micro-batches: one reading per (batch_time, id) (DuckDB SQL).
BATCH_DEDUP_SQL = readings_cte(
    f", {BATCH_GAPS_SQL.strip()}\n"
    'SELECT batch_time, id, topic, "partition", "offset", protocol FROM deduped'
)

# New devices per (batch_time, protocol) (DuckDB SQL).
PROTOCOL_COUNT_SQL = readings_cte(
    f", {BATCH_GAPS_SQL.strip()}\n"
    "SELECT batch_time, protocol, count(*) AS n FROM gaps WHERE gap IS NULL OR gap > 3600 GROUP BY ALL"
)

# Next offset to read per partition of the legacy archive (DuckDB SQL).
OFFSET_HIGH_WATER_SQL = """
SELECT topic, CAST(kafkaPartition AS INTEGER) AS kafkaPartition, max(CAST(untilOffset AS BIGINT)) AS untilOffset
FROM legacy_archive GROUP BY ALL
"""

# Readings with their micro-batch (DuckDB SQL).
MICRO_BATCH_SQL = readings_cte(
    'SELECT id, protocol, topic, "partition", "offset", "timestamp",\n'
    '       epoch_us("timestamp") // 5000000 * 5 AS batch_time FROM readings'
)

# Seen flag of every deduplicated batch of a device (DuckDB SQL).
DEVICE_SEEN_FLAG_SQL = readings_cte(
    f", {BATCH_GAPS_SQL.strip()}\n"
    'SELECT batch_time, id, protocol, topic, "partition", "offset",\n'
    "       NOT (gap IS NULL OR gap > 3600) AS seen FROM gaps"
)

# Log records at or after the legacy archive's position (DuckDB SQL).
SCAN_FROM_OFFSETS_SQL = """
WITH pos AS (
  SELECT topic, CAST(kafkaPartition AS INTEGER) AS "partition", max(CAST(untilOffset AS BIGINT)) AS position
  FROM legacy_archive GROUP BY ALL
)
SELECT m.* FROM message_log m LEFT JOIN pos USING (topic, "partition")
WHERE m."offset" >= COALESCE(pos.position, 0)
"""

ARCHIVE_PROJECT_SQL = ARCHIVE_ROWS_SQL
NEW_DEVICE_FILTER_SQL = DEVICE_ARRIVALS_SQL
PROTOCOL_RUNNING_TOTAL_SQL = CONNECTED_DEVICES_SQL
TOTALS_PROJECT_SQL = CONNECTED_DEVICES_STREAM_SQL


def stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the log as a stream from the earliest offset and land every envelope.

    The stream is consumed with ``availableNow`` into a Parquet folder
    partitioned by topic, which is returned read back.
    """
    out = run_folder(spark, "stream-scan")
    stream = log_stream(spark, data_dir)
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{out}/landed")
        .option("checkpointLocation", f"{out}/checkpoint")
        .partitionBy("topic")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(ENVELOPE).parquet(f"{out}/landed").select(*ENVELOPE.fieldNames())


def scan_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records at or after each partition's position in the existing archive (inclusive start)."""
    positions = resume_positions(read_archive(spark, table_path(data_dir, "legacy_archive"), LEGACY_ARCHIVE))
    return from_positions(read_message_log(spark, data_dir), positions)


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The existing archive read with its explicit schema (empty when absent)."""
    return read_archive(spark, table_path(data_dir, "legacy_archive"), LEGACY_ARCHIVE)


def reading_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: records that are not readings, with their position, value and reason."""
    return load_rejects(spark, data_dir)


def identity_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace readings stamped with their file's device and protocol from the manifest."""
    elements = load_traces(read_trace_files(spark, data_dir))
    return stamp_and_route(elements, read_trace_manifest(spark, data_dir), read_routes(spark, data_dir)).drop("topic")


def topic_route(spark: SparkSession, data_dir: str, default_topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every accepted reading with the topic its protocol routes to (default topic otherwise)."""
    routes = read_routes(spark, data_dir).select(F.col("protocol").alias("_rp"), F.col("topic").alias("_rt"))
    readings = load_readings(spark, data_dir).drop("metaData")
    routed = readings.join(routes, readings["protocol"] == routes["_rp"], "left")
    return routed.withColumn("routed_topic", F.coalesce("_rt", F.lit(default_topic))).drop("_rp", "_rt")


def reading_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted readings encoded back to JSON values, keyed by their record position."""
    r = load_readings(spark, data_dir)
    return r.select(
        "topic", "partition", "offset",
        encode_reading(r["id"], r["lat"], r["lon"], r["speed"], r["protocol"], r["fuel"], r["metaData"]).alias("value"),
    )


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stamped trace readings to their topics (a log folder partitioned by topic)."""
    return trace_backfill_publish(spark, data_dir)


def lineage_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted readings whose metaData is replaced by their batch's lineage map.

    The map holds topic, kafkaPartition, fromOffset and untilOffset as text;
    the range covers all records of the partition's 5 s batch.
    """
    decoded = decode_values(read_message_log(spark, data_dir)).withColumn(
        "batch_time", batch_time("timestamp", 5)
    )
    with_range = attach_lineage(decoded).filter(F.col("reject_reason").isNull())
    lineage = F.create_map(
        F.lit("topic"), F.col("topic"),
        F.lit("kafkaPartition"), F.col("partition").cast("string"),
        F.lit("fromOffset"), F.col("fromOffset").cast("string"),
        F.lit("untilOffset"), F.col("untilOffset").cast("string"),
    )
    return with_range.select(
        "id", "lat", "lon", "speed", "protocol", "fuel", lineage.alias("metaData"),
        "topic", "partition", "offset", "timestamp",
    )


def archive_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows of the whole log in one batch: accepted readings with batch lineage."""
    return archive_log_batch(read_message_log(spark, data_dir))


def archive_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log to a partitioned archive with the stream job; the archive read back."""
    return run_archive(spark, data_dir).read_archive_by_batch()


def micro_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted readings with their 5 s micro-batch (batch_time in epoch seconds)."""
    return P.with_batch_time(
        load_readings(spark, data_dir).select("id", "protocol", "topic", "partition", "offset", "timestamp")
    )


def batch_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per (batch_time, id): the one at the lowest (topic, partition, offset)."""
    return P.first_reading_per_batch(load_readings(spark, data_dir))


def device_seen_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deduplicated batch of a device, flagged seen when the device was already present."""
    flagged = P.flag_new_devices(P.first_reading_per_batch(load_readings(spark, data_dir)))
    return flagged.select(
        "batch_time", "id", "protocol", "topic", "partition", "offset", (~F.col("is_new")).alias("seen")
    )


def new_device_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches in which a device is new (the seen flag is false)."""
    return P.device_arrivals(load_readings(spark, data_dir))


def protocol_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """New devices per (batch_time, protocol)."""
    return P.count_arrivals(P.device_arrivals(load_readings(spark, data_dir)))


def protocol_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of new devices per protocol, restarting after the protocol timeout."""
    return P.running_totals(load_readings(spark, data_dir))


def totals_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals-table rows (deterministic id, protocol, total, written_at, expires_at) from the batch totals."""
    return totals_rows(P.running_totals(load_readings(spark, data_dir)))


def totals_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append expiring totals rows with the stream job; the totals table read back."""
    return run_connected_devices(spark, data_dir).read_totals()


def offset_high_water_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next offset per partition of the existing archive: its numeric maximum untilOffset."""
    return offset_high_water(read_archive(spark, table_path(data_dir, "legacy_archive"), LEGACY_ARCHIVE))


# The next offset after the last record of each partition (DuckDB SQL).
PROGRESS_COMMIT_SQL = 'SELECT topic, "partition", max("offset") + 1 AS next_offset FROM message_log GROUP BY ALL'


def progress_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next offset of each partition after all that the stream job has consumed, rejected records included."""
    consumed = run_archive(spark, data_dir).read_ledger().groupBy("topic", "partition")
    return consumed.agg(F.max("until_offset").alias("next_offset"))


def connected_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job (archive, quarantine, arrivals and totals from one input); the totals table."""
    return run_connected_devices(spark, data_dir).read_totals()
