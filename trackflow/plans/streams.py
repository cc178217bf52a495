"""Stream jobs over the message log, run as a bounded replay of the whole table.

Each query runs its job in a fresh folder under the shared checkpoint root:
the log is read as a file stream of envelopes (a Kafka source takes its place
in production). Some land it in several deliveries, to restart the job or read its
tables in between. The query returns the job's output table read back.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.defaults import TOTALS_TTL_S
from trackflow.functions.columns import utc_date
from trackflow.operators.lineage import exact_rows
from trackflow.plans.presence import CONNECTED_DEVICES_SQL, DEVICE_ARRIVALS_SQL
from trackflow.schemas import ARCHIVE_COLUMNS, ENVELOPE
from trackflow.session import is_directory, replay_partitions, run_folder, table_path, written_table
from trackflow.sources.tables import read_message_log, read_routes, read_trace_files, read_trace_manifest
from trackflow.streaming.archiver import TRIGGERS_PER_RUN, LogArchiver
from trackflow.streaming.connected_devices import ConnectedDevicesJob
from trackflow.streaming.hourly import HourlyDevicesJob
from trackflow.streaming.source import from_positions, read_log_stream
from trackflow.streaming.trace_publisher import TracePublisher

DAY_S = 24 * 3600


def log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log of ``data_dir`` as a file stream of envelopes.

    A log stored as a folder of files is streamed as that folder; a log stored
    as one file is streamed from its parent folder, limited to that file name.
    """
    path = table_path(data_dir, "message_log")
    if is_directory(spark, path):
        return read_log_stream(spark, path=path)
    return read_log_stream(spark, path=data_dir, file_glob="message_log.parquet")


def replay_job(spark: SparkSession, name: str, lateness_s: int = DAY_S) -> ConnectedDevicesJob:
    """A connected-devices job in a fresh folder, for a log that ends."""
    return ConnectedDevicesJob(spark, run_folder(spark, name), lateness_s, state_partitions=replay_partitions(spark))


def run_connected_devices(spark: SparkSession, data_dir: str, lateness_s: int = DAY_S) -> ConnectedDevicesJob:
    """Run the connected-devices stream job over the whole message log of ``data_dir``."""
    job = replay_job(spark, "connected-devices-stream", lateness_s)
    job.run_to_end(log_stream(spark, data_dir))
    return job


def run_archive(spark: SparkSession, data_dir: str) -> LogArchiver:
    """Stream the whole message log of ``data_dir`` into a new archive."""
    archiver = LogArchiver(spark, run_folder(spark, "archive-stream"))
    archiver.start(log_stream(spark, data_dir)).awaitTermination()
    return archiver


def connected_devices_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stream job; returns the expiring totals table it wrote."""
    return run_connected_devices(spark, data_dir).read_totals()


def connected_devices_event_time_stream(spark: SparkSession, data_dir: str, lateness_s: int = 600) -> DataFrame:
    """The stream job with a short allowed lateness (10 minutes by default).

    Records behind the watermark are still archived, but left out of the
    totals; the result shows what a tight watermark costs against the exact
    totals.
    """
    return run_connected_devices(spark, data_dir, lateness_s=lateness_s).read_totals()


def device_arrivals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device arrival, written in the trigger that sees it."""
    job = replay_job(spark, "device-arrivals-stream")
    job.start_arrivals(log_stream(spark, data_dir)).awaitTermination()
    return job.read_arrivals()


def archive_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the typed archive with batch lineage; one row per archived record."""
    return run_archive(spark, data_dir).read_archive_by_batch()


def archive_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per source record, also from an archive whose writer repeated some."""
    return exact_rows(run_archive(spark, data_dir).read_archive_by_batch())


def archive_partition_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes that a reader of the archive reads per partition, to decide when to compact."""
    return run_archive(spark, data_dir).partition_files()


def deliveries(log: DataFrame, parts: int) -> DataFrame:
    """Cut every partition's offsets into ``parts`` even ranges: the log with the range's number, ``delivery``."""
    ends = log.groupBy("topic", "partition").agg(F.min("offset").alias("_first"), (F.max("offset") + 1).alias("_end"))
    share = (F.col("offset") - F.col("_first")) * parts / (F.col("_end") - F.col("_first"))
    return log.join(ends, ["topic", "partition"]).withColumn("delivery", F.floor(share).cast("int")).select(*log.columns, "delivery")


def land(rows: DataFrame, folder: str) -> None:
    """Add records to the folder that a stream reads."""
    rows.select(*ENVELOPE.fieldNames()).write.mode("append").parquet(folder)


def consumed_offset_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in four deliveries, with a restart after each; returns what every trigger consumed."""
    job = replay_job(spark, "offset-ledger")
    landed = f"{job.out}/landed"
    parts = deliveries(read_message_log(spark, data_dir), 4)
    for part in range(4):
        land(parts.filter(F.col("delivery") == part), landed)
        job.run_to_end(read_log_stream(spark, path=landed))
    return job.archiver.read_ledger()


def archive_stream_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log in two runs, the second without the first one's checkpoint.

    The second run starts each partition at the position that the archive itself holds.
    """
    out = run_folder(spark, "archive-failover")
    parts = deliveries(read_message_log(spark, data_dir), 4)
    first = LogArchiver(spark, out, run=1)
    for part in range(2):
        land(parts.filter(F.col("delivery") == part), f"{out}/landed")
        first.start(read_log_stream(spark, path=f"{out}/landed")).awaitTermination()
    positions = written_table(first.positions(), "archive-positions")
    land(parts.filter(F.col("delivery") >= 2), f"{out}/landed")
    second = LogArchiver(spark, out, run=2)
    second.start(from_positions(read_log_stream(spark, path=f"{out}/landed"), positions)).awaitTermination()
    run = F.floor(F.col("trigger_id") / TRIGGERS_PER_RUN).cast("int").alias("run")
    return second.read_archive().select(*ARCHIVE_COLUMNS, run)


def live_totals_during_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed the running job one day of records at a time and read the totals table in between.

    ``readable_after`` is the day after whose delivery a total could first be read.
    """
    log = read_message_log(spark, data_dir).withColumn("day", utc_date("timestamp"))
    job = replay_job(spark, "live-totals")
    landed = f"{job.out}/landed"
    land(log.limit(0), landed)
    query = job.start_totals(read_log_stream(spark, path=landed), trigger={"processingTime": "0 seconds"})
    seen = None
    try:
        for row in log.select("day").distinct().orderBy("day").collect():
            land(log.filter(F.col("day") == row.day), landed)
            query.processAllAvailable()
            now = written_table(job.read_totals().withColumn("readable_after", F.lit(row.day)), "live-totals-seen")
            seen = now if seen is None else seen.union(now)
    finally:
        query.stop()
    first = (seen if seen is not None else job.read_totals().withColumn("readable_after", F.lit(None).cast("date"))).groupBy("id").agg(F.min("readable_after").alias("readable_after"))
    return job.read_totals().join(first, "id").select("protocol", "total", "written_at", "expires_at", "readable_after")


def live_totals_as_of(totals: DataFrame, as_of=None) -> DataFrame:
    """Totals rows alive at ``as_of``: written_at <= as_of < expires_at.

    ``as_of`` is a timestamp (or a column); the default is the latest written_at.
    """
    if as_of is None:
        as_of = totals.agg(F.max("written_at")).first()[0]
        if as_of is None:
            return totals.limit(0)
    t = F.lit(as_of) if not isinstance(as_of, F.Column) else as_of
    return totals.filter((F.col("written_at") <= t) & (t < F.col("expires_at")))


def live_totals(spark: SparkSession, data_dir: str, as_of: str | datetime | None = None) -> DataFrame:
    """Every totals row alive at ``as_of``, a timestamp; by default the latest write of the totals table."""
    at = None if as_of is None else F.lit(as_of).cast("timestamp")
    return live_totals_as_of(run_connected_devices(spark, data_dir).read_totals(), at)


# The totals table the stream job writes (DuckDB SQL).
CONNECTED_DEVICES_STREAM_SQL = f"""
WITH t AS ({CONNECTED_DEVICES_SQL}),
k AS (SELECT *, md5(concat_ws(chr(31), CASE WHEN protocol IS NULL THEN 'n' ELSE 'p' || protocol END,
                               CAST(batch_time AS VARCHAR), CAST(total AS VARCHAR))) AS h FROM t)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4)
       || '-' || substr(h, 21, 12) AS id,
       protocol, total, to_timestamp(batch_time) AS written_at,
       to_timestamp(batch_time + {TOTALS_TTL_S}) AS expires_at
FROM k
"""

# Totals rows alive at the latest written_at (DuckDB SQL).
LIVE_TOTALS_SQL = f"""
WITH s AS ({CONNECTED_DEVICES_STREAM_SQL})
SELECT * FROM s WHERE written_at <= (SELECT max(written_at) FROM s)
                  AND (SELECT max(written_at) FROM s) < expires_at
"""

DEVICE_ARRIVALS_STREAM_SQL = DEVICE_ARRIVALS_SQL

# Every total can be read on the day it belongs to (DuckDB SQL).
LIVE_TOTALS_DURING_RUN_SQL = f"""
WITH s AS ({CONNECTED_DEVICES_STREAM_SQL})
SELECT protocol, total, written_at, expires_at, CAST(written_at AT TIME ZONE 'UTC' AS DATE) AS readable_after FROM s
"""


def hourly_devices_stream(spark: SparkSession, data_dir: str, lateness_s: int = DAY_S) -> DataFrame:
    """Streaming distinct devices and readings per protocol and hour, each hour written once."""
    job = HourlyDevicesJob(spark, run_folder(spark, "hourly-devices-stream"), lateness_s=lateness_s)
    job.run_to_end(log_stream(spark, data_dir))
    return job.read_hours()


def trace_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trace files while they land, one day of files at a time, with a restart after each.

    Returns the published log; ``readable_after`` is the day after whose delivery a record could first be read.
    """
    files = read_trace_files(spark, data_dir).withColumn("day", utc_date("landed_at"))
    out = run_folder(spark, "trace-landing")
    publisher = TracePublisher(spark, out, read_trace_manifest(spark, data_dir), read_routes(spark, data_dir))
    day_of: dict[str, date | None] = {}
    for row in files.select("day").distinct().orderBy("day").collect():
        files.filter(F.col("day").eqNullSafe(F.lit(row.day))).drop("day").write.mode("append").parquet(f"{out}/landed")
        publisher.start(f"{out}/landed").awaitTermination()
        for part in publisher.live.read()["folders"]:
            day_of.setdefault(part.removeprefix("part="), row.day)
    days = spark.createDataFrame(list(day_of.items()), "part string, readable_after date")
    return publisher.read_log().join(F.broadcast(days), "part").select("source_file", "element_index", "topic", "key", "value", "readable_after")
