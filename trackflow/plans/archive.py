"""Archive maintenance: compaction, resuming from the archive's position, and
rebuilding the totals table by replaying archived history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackflow.functions.columns import batch_time, utc_date
from trackflow.functions.decode import decode_values
from trackflow.operators import presence as P
from trackflow.operators.lineage import archive_rows, exact_rows, offset_high_water
from trackflow.plans.readings import readings_cte
from trackflow.plans.streams import CONNECTED_DEVICES_STREAM_SQL, run_archive
from trackflow.schemas import ARCHIVE_COLUMNS, ARCHIVE_PARTITIONS, LEGACY_ARCHIVE, TOTALS
from trackflow.session import reliable_checkpoint, run_folder, table_path
from trackflow.sources.tables import read_archive, read_message_log
from trackflow.streaming.connected_devices import totals_rows

# Archive rows: accepted readings with the offset range of their 5 s batch (DuckDB SQL).
ARCHIVE_ROWS_SQL = readings_cte(
    """, lineage AS (
  SELECT topic, "partition", epoch_us("timestamp") // 5000000 * 5 AS batch_time,
         min("offset") AS fromOffset, max("offset") + 1 AS untilOffset
  FROM message_log GROUP BY ALL
)
SELECT r.lat, r.lon, r.fuel, r.speed, l.fromOffset, l.untilOffset, r."partition" AS kafkaPartition,
       r.topic, r.id, r.protocol, r."offset", r."timestamp"
FROM readings r JOIN lineage l ON l.topic = r.topic AND l."partition" = r."partition"
                               AND l.batch_time = epoch_us(r."timestamp") // 5000000 * 5"""
)

# New archive rows from each partition's position in the legacy archive (DuckDB SQL).
ARCHIVE_RESUME_SQL = f"""
WITH a AS ({ARCHIVE_ROWS_SQL}),
pos AS (
  SELECT topic, CAST(kafkaPartition AS INTEGER) AS kafkaPartition, max(CAST(untilOffset AS BIGINT)) AS position
  FROM legacy_archive GROUP BY ALL
)
SELECT a.* FROM a LEFT JOIN pos ON pos.topic = a.topic AND pos.kafkaPartition = a.kafkaPartition
WHERE a."offset" >= COALESCE(pos.position, 0)
"""

# The rebuilt totals equal the stream job's totals table (DuckDB SQL).
TOTALS_REBUILD_SQL = CONNECTED_DEVICES_STREAM_SQL


def archive_log_batch(log: DataFrame, width_s: int = 5) -> DataFrame:
    """Archive rows for a whole log in one batch job: accepted readings with batch lineage."""
    decoded = decode_values(log).withColumns(
        {"batch_time": batch_time("timestamp", width_s), "accepted": F.col("reject_reason").isNull()}
    )
    return archive_rows(decoded)


def archive_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into an archive, compact it, and read it back."""
    archiver = run_archive(spark, data_dir)
    archiver.compact()
    return archiver.read_archive_by_batch()


def resume_positions(existing_archive: DataFrame) -> DataFrame:
    """Next offset per (topic, partition) from an archive: (topic, partition, position)."""
    return offset_high_water(existing_archive).select(
        "topic", F.col("kafkaPartition").alias("partition"), F.col("untilOffset").alias("position")
    )


def archive_from_positions(
    log: DataFrame, positions: DataFrame, archive_path: str, width_s: int = 5
) -> None:
    """Append archive rows for records at or after their partition's position.

    Partitions without a position start at their earliest record. The batch
    lineage is that of the whole log, as the stream job writes it.
    """
    rows = archive_log_batch(log, width_s)
    pos = positions.select(
        "topic", F.col("partition").alias("kafkaPartition"), F.col("position").alias("_position")
    )
    new = rows.join(pos, ["topic", "kafkaPartition"], "left").filter(
        F.col("offset") >= F.coalesce(F.col("_position"), F.lit(0))
    )
    new.select(*ARCHIVE_COLUMNS).write.mode("append").partitionBy(*ARCHIVE_PARTITIONS).parquet(archive_path)


def archive_resume_from_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart archiving without a checkpoint from the positions in the existing archive.

    The existing (older) archive is read with its explicit schema; its
    position is the numeric maximum of untilOffset per partition. A missing
    or empty archive means no position. Returns the newly archived rows.
    """
    existing = read_archive(spark, table_path(data_dir, "legacy_archive"), LEGACY_ARCHIVE)
    positions = resume_positions(existing)
    out = run_folder(spark, "archive-resume")
    archive_from_positions(read_message_log(spark, data_dir), positions, f"{out}/archive")
    return read_archive(spark, f"{out}/archive").select(*ARCHIVE_COLUMNS)


def rebuild_totals(archive: DataFrame, width_s: int = 5) -> DataFrame:
    """Totals-table rows replayed from archived readings (one row per source record first)."""
    readings = exact_rows(archive).select(
        "id", "protocol", "topic", F.col("kafkaPartition").alias("partition"), "offset", "timestamp"
    )
    return totals_rows(P.running_totals(readings, width_s))


def upsert_totals(spark: SparkSession, rows: DataFrame, totals_path: str) -> None:
    """Upsert totals rows on (protocol, written_at) into a table partitioned by day.

    Only the days that receive rows are rewritten (dynamic partition
    overwrite); within them, existing rows with other keys are kept. The merged
    days are checkpointed first, because a table cannot be read and
    overwritten by the same job.
    """
    incoming = rows.withColumn("day", utc_date("written_at"))
    existing = read_archive(spark, totals_path, _totals_with_day())
    days = incoming.select("day").distinct()
    kept = existing.join(days, "day", "left_semi").join(
        incoming.select("protocol", "written_at"),
        (existing["protocol"].eqNullSafe(incoming["protocol"]))
        & (existing["written_at"] == incoming["written_at"]),
        "left_anti",
    )
    merged = reliable_checkpoint(incoming.unionByName(kept.select(*incoming.columns)))
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(totals_path)
    )


def _totals_with_day() -> T.StructType:
    return T.StructType(list(TOTALS.fields) + [T.StructField("day", T.DateType())])


def totals_rebuild_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the totals table by replaying the archive (after a lost totals checkpoint)."""
    archive = run_archive(spark, data_dir).read_archive()
    out = run_folder(spark, "totals-rebuild")
    upsert_totals(spark, rebuild_totals(archive), f"{out}/totals")
    return spark.read.schema(_totals_with_day()).parquet(f"{out}/totals").select(*TOTALS.fieldNames())

