"""Archive the message log as it arrives, and record what each trigger consumed.

A trigger writes its accepted readings, its rejected records with their reason and the
offsets it read, each into a folder of its own, and then publishes all three in one
step. A trigger that is repeated after a stop replaces what it had written, or does
nothing if it was published already. So every record is archived once, and is readable
as soon as its trigger ends.

The ledger of consumed offsets outlives the stream's checkpoint. A stream that lost it
starts again from the archive's positions as a new ``run``.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trackflow.defaults import BATCH_WIDTH_S
from trackflow.functions.columns import batch_time
from trackflow.functions.decode import decode_values, rejected_records
from trackflow.operators.lineage import archive_project, offset_high_water
from trackflow.schemas import ARCHIVE, ARCHIVE_COLUMNS, ARCHIVE_PARTITIONS
from trackflow.sinks.live_folders import LiveFolders

TRIGGERS_PER_RUN = 1 << 32
TARGET_FILE_BYTES = 128 * 1024 * 1024

ARCHIVED = T.StructType([*ARCHIVE.fields, T.StructField("trigger_id", T.LongType())])
RANGES = "topic string, partition int, batch_time long, from_offset long, until_offset long, records long, accepted long, trigger_id long"
OFFSETS = "topic string, partition int, fromOffset long, untilOffset long"
QUARANTINED = "topic string, partition int, offset long, value binary, reason string, trigger_id long"


class LogArchiver:
    """The archive, quarantine and ledger in ``out_dir``.

    ``run`` numbers the stream's checkpoints: give the next number after a checkpoint
    was lost, and the same one to continue from it.
    """

    def __init__(self, spark: SparkSession, out_dir: str, run: int = 1, width_s: int = BATCH_WIDTH_S):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.run = run
        self.width_s = width_s
        self.live = LiveFolders(spark, f"{self.out}/live")

    # Writing ---------------------------------------------------------------
    def write_trigger(self, batch: DataFrame, batch_id: int) -> None:
        """Archive one trigger. Triggers without records leave no trace."""
        if batch_id <= self.live.read()["triggers"].get(str(self.run), -1):
            return
        trigger = self.run * TRIGGERS_PER_RUN + batch_id
        decoded = decode_values(batch).withColumn("batch_time", batch_time("timestamp", self.width_s))
        # Kept on disk for the three writes below, which need the raw value of rejected records only.
        value = F.when(F.col("reject_reason").isNotNull(), F.col("value"))
        rows = decoded.withColumn("value", value).drop("key", "timestampType", "metaData").persist(StorageLevel.DISK_ONLY)
        try:
            ranges = rows.groupBy("topic", "partition", "batch_time").agg(
                F.min("offset").alias("from_offset"),
                (F.max("offset") + 1).alias("until_offset"),
                F.count("*").alias("records"),
                F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
            )
            path = f"{self.out}/ranges/trigger_id={trigger}"
            ranges.write.mode("overwrite").parquet(path)
            read = self.spark.read.schema(RANGES).parquet(path).groupBy("topic", "partition")
            consumed = read.agg(F.min("from_offset"), F.max("until_offset"), F.sum("accepted")).collect()  # a row per partition of the log
            if not consumed:
                return
            accepted = sum(row[-1] for row in consumed)
            offsets = self.spark.createDataFrame([row[:-1] for row in consumed], OFFSETS)
            readings = rows.filter("reject_reason IS NULL").join(F.broadcast(offsets), ["topic", "partition"])
            if accepted:
                # One file per partition and trigger, or more for partitions that several tasks read.
                with_trigger = archive_project(readings).withColumn("trigger_id", F.lit(trigger))
                with_trigger.write.mode("overwrite").partitionBy(*ARCHIVE_PARTITIONS).parquet(f"{self.out}/archive/part={trigger}")
            rejected_records(rows).write.mode("overwrite").parquet(f"{self.out}/quarantine/trigger_id={trigger}")
        finally:
            rows.unpersist()

        def add(current: dict) -> dict:
            folders = current["folders"] + ([f"part={trigger}"] if accepted else [])
            return {"folders": folders, "triggers": {**current["triggers"], str(self.run): batch_id}}

        self.live.publish(add)

    def start(self, stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Archive ``stream``; by default until everything that is there now is consumed."""
        writer = stream.writeStream.foreachBatch(self.write_trigger).trigger(**(trigger or {"availableNow": True}))
        return writer.option("checkpointLocation", f"{self.out}/checkpoints/archive-{self.run}").start()

    # Reading ---------------------------------------------------------------
    def _published(self, folder: str, schema: str) -> DataFrame:
        """Rows that published triggers wrote to ``folder``."""
        last = self.live.read()["triggers"]
        if not last:
            return self.spark.createDataFrame([], schema)
        known = F.lit(False)
        for run, batch_id in last.items():
            known = known | F.col("trigger_id").between(int(run) * TRIGGERS_PER_RUN, int(run) * TRIGGERS_PER_RUN + batch_id)
        return self.spark.read.schema(schema).parquet(f"{self.out}/{folder}").filter(known)

    def _archived(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], ARCHIVED)
        paths = [f"{self.out}/archive/{f}" for f in folders]
        return self.spark.read.schema(ARCHIVED).option("basePath", f"{self.out}/archive").parquet(*paths)

    def read_archive(self) -> DataFrame:
        """Archived readings with the offset range that their trigger read, and its number."""
        return self._archived(self.live.read()["folders"]).select(*ARCHIVED.fieldNames())

    def read_archive_by_batch(self) -> DataFrame:
        """Archived readings with the offset range of their batch by message time, late and rejected records included."""
        ranges = self._published("ranges", RANGES).groupBy("topic", F.col("partition").alias("kafkaPartition"), "batch_time")
        ranges = ranges.agg(F.min("from_offset").alias("fromOffset"), F.max("until_offset").alias("untilOffset"))
        rows = self.read_archive().drop("fromOffset", "untilOffset").withColumn("batch_time", batch_time("timestamp", self.width_s))
        return rows.join(ranges, ["topic", "kafkaPartition", "batch_time"]).select(*ARCHIVE_COLUMNS)

    def read_quarantine(self) -> DataFrame:
        """Rejected records with their reason and the trigger that read them."""
        return self._published("quarantine", QUARANTINED)

    def read_ledger(self) -> DataFrame:
        """The offsets that each trigger consumed from every partition.

        A range begins where the one before it ended, also if the log has a gap there.
        """
        read = self._published("ranges", RANGES).groupBy("trigger_id", "topic", "partition").agg(
            F.min("from_offset").alias("first"), F.max("until_offset").alias("until_offset"), F.sum("records").alias("records"), F.sum("accepted").alias("accepted")
        )
        before = F.lag("until_offset").over(Window.partitionBy("topic", "partition").orderBy("trigger_id"))
        return read.select("trigger_id", "topic", "partition", F.coalesce(before, "first").alias("from_offset"), "until_offset", "records", "accepted")

    def positions(self) -> DataFrame:
        """The next offset to read from each partition that the archive holds: topic, partition and position."""
        return offset_high_water(self.read_archive()).select("topic", F.col("kafkaPartition").alias("partition"), F.col("untilOffset").alias("position"))

    def partition_files(self, folders: list[str] | None = None) -> DataFrame:
        """Number and bytes of the files that a reader of the archive reads now, per partition."""
        rows = self._archived(self.live.read()["folders"] if folders is None else folders)
        files = rows.select(*ARCHIVE_PARTITIONS, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).distinct()
        return files.groupBy(*ARCHIVE_PARTITIONS).agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))

    # Maintenance -----------------------------------------------------------
    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Rewrite the archive into fewer, larger files while streams go on writing and readers reading.

        The replaced folders are kept for readers that still use them.
        """
        old = self.live.read()["folders"]
        if not old:
            return
        sizes = self.partition_files(old)
        wanted = sizes.select(*ARCHIVE_PARTITIONS, F.least("files", F.ceil(F.col("bytes") / target_bytes)).cast("int").alias("_files"))
        rows = self._archived(old).select(*ARCHIVED.fieldNames()).join(wanted, list(ARCHIVE_PARTITIONS))
        new = f"part={uuid.uuid4().hex}"
        slot = F.pmod(F.xxhash64("offset"), "_files")
        rows.repartition(*ARCHIVE_PARTITIONS, slot).drop("_files").write.partitionBy(*ARCHIVE_PARTITIONS).parquet(f"{self.out}/archive/{new}")
        self.live.publish(lambda now: {**now, "folders": [new, *(f for f in now["folders"] if f not in old)]})
