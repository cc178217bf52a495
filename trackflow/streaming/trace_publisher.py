"""Publish trace files to the message log as they land, each file once.

A trigger writes its records, its quarantine and the names of its files into folders of
their own, and then makes all three readable in one step. What a stopped trigger left
behind is never read, and its files are published when the stream runs again. Files
are known by their name, so one that lands again, or that a stream without its old
checkpoint reads again, isn't published twice.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackflow.plans.traces import PUBLISHED, publish_traces
from trackflow.schemas import TRACE_FILES
from trackflow.sinks.live_folders import LiveFolders

QUARANTINED = "source_file string, element_index int, reason string"


class TracePublisher:
    """The log, quarantine and list of published files in ``out_dir``.

    ``run`` numbers the stream's checkpoints: give the next number after one was lost.
    """

    def __init__(self, spark: SparkSession, out_dir: str, manifest: DataFrame, routes: DataFrame, run: int = 1):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.manifest = manifest
        self.routes = routes
        self.run = run
        self.live = LiveFolders(spark, f"{self.out}/live")

    def write_trigger(self, batch: DataFrame, batch_id: int) -> None:
        """Publish the files of one trigger that are new. Of files with one name, the earliest counts."""
        if batch_id <= self.live.read()["triggers"].get(str(self.run), -1):
            return
        earliest = batch.groupBy("source_file").agg(F.min(F.struct("landed_at", "body")).alias("first")).select("source_file", "first.*")
        files = earliest.join(self._read("files", "source_file string"), "source_file", "left_anti").persist(StorageLevel.DISK_ONLY)
        part = f"part={uuid.uuid4().hex}"
        try:
            publish_traces(files, self.manifest, self.routes, f"{self.out}/log/{part}", f"{self.out}/quarantine/{part}")
            files.select("source_file").write.parquet(f"{self.out}/files/{part}")
        finally:
            files.unpersist()
        self.live.publish(
            lambda now: {"folders": [*now["folders"], part], "triggers": {**now["triggers"], str(self.run): batch_id}}
        )

    def start(self, landed: str, trigger: dict | None = None) -> StreamingQuery:
        """Publish what lands in the folder ``landed``; by default until everything there now is published."""
        stream = self.spark.readStream.schema(TRACE_FILES).parquet(landed)
        writer = stream.writeStream.foreachBatch(self.write_trigger).trigger(**(trigger or {"availableNow": True}))
        return writer.option("checkpointLocation", f"{self.out}/checkpoints/traces-{self.run}").start()

    def _read(self, folder: str, schema: str) -> DataFrame:
        """Rows that published triggers wrote to ``folder``, with the trigger's folder name as ``part``."""
        parts = self.live.read()["folders"]
        schema = f"{schema}, part string"
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.out}/{folder}").parquet(*(f"{self.out}/{folder}/{p}" for p in parts))

    def read_log(self) -> DataFrame:
        """Published records, with the ``part`` of the log that their trigger added."""
        return self._read("log", PUBLISHED)

    def read_quarantine(self) -> DataFrame:
        """Unparsable files, bad elements and files without a device, each once with its reason."""
        return self._read("quarantine", QUARANTINED).drop("part")
