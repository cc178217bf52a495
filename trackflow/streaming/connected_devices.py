"""The connected-devices stream job.

Two streams read the message log, each with its own checkpoint:

* the archive (``archiver``): accepted readings, rejected records and consumed offsets;
* the totals (``arrivals``): the running count of newly connected devices per protocol.

A total is readable as soon as the trigger that counts it ends. A later trigger that
changes it, because it brings more devices of the same moment or a late record, replaces
it: readers take the newest total of a protocol and moment.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackflow.defaults import TOTALS_TTL_S
from trackflow.functions.columns import uuid_from
from trackflow.functions.decode import decode_readings
from trackflow.session import keyed_state, path_exists
from trackflow.streaming.archiver import LogArchiver
from trackflow.streaming.arrivals import ARRIVAL_CHANGES, TOTAL_CHANGES, arrival_changes, total_changes


def totals_rows(totals: DataFrame, ttl_s: int = TOTALS_TTL_S) -> DataFrame:
    """Totals-table rows from (batch_time, protocol, total), with a deterministic id."""
    written = F.timestamp_seconds("batch_time")
    # A null protocol and any text get different keys ('n' versus 'p' + text).
    proto_key = F.when(F.col("protocol").isNull(), F.lit("n")).otherwise(F.concat(F.lit("p"), "protocol"))
    return totals.select(
        uuid_from(proto_key, F.col("batch_time"), F.col("total")).alias("id"),
        "protocol",
        F.col("total").cast("long").alias("total"),
        written.alias("written_at"),
        (written + F.make_interval(secs=F.lit(ttl_s))).alias("expires_at"),
    )


class ConnectedDevicesJob:
    """Archive, quarantine, ledger, arrivals and expiring running totals from the message log.

    ``lateness_s`` is the largest delay of a record that still counts: devices and totals
    keep what they need to correct themselves for as long. ``totals_sink`` also receives
    each trigger's totals rows and its number, for example to insert them into a database
    table with a time to live. ``state_partitions`` counts from the first start of a stream,
    by default it is the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        lateness_s: int = 24 * 3600,
        ttl_s: int = TOTALS_TTL_S,
        totals_sink: Callable[[DataFrame, int], None] | None = None,
        state_partitions: int | None = None,
    ):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.lateness_s = lateness_s
        self.ttl_s = ttl_s
        self.totals_sink = totals_sink
        self.state_partitions = state_partitions
        self.archiver = LogArchiver(spark, f"{self.out}/log")

    # Writing ---------------------------------------------------------------
    def _write_changes(self, changes: DataFrame, name: str, trigger: dict | None) -> StreamingQuery:
        def write(batch: DataFrame, batch_id: int) -> None:
            path = f"{self.out}/{name}/trigger_id={batch_id}"
            batch.write.mode("overwrite").parquet(path)  # a repeated trigger replaces its own rows
            if name == "totals" and self.totals_sink is not None:
                written = self.spark.read.schema(TOTAL_CHANGES).parquet(path).filter("total > 0")
                self.totals_sink(totals_rows(written, self.ttl_s), batch_id)

        writer = changes.writeStream.foreachBatch(write).trigger(**(trigger or {"availableNow": True}))
        with keyed_state(self.spark, self.state_partitions):
            return writer.option("checkpointLocation", f"{self.out}/checkpoints/{name}").start()

    def start_totals(self, stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Count newly connected devices; by default until everything that is there now is consumed."""
        return self._write_changes(total_changes(arrival_changes(decode_readings(stream), self.lateness_s)), "totals", trigger)

    def start_arrivals(self, stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Write each arrival of a device, for alerts."""
        return self._write_changes(arrival_changes(decode_readings(stream), self.lateness_s), "arrivals", trigger)

    def run_to_end(self, stream: DataFrame) -> None:
        """Archive and count everything that is there now. The next call continues from there."""
        for query in [self.archiver.start(stream), self.start_totals(stream)]:
            query.awaitTermination()

    # Reading ---------------------------------------------------------------
    def _read_changes(self, name: str, schema: str) -> DataFrame:
        full = f"{schema}, trigger_id long"
        if not path_exists(self.spark, f"{self.out}/{name}"):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(f"{self.out}/{name}")

    def read_totals(self) -> DataFrame:
        """The totals table as it is now: the newest total of every protocol and moment."""
        newest = F.max(F.struct("trigger_id", "total")).alias("newest")
        totals = self._read_changes("totals", TOTAL_CHANGES).groupBy("protocol", "batch_time").agg(newest)
        return totals_rows(totals.select("protocol", "batch_time", "newest.total").filter("total > 0"), self.ttl_s)

    def read_arrivals(self) -> DataFrame:
        """The arrivals that still stand."""
        columns = ["batch_time", "id", "protocol", "topic", "partition", "offset"]
        changes = self._read_changes("arrivals", ARRIVAL_CHANGES).groupBy(*columns).agg(F.sum("change").alias("change"))
        return changes.filter("change > 0").select(*columns)
