"""Distinct devices per protocol and hour on a stream, each hour written once when it closes.

The watermark closes an hour. It follows the records' time and so never passes the end
of the input. A bounded replay ends with a closing record, which has a time beyond the
allowed lateness and no value.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions.decode import decode_readings
from trackflow.schemas import ENVELOPE
from trackflow.sources.tables import read_archive
from trackflow.streaming.source import read_log_stream

HOURLY = "hour timestamp, protocol string, devices long, readings long"


def hourly_devices(stream: DataFrame, lateness_s: int) -> DataFrame:
    """Devices and readings per protocol and closed hour."""
    readings = decode_readings(stream.withWatermark("timestamp", f"{lateness_s} seconds"))
    per_device = readings.groupBy(F.window("timestamp", "1 hour"), "protocol", "id").agg(F.count("*").alias("n"))
    hours = per_device.groupBy(F.window(F.window_time("window"), "1 hour"), "protocol").agg(F.count("*").alias("devices"), F.sum("n").alias("readings"))
    return hours.select(F.col("window.start").alias("hour"), "protocol", "devices", "readings")


class HourlyDevicesJob:
    """Closed hours in ``out_dir``, written by Spark's file sink exactly once."""

    def __init__(self, spark: SparkSession, out_dir: str, lateness_s: int = 24 * 3600):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.lateness_s = lateness_s
        self.closing = f"{self.out}/closing"
        spark.createDataFrame([], ENVELOPE).write.mode("ignore").parquet(self.closing)

    def run_to_end(self, stream: DataFrame, finish: bool = True) -> None:
        """Consume everything that is there now; ``finish`` also closes the last hours, after which only later hours count."""
        both = hourly_devices(stream.union(read_log_stream(self.spark, path=self.closing)), self.lateness_s)
        writer = both.writeStream.option("checkpointLocation", f"{self.out}/checkpoint").option("path", f"{self.out}/hours").trigger(availableNow=True)
        query = writer.start()
        query.awaitTermination()
        latest = [p.eventTime["max"] for p in query.recentProgress if "max" in (p.eventTime or {})]
        if finish and latest:
            end = F.lit(max(latest)).cast("timestamp") + F.lit(timedelta(seconds=self.lateness_s + 7200))
            row = self.spark.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in ENVELOPE.fields))
            row.withColumn("timestamp", end).write.mode("append").parquet(self.closing)
            writer.start().awaitTermination()

    def read_hours(self) -> DataFrame:
        """Every closed hour so far."""
        return read_archive(self.spark, f"{self.out}/hours", HOURLY)
