"""Device presence: which devices are new in a micro-batch, and running totals.

These are the batch forms of the connected-devices job. The rules:

* Readings are grouped into micro-batches of ``width`` seconds by timestamp.
* Per (batch, device) only the reading with the lowest (topic, partition,
  offset) counts; its protocol is the device's protocol in that batch.
* A device is new in its first batch and in any batch more than
  ``device_timeout`` seconds after its previous batch (a gap of exactly the
  timeout is not new). Every batch renews the device, counted or not.
  Newness ignores protocol.
* New devices are counted per (batch, protocol); a protocol's run restarts
  when more than ``protocol_timeout`` seconds separate consecutive batches in
  which it gained devices. The total is the running sum within the run.

Scale notes: the deduplication is a partial-then-final aggregation, so a hot
device (one tracker sending a third of the log) is combined map-side. After it
every device has at most one row per batch, so a device's window partition is
bounded by the time span divided by the width, not by its reading volume. The
protocol window sees one row per (batch, protocol) that gained a device.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.defaults import BATCH_WIDTH_S, DEVICE_TIMEOUT_S, PROTOCOL_TIMEOUT_S
from trackflow.functions.columns import batch_time


def with_batch_time(readings: DataFrame, width_s: int = BATCH_WIDTH_S) -> DataFrame:
    """Add ``batch_time``: epoch seconds of the timestamp floored to the width."""
    return readings.withColumn("batch_time", batch_time("timestamp", width_s))


def first_reading_per_batch(
    readings: DataFrame,
    width_s: int = BATCH_WIDTH_S,
    keep: Sequence[str] = ("protocol",),
) -> DataFrame:
    """One row per (batch_time, id): the reading with the lowest position.

    Returns ``batch_time, id, topic, partition, offset`` plus the ``keep``
    columns of that reading. The minimum of a struct ordered by position is a
    partial aggregate, so duplicates are combined before the shuffle.
    """
    first = F.min(F.struct("topic", "partition", "offset", *keep)).alias("_first")
    return (
        with_batch_time(readings, width_s)
        .groupBy("batch_time", "id")
        .agg(first)
        .select("batch_time", "id", "_first.*")
    )


def flag_new_devices(batches: DataFrame, device_timeout_s: int = DEVICE_TIMEOUT_S) -> DataFrame:
    """Add ``prev_batch_time`` and ``is_new`` to one-row-per-(batch_time, id) input."""
    by_device = Window.partitionBy("id").orderBy("batch_time")
    prev = F.lag("batch_time").over(by_device)
    return batches.withColumn("prev_batch_time", prev).withColumn(
        "is_new",
        F.col("prev_batch_time").isNull()
        | ((F.col("batch_time") - F.col("prev_batch_time")) > F.lit(device_timeout_s)),
    )


def device_arrivals(
    readings: DataFrame,
    width_s: int = BATCH_WIDTH_S,
    device_timeout_s: int = DEVICE_TIMEOUT_S,
) -> DataFrame:
    """Each (batch_time, id) in which the device counts as new.

    Columns: batch_time, id, protocol, topic, partition, offset (the position
    of the device's first reading in the batch).
    """
    batches = first_reading_per_batch(readings, width_s)
    return (
        flag_new_devices(batches, device_timeout_s)
        .filter("is_new")
        .select("batch_time", "id", "protocol", "topic", "partition", "offset")
    )


def count_arrivals(arrivals: DataFrame) -> DataFrame:
    """New devices per (batch_time, protocol); null protocol is its own group."""
    return arrivals.groupBy("batch_time", "protocol").agg(F.count(F.lit(1)).alias("n"))


def protocol_runs(counts: DataFrame, protocol_timeout_s: int = PROTOCOL_TIMEOUT_S) -> DataFrame:
    """Add ``run`` (run number per protocol) and ``total`` to per-batch counts.

    A run restarts when more than ``protocol_timeout_s`` seconds separate a
    batch from the protocol's previous batch with arrivals.
    """
    by_protocol = Window.partitionBy("protocol").orderBy("batch_time")
    prev = F.lag("batch_time").over(by_protocol)
    starts = F.when(
        prev.isNotNull() & ((F.col("batch_time") - prev) <= F.lit(protocol_timeout_s)), 0
    ).otherwise(1)
    upto_here = by_protocol.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_run = counts.withColumn("_start", starts).withColumn(
        "run", F.sum("_start").over(upto_here)
    )
    in_run = (
        Window.partitionBy("protocol", "run")
        .orderBy("batch_time")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return with_run.withColumn("total", F.sum("n").over(in_run)).drop("_start")


def running_totals(
    readings: DataFrame,
    width_s: int = BATCH_WIDTH_S,
    device_timeout_s: int = DEVICE_TIMEOUT_S,
    protocol_timeout_s: int = PROTOCOL_TIMEOUT_S,
) -> DataFrame:
    """Running count of newly connected devices: (batch_time, protocol, total)."""
    counts = count_arrivals(device_arrivals(readings, width_s, device_timeout_s))
    return protocol_runs(counts, protocol_timeout_s).select(
        "batch_time", "protocol", F.col("total").cast("long").alias("total")
    )


def latest_batch_per_device(
    readings: DataFrame, as_of: int | None, width_s: int = BATCH_WIDTH_S
) -> DataFrame:
    """Per device, its latest batch at or before ``as_of`` and that batch's protocol.

    ``as_of`` None means no bound. Columns: id, last_batch_time, protocol.
    """
    batches = first_reading_per_batch(readings, width_s)
    if as_of is not None:
        batches = batches.filter(F.col("batch_time") <= F.lit(as_of))
    last = F.max(F.struct("batch_time", "protocol")).alias("_last")
    return batches.groupBy("id").agg(last).select(
        "id", F.col("_last.batch_time").alias("last_batch_time"), F.col("_last.protocol").alias("protocol")
    )


def max_batch_time(readings: DataFrame, width_s: int = BATCH_WIDTH_S) -> int | None:
    """The largest batch_time of the readings: one scalar, computed by Spark."""
    row = readings.agg(F.max(batch_time("timestamp", width_s)).alias("m")).first()
    return None if row is None else row["m"]
