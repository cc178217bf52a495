"""Approximate and sampled views of the readings: mergeable sketches, quantiles,
heavy hitters and a repeatable per-device sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions.columns import utc_date, utc_hour
from trackflow.operators.topk import top_k_per_group
from trackflow.plans.readings import load_readings
from trackflow.session import reliable_checkpoint

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error, exact for small sets.
HLL_LG_K = 14


def hourly_device_sketches(readings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per (hour, protocol): a mergeable HLL sketch of device ids and the exact reading count.

    The sketches are binary columns that can be stored and later unioned into
    coarser periods without rereading the readings.
    """
    return readings.groupBy(utc_hour("timestamp").alias("hour"), "protocol").agg(
        F.hll_sketch_agg("id", lg_k).alias("sketch"), F.count(F.lit(1)).alias("readings")
    )


def approx_hourly_devices_per_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct devices and exact readings per protocol and UTC hour."""
    sketches = hourly_device_sketches(load_readings(spark, data_dir))
    return sketches.select(
        "hour", "protocol", F.hll_sketch_estimate("sketch").alias("devices_approx"), "readings"
    )


def rollup_sketches_to_days(sketches: DataFrame) -> DataFrame:
    """Union hourly sketches into daily ones: (day, protocol, devices_approx, readings)."""
    return sketches.groupBy(utc_date("hour").alias("day"), "protocol").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices_approx"),
        F.sum("readings").cast("long").alias("readings"),
    )


def approx_daily_devices_per_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct devices per protocol and UTC day, rolled up from the hourly sketches."""
    return rollup_sketches_to_days(hourly_device_sketches(load_readings(spark, data_dir)))


def speed_quantiles_per_protocol(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of moving speed per protocol.

    ``percentile_approx`` merges per-partition summaries; with the default
    accuracy the rank error is at most n / 10,000, and every result is a
    speed that occurs in the data.
    """
    moving = load_readings(spark, data_dir).filter(F.col("speed") > 0)
    q = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    return moving.groupBy("protocol").agg(F.count(F.lit(1)).alias("moving"), q.alias("_q")).select(
        "protocol",
        "moving",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_heavy_devices(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Devices sending more than ``share`` of all accepted readings.

    Readings are counted per device with map-side partial aggregation, so a hot
    device is combined inside each task before the shuffle. The per-device
    counts are checkpointed once; the total and the filter read them, not the
    log. The counts are exact, well within the allowed error.
    """
    per_device = load_readings(spark, data_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("readings_est")
    )
    per_device = reliable_checkpoint(per_device)
    total = per_device.agg(F.sum("readings_est")).first()[0] or 0
    return per_device.filter(F.col("readings_est") > F.lit(share * total)).select(
        "id",
        "readings_est",
        (F.col("readings_est") / F.lit(float(total) if total else 1.0)).alias("share_est"),
    )


def sample_readings_per_device(
    spark: SparkSession, data_dir: str, k: int = 20, seed: int = 42
) -> DataFrame:
    """A repeatable uniform sample of up to ``k`` readings per device.

    Every reading gets a pseudo-random key from a seeded hash of its position;
    a device keeps its ``k`` smallest keys, so each of its readings is equally
    likely to be kept, and the same seed and input give the same sample. The
    selection is a salted top-k, so a hot device does not land in one task.
    """
    readings = load_readings(spark, data_dir).drop("metaData")
    key = F.xxhash64(F.lit(seed), "topic", "partition", "offset")
    keyed = readings.withColumn("_key", key)
    sample = top_k_per_group(
        keyed,
        ["id"],
        [F.col("_key"), F.col("topic"), F.col("partition"), F.col("offset")],
        k,
        salt=F.xxhash64(F.lit(seed + 1), "topic", "partition", "offset"),
    )
    return sample.select(
        "id", "lat", "lon", "speed", "protocol", "fuel", "topic", "partition", "offset", "timestamp"
    )
