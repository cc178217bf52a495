"""Device behaviour: learned reporting classes and per-reading speed anomaly scores."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions.columns import seconds_between, utc_date
from trackflow.operators.sequence import hour_chunk, with_previous
from trackflow.plans.readings import load_readings
from trackflow.session import reliable_checkpoint

POSITION = ("timestamp", "topic", "partition", "offset")
EARTH_RADIUS_KM = 6371.0


def device_features(readings: DataFrame) -> DataFrame:
    """Per-device reporting features from consecutive readings.

    readings, log10 of the median gap, share of gaps within 2 s of an hour,
    share of moving readings, mean speed and active days.
    """
    narrow = reliable_checkpoint(readings.select("id", "speed", *POSITION))
    seq = with_previous(narrow, ["id"], list(POSITION), [], hour_chunk())
    gaps = seq.withColumn("gap", seconds_between("timestamp", "prev_timestamp"))
    return gaps.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.log10(F.greatest(F.percentile_approx("gap", 0.5, 1000), F.lit(1.0))).alias("log_median_gap"),
        F.avg(F.when(F.abs(F.col("gap") - 3600) <= 2, 1.0).otherwise(0.0)).alias("hourly_share"),
        F.avg(F.when(F.col("speed") > 0, 1.0).otherwise(0.0)).alias("moving_share"),
        F.avg("speed").alias("mean_speed"),
        F.countDistinct(utc_date("timestamp")).alias("active_days"),
    ).fillna(0.0, ["log_median_gap"])


def device_behaviour_classes(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 11) -> DataFrame:
    """Learn ``k`` groups of devices from reporting features (Spark ML k-means on scaled features).

    Each device gets a class number and a label read off its class centre:
    'heartbeat' for the class whose median gap is nearest one hour,
    'trip_bursts' for the one with the shortest median gap among the others,
    'rare_reports' for the rest.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = device_features(load_readings(spark, data_dir)).withColumn(
        "log_readings", F.log10(F.col("readings"))
    )
    cols = ["log_readings", "log_median_gap", "hourly_share", "moving_share", "mean_speed"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="class"),
        ]
    )
    assigned = pipeline.fit(feats).transform(feats).drop("_raw", "_features")
    profile = assigned.groupBy("class").agg(
        F.avg("hourly_share").alias("_h"), F.avg("log_median_gap").alias("_g")
    )
    rows = profile.collect()
    hour = math.log10(3600)
    heartbeat = min(rows, key=lambda r: abs((r["_g"] or 0.0) - hour))["class"] if rows else None
    bursts = min((r for r in rows if r["class"] != heartbeat), key=lambda r: r["_g"], default=None)
    names = {heartbeat: "heartbeat"}
    if bursts is not None:
        names[bursts["class"]] = "trip_bursts"
    mapping = F.create_map(*[x for c, n in names.items() for x in (F.lit(c), F.lit(n))])
    return assigned.select(
        "id",
        F.col("class").cast("int"),
        F.coalesce(mapping[F.col("class")], F.lit("rare_reports")).alias("label"),
        "readings", "log_median_gap", "hourly_share", "moving_share", "mean_speed", "active_days",
    )


def _haversine_km(lat1, lon1, lat2, lon2):
    rl1, rl2 = F.radians(lat1), F.radians(lat2)
    dlat = rl2 - rl1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(rl1) * F.cos(rl2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def speed_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every reading for how unusual its speed and position change are for its device.

    ``z_speed`` is the reading's speed against its device's mean and standard
    deviation; ``implied_kmh`` is the speed needed to cover the distance from
    the previous reading in the elapsed time, and ``z_jump`` scores it against
    the device's own implied speeds. ``score`` combines both (root of the sum
    of squares). Readings without a fix are scored on speed only.
    """
    readings = reliable_checkpoint(load_readings(spark, data_dir).select("id", "speed", "lat", "lon", *POSITION))
    seq = with_previous(readings, ["id"], list(POSITION), ["lat", "lon"], hour_chunk())
    hours = seconds_between("timestamp", "prev_timestamp") / 3600.0
    fix = ~((F.col("lat") == 0) & (F.col("lon") == 0)) & ~(
        (F.col("prev_lat") == 0) & (F.col("prev_lon") == 0)
    )
    implied = F.when(
        fix & (hours > 0), _haversine_km("prev_lat", "prev_lon", "lat", "lon") / hours
    )
    scored = reliable_checkpoint(seq.withColumn("implied_kmh", implied))
    stats = scored.groupBy("id").agg(
        F.avg("speed").alias("_ms"), F.stddev_pop("speed").alias("_ss"),
        F.avg("implied_kmh").alias("_mj"), F.stddev_pop("implied_kmh").alias("_sj"),
    )
    joined = scored.join(stats, "id")
    z_speed = F.when(F.col("_ss") > 0, (F.col("speed") - F.col("_ms")) / F.col("_ss")).otherwise(0.0)
    z_jump = F.when(F.col("_sj") > 0, (F.col("implied_kmh") - F.col("_mj")) / F.col("_sj"))
    return joined.select(
        "id", "topic", "partition", "offset", "timestamp", "speed",
        z_speed.alias("z_speed"), "implied_kmh", z_jump.alias("z_jump"),
        F.sqrt(F.pow(z_speed, 2) + F.pow(F.coalesce(z_jump, F.lit(0.0)), 2)).alias("score"),
    )
