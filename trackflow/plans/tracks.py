"""Clean device tracks, the daily mileage kept from them, and how many devices are connected at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.defaults import BATCH_WIDTH_S, DEVICE_TIMEOUT_S
from trackflow.functions.columns import epoch_floor, utc_date
from trackflow.operators import presence as P
from trackflow.plans.devices import EARTH_RADIUS_KM, haversine_km
from trackflow.plans.readings import load_readings, readings_cte
from trackflow.plans.streams import deliveries
from trackflow.session import run_folder
from trackflow.sources.tables import read_archive

HOUR_S = 3600

# One point per device and time: coordinates put right, no fix and copies left out (DuckDB SQL).
CLEAN_TRACK_POINTS_SQL = readings_cte(
    """, turned AS (
  SELECT *, abs(lat) > 90 AND abs(lon) <= 90 AS swapped FROM readings WHERE NOT (lat = 0 AND lon = 0)
), points AS (
  SELECT * REPLACE (CASE WHEN swapped THEN lon ELSE lat END AS lat, CASE WHEN swapped THEN lat ELSE lon END AS lon) FROM turned
)
SELECT id, "timestamp", lat, lon, speed, fuel, protocol, swapped FROM points
WHERE abs(lat) <= 90 AND abs(lon) <= 180
QUALIFY row_number() OVER (PARTITION BY id, "timestamp" ORDER BY topic, "partition", "offset") = 1"""
)

# Distance between neighbouring points, on the day of the later one (DuckDB SQL).
DAILY_MILEAGE_SQL = f"""
WITH points AS ({CLEAN_TRACK_POINTS_SQL}),
legs AS (
  SELECT *, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0 FROM points WINDOW w AS (PARTITION BY id ORDER BY "timestamp")
)
SELECT id, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS positions,
       sum(CASE WHEN lat0 IS NULL THEN 0 ELSE 2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt(sin(radians(lat - lat0) / 2) ** 2
           + cos(radians(lat)) * cos(radians(lat0)) * sin(radians(lon - lon0) / 2) ** 2))) END) AS distance_km,
       max(speed) AS max_speed
FROM legs GROUP BY ALL
"""


def track_points(readings: DataFrame) -> DataFrame:
    """Usable positions: one per device and timestamp, with the position of its record.

    Exchanged coordinates are put right, readings without a fix (0, 0) or with impossible
    coordinates are left out. Of several readings at one time, the first one of the log counts.
    """
    swapped = (F.abs("lat") > 90) & (F.abs("lon") <= 90)
    fixed = readings.filter("NOT (lat = 0 AND lon = 0)").select(
        "id", "timestamp", "topic", "partition", "offset", "speed", "fuel", "protocol", swapped.alias("swapped"),
        F.when(swapped, F.col("lon")).otherwise(F.col("lat")).alias("lat"), F.when(swapped, F.col("lat")).otherwise(F.col("lon")).alias("lon"),
    )
    return _first_of_each_time(fixed.filter("abs(lat) <= 90 AND abs(lon) <= 180"))


def _first_of_each_time(points: DataFrame) -> DataFrame:
    first = F.min(F.struct("topic", "partition", "offset", "lat", "lon", "speed", "fuel", "protocol", "swapped")).alias("first")
    return points.groupBy("id", "timestamp").agg(first).select("id", "timestamp", "first.*")


def clean_track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable tracks of all devices, the base for distances and maps."""
    return track_points(load_readings(spark, data_dir)).select("id", "timestamp", "lat", "lon", "speed", "fuel", "protocol", "swapped")


def _leg(before: Column, now: Column) -> Column:
    """Distance between two positions; 0 for the first one."""
    return F.when(before.isNull(), 0.0).otherwise(haversine_km(before["lat"], before["lon"], now["lat"], now["lon"]))


POINTS = (
    "id int, timestamp timestamp, topic string, partition int, offset long, lat double, lon double, speed int, fuel int, "
    "protocol string, swapped boolean, hour long, run int"
)
END = "struct<timestamp: timestamp, lat: double, lon: double>"
HOURS = f"id int, hour long, positions long, distance_km double, max_speed int, first {END}, last {END}, run int"


class MileageTable:
    """Daily mileage of every device in ``path``, kept up to date from newly arrived readings.

    The table holds a summary of each device and hour: the distance inside the hour, and
    its first and last position. New readings change only the summaries of their own hours.
    The way from one hour to the next follows from their ends when the table is read, so a
    late position also corrects the day after it. A run that is repeated replaces what it
    had written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def add(self, readings: DataFrame, run: int) -> None:
        """Merge the readings that arrived since the last run; ``run`` rises from run to run."""
        hour = epoch_floor("timestamp", HOUR_S).alias("hour")
        new = f"{self.path}/points/run={run}"
        track_points(readings).select("*", hour).write.mode("overwrite").partitionBy("hour").parquet(new)
        points = read_archive(self.spark, f"{self.path}/points", POINTS).filter(F.col("run") <= run)
        changed = points.filter(F.col("run") == run).select("id", "hour").distinct()
        hours = [r.hour for r in changed.select("hour").distinct().collect()]  # the folders to read again
        merged = _first_of_each_time(points.filter(F.col("hour").isin(hours)).join(changed, ["id", "hour"], "left_semi")).select("*", hour)
        before = Window.partitionBy("id", "hour").orderBy("timestamp")
        leg = _leg(F.lag(F.struct("lat", "lon")).over(before), F.struct("lat", "lon"))
        end = F.struct("timestamp", "lat", "lon")
        summary = merged.withColumn("leg", leg).groupBy("id", "hour").agg(
            F.count("*").alias("positions"), F.sum("leg").alias("distance_km"), F.max("speed").alias("max_speed"),
            F.min(end).alias("first"), F.max(end).alias("last"),
        )
        summary.write.mode("overwrite").parquet(f"{self.path}/hours/run={run}")

    def read(self) -> DataFrame:
        """Positions, distance and top speed per device and UTC day. A leg counts on the day it ends."""
        columns = ["positions", "distance_km", "max_speed", "first", "last"]
        newest = read_archive(self.spark, f"{self.path}/hours", HOURS).groupBy("id", "hour").agg(F.max_by(F.struct(*columns), "run").alias("now"))
        hours = newest.select("id", "hour", "now.*")
        last = F.lag("last").over(Window.partitionBy("id").orderBy("hour"))
        between = _leg(last, F.col("first"))
        days = hours.select("id", utc_date(F.timestamp_seconds("hour")).alias("day"), "positions", (F.col("distance_km") + between).alias("km"), "max_speed")
        return days.groupBy("id", "day").agg(F.sum("positions").alias("positions"), F.sum("km").alias("distance_km"), F.max("max_speed").alias("max_speed"))


def daily_mileage_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mileage of all devices after the log has arrived in three runs."""
    table = MileageTable(spark, run_folder(spark, "mileage"))
    arriving = deliveries(load_readings(spark, data_dir), 3)
    for run in range(3):
        table.add(arriving.filter(F.col("delivery") == run), run)
    return table.read()


def connected_peaks(readings: DataFrame, width_s: int = BATCH_WIDTH_S, timeout_s: int = DEVICE_TIMEOUT_S) -> DataFrame:
    """The most devices connected at one moment per protocol and hour, and the first such moment.

    A device is connected from a batch until its timeout has passed, under the protocol of
    its latest batch. Every batch adds one device and takes it away at the next batch or
    after the timeout. Most of that cancels out before it is shuffled. The hours of a
    protocol are summed first, so that each hour starts with the devices it inherits.
    """
    batches = P.first_reading_per_batch(readings, width_s)
    follows = F.lead("batch_time").over(Window.partitionBy("id").orderBy("batch_time"))
    expiry = F.col("batch_time") + F.lit((timeout_s // width_s + 1) * width_s)
    spans = batches.select("protocol", F.col("batch_time").alias("start"), F.least(follows, expiry).alias("end"))
    ends = readings.agg(*(f(epoch_floor("timestamp", width_s)) for f in (F.min, F.max))).first()
    first, last = ends[0] or 0, ends[1] or 0
    change = F.explode(F.array(F.struct(F.col("start").alias("t"), F.lit(1).alias("n")), F.struct(F.col("end").alias("t"), F.lit(-1).alias("n"))))
    changes = spans.select("protocol", change.alias("c")).groupBy("protocol", "c.t").agg(F.sum("c.n").alias("n")).filter(F.col("t") <= last)
    starts = changes.groupBy("protocol").agg(F.min("t").alias("since")).select(
        "protocol", F.explode(F.sequence(F.col("since") - F.pmod("since", F.lit(HOUR_S)), F.lit(last), F.lit(HOUR_S))).alias("t"), F.lit(0).cast("long").alias("n")
    )
    moments = changes.union(starts.withColumn("t", F.greatest("t", F.lit(first)))).withColumn("hour", F.col("t") - F.pmod("t", F.lit(HOUR_S)))
    so_far = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1])
    hourly = moments.groupBy("protocol", "hour").agg(F.sum("n").alias("total"))
    inherited = hourly.select(F.col("protocol").alias("_p"), F.col("hour").alias("_h"), (F.sum("total").over(so_far("protocol", "hour")) - F.col("total")).alias("before"))
    within = moments.withColumn("inside", F.sum("n").over(so_far("protocol", "hour", "t")))
    levels = within.join(inherited, F.col("protocol").eqNullSafe(F.col("_p")) & (F.col("hour") == F.col("_h")))
    top = F.max(F.struct((F.col("before") + F.col("inside")).alias("peak"), (-F.col("t")).alias("t"))).alias("top")
    return levels.groupBy("protocol", "hour").agg(top).filter("top.peak > 0").select(
        F.timestamp_seconds("hour").alias("hour"), "protocol", "top.peak", F.timestamp_seconds(-F.col("top.t")).alias("peak_at")
    )


def peak_connected_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak number of connected devices per protocol and hour, for sizing listeners."""
    return connected_peaks(load_readings(spark, data_dir))
