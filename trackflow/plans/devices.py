"""Per-device and per-hour analytics over the accepted readings.

Distinct-device counts use two-level aggregation (per device first, then per
group) so that no distinct-aggregate expansion or per-group set is built.
Ordered per-device scans (sessions, stops, fuel drops, report gaps) use the
chunked sequence operators, so a hot device is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.defaults import DEVICE_TIMEOUT_S
from trackflow.functions.columns import seconds_between, utc_hour
from trackflow.operators.sequence import hour_chunk, with_previous, with_running_sum
from trackflow.operators.topk import top_k_per_group
from trackflow.plans.readings import load_readings, readings_cte
from trackflow.session import reliable_checkpoint
from trackflow.sources.tables import read_routes

POSITION = ("timestamp", "topic", "partition", "offset")
HOUR_SQL = 'to_timestamp(epoch_us("timestamp") // 3600000000 * 3600)'

# Distinct devices and readings per protocol and UTC hour (DuckDB SQL).
HOURLY_DEVICES_SQL = readings_cte(
    f"SELECT {HOUR_SQL} AS hour, protocol, count(DISTINCT id) AS devices, count(*) AS readings\n"
    "FROM readings GROUP BY ALL"
)

# Speed statistics per protocol and UTC hour (DuckDB SQL).
HOURLY_SPEED_SQL = readings_cte(
    f"SELECT {HOUR_SQL} AS hour, protocol, count(*) AS readings, avg(speed) AS avg_speed,\n"
    "       max(speed) AS max_speed, avg(CASE WHEN speed > 0 THEN 1.0 ELSE 0.0 END) AS moving_share\n"
    "FROM readings GROUP BY ALL"
)

# Device dimension (DuckDB SQL).
DEVICE_DIRECTORY_SQL = readings_cte(
    """SELECT id, min("timestamp") AS first_ts, max("timestamp") AS last_ts, count(*) AS readings,
       COALESCE(list_sort(list(DISTINCT protocol) FILTER (WHERE protocol IS NOT NULL)), []) AS protocols,
       list_sort(list(DISTINCT topic)) AS topics
FROM readings GROUP BY id"""
)

# Latest reading per device (DuckDB SQL).
DEVICE_LAST_POSITION_SQL = readings_cte(
    """SELECT id, "timestamp" AS last_ts, lat, lon, speed, fuel, protocol FROM readings
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) = 1"""
)

# Devices with more than one protocol text (DuckDB SQL).
DEVICE_PROTOCOL_CONFLICTS_SQL = readings_cte(
    """SELECT id, list_sort(list(DISTINCT protocol) FILTER (WHERE protocol IS NOT NULL)) AS protocols,
       bool_or(protocol IS NULL) AS has_null, count(*) AS readings
FROM readings GROUP BY id
HAVING count(DISTINCT protocol) + max(CASE WHEN protocol IS NULL THEN 1 ELSE 0 END) >= 2"""
)

# Gaps between a device's distinct report times (DuckDB SQL).
DEVICE_REPORT_INTERVAL_SQL = readings_cte(
    """, ts AS (SELECT DISTINCT id, "timestamp" FROM readings),
g AS (
  SELECT id, (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp")))
             / 1e6 AS gap
  FROM ts
)
SELECT id, count(gap) AS gaps, min(gap) AS min_gap,
       list_sort(list(gap))[CAST(ceil(count(gap) / 2.0) AS BIGINT)] AS median_gap, max(gap) AS max_gap
FROM g WHERE gap IS NOT NULL GROUP BY id"""
)

# Connection sessions split by more than the idle timeout (DuckDB SQL).
DEVICE_SESSIONS_SQL = readings_cte(
    """, g AS (
  SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL
                   OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 3600000000
                 THEN 1 ELSE 0 END AS s
  FROM readings WINDOW w AS (PARTITION BY id ORDER BY "timestamp", topic, "partition", "offset")
), n AS (
  SELECT *, sum(s) OVER (PARTITION BY id ORDER BY "timestamp", topic, "partition", "offset"
                         ROWS UNBOUNDED PRECEDING) AS sess
  FROM g
)
SELECT id, min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*) AS readings, max(speed) AS max_speed
FROM n GROUP BY id, sess"""
)

# Sudden fuel drops between consecutive readings (DuckDB SQL).
FUEL_LEVEL_DROPS_SQL = readings_cte(
    """, p AS (
  SELECT id, "timestamp" AS to_ts, fuel AS fuel_after,
         lag("timestamp") OVER w AS from_ts, lag(fuel) OVER w AS fuel_before
  FROM readings WHERE fuel <> 0
  WINDOW w AS (PARTITION BY id ORDER BY "timestamp", topic, "partition", "offset")
)
SELECT id, from_ts, to_ts, fuel_before, fuel_after, fuel_before - fuel_after AS fuel_drop
FROM p WHERE fuel_before - fuel_after >= 10 AND epoch_us(to_ts) - epoch_us(from_ts) <= 600000000"""
)

# Periods of zero speed lasting at least five minutes (DuckDB SQL).
STATIONARY_PERIODS_SQL = readings_cte(
    """, g AS (
  SELECT *, CASE WHEN speed = 0 AND (lag(speed) OVER w IS NULL OR lag(speed) OVER w <> 0
                     OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 3600000000)
                 THEN 1 ELSE 0 END AS s
  FROM readings WINDOW w AS (PARTITION BY id ORDER BY "timestamp", topic, "partition", "offset")
), n AS (
  SELECT *, sum(s) OVER (PARTITION BY id ORDER BY "timestamp", topic, "partition", "offset"
                         ROWS UNBOUNDED PRECEDING) AS stop
  FROM g
)
SELECT id, min("timestamp") AS stop_start, max("timestamp") AS stop_end, count(*) AS readings,
       arg_min(lat, ("timestamp", topic, "partition", "offset")) AS lat,
       arg_min(lon, ("timestamp", topic, "partition", "offset")) AS lon
FROM n WHERE speed = 0 GROUP BY id, stop
HAVING epoch_us(max("timestamp")) - epoch_us(min("timestamp")) >= 300000000"""
)

# Trips: runs of moving readings between stops, with distance and fuel (DuckDB SQL).
DEVICE_TRIP_SEGMENTS_SQL = readings_cte(
    """, g AS (
  SELECT *, lag(speed) OVER w AS prev_speed, lag("timestamp") OVER w AS prev_ts,
         lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
  FROM readings WINDOW w AS (PARTITION BY id ORDER BY "timestamp", topic, "partition", "offset")
), s AS (
  SELECT *, CASE WHEN speed > 0 AND (prev_speed IS NULL OR prev_speed <= 0
                     OR epoch_us("timestamp") - epoch_us(prev_ts) > 3600000000) THEN 1 ELSE 0 END AS start
  FROM g
), n AS (
  SELECT *, sum(start) OVER (PARTITION BY id ORDER BY "timestamp", topic, "partition", "offset"
                             ROWS UNBOUNDED PRECEDING) AS trip
  FROM s
), d AS (
  SELECT *, CASE WHEN start = 0 AND NOT (lat = 0 AND lon = 0) AND NOT (prev_lat = 0 AND prev_lon = 0)
                 THEN 2 * 6371.0 * asin(sqrt(least(1.0,
                        pow(sin((radians(lat) - radians(prev_lat)) / 2), 2)
                        + cos(radians(prev_lat)) * cos(radians(lat))
                          * pow(sin((radians(lon) - radians(prev_lon)) / 2), 2))))
                 ELSE 0 END AS km
  FROM n WHERE speed > 0
)
SELECT id, min("timestamp") AS trip_start, max("timestamp") AS trip_end, count(*) AS readings,
       round(sum(km), 3) AS distance_km, max(speed) AS max_speed,
       arg_min(fuel, ("timestamp", topic, "partition", "offset")) AS fuel_start,
       arg_max(fuel, ("timestamp", topic, "partition", "offset")) AS fuel_end
FROM d GROUP BY id, trip"""
)

# The 100 busiest devices per protocol (DuckDB SQL).
TOP_DEVICES_SQL = readings_cte(
    """, c AS (SELECT protocol, id, count(*) AS readings FROM readings GROUP BY ALL)
SELECT protocol, CAST(row_number() OVER (PARTITION BY protocol ORDER BY readings DESC, id) AS INTEGER) AS rank,
       id, readings
FROM c QUALIFY rank <= 100"""
)

# Devices that report latitudes beyond 90 degrees (DuckDB SQL).
SWAPPED_COORDINATES_SQL = readings_cte(
    """SELECT id, count(*) AS readings, count(*) FILTER (WHERE abs(lat) > 90) AS impossible,
       count(*) FILTER (WHERE lat = 0 AND lon = 0) AS no_fix,
       count(*) FILTER (WHERE abs(lat) > 90) / count(*) AS share
FROM readings GROUP BY id HAVING count(*) FILTER (WHERE abs(lat) > 90) > 0"""
)

# Readings and devices per 0.01-degree cell (DuckDB SQL).
POSITION_GRID_SQL = readings_cte(
    """SELECT CAST(floor(lat * 100) AS BIGINT) AS cell_lat, CAST(floor(lon * 100) AS BIGINT) AS cell_lon,
       count(*) AS readings, count(DISTINCT id) AS devices
FROM readings WHERE NOT (lat = 0 AND lon = 0) GROUP BY ALL"""
)

# Readings on a topic other than their protocol's route (DuckDB SQL).
ROUTE_MISMATCH_SQL = readings_cte(
    """, r AS (
  SELECT readings.*, COALESCE(protocol_routes.topic, 'H02') AS expected_topic
  FROM readings LEFT JOIN protocol_routes ON readings.protocol = protocol_routes.protocol
)
SELECT protocol, topic, expected_topic, count(*) AS readings, count(DISTINCT id) AS devices
FROM r WHERE topic <> expected_topic GROUP BY ALL"""
)


def _hour(ts: str = "timestamp"):
    return utc_hour(ts)


def hourly_devices_per_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct devices and readings per protocol and UTC hour."""
    per_device = (
        load_readings(spark, data_dir)
        .groupBy(_hour().alias("hour"), "protocol", "id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_device.groupBy("hour", "protocol").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("n").cast("long").alias("readings")
    )


def hourly_speed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, mean and maximum speed, and share of moving readings per protocol and hour."""
    return (
        load_readings(spark, data_dir)
        .groupBy(_hour().alias("hour"), "protocol")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("speed").alias("avg_speed"),
            F.max("speed").alias("max_speed"),
            F.avg(F.when(F.col("speed") > 0, 1.0).otherwise(0.0)).alias("moving_share"),
        )
    )


def device_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per device: first and last appearance, volume, protocols and topics."""
    return load_readings(spark, data_dir).groupBy("id").agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.array_sort(F.collect_set("protocol")).alias("protocols"),
        F.array_sort(F.collect_set("topic")).alias("topics"),
    )


def device_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest reading of every device (by timestamp, then by position)."""
    latest = F.max(
        F.struct(*POSITION, "lat", "lon", "speed", "fuel", "protocol")
    ).alias("r")
    return load_readings(spark, data_dir).groupBy("id").agg(latest).select(
        "id",
        F.col("r.timestamp").alias("last_ts"),
        "r.lat",
        "r.lon",
        "r.speed",
        "r.fuel",
        "r.protocol",
    )


def device_protocol_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose readings carry more than one protocol text (null counts as one)."""
    per_device = load_readings(spark, data_dir).groupBy("id").agg(
        F.array_sort(F.collect_set("protocol")).alias("protocols"),
        F.max(F.col("protocol").isNull()).alias("has_null"),
        F.count(F.lit(1)).alias("readings"),
    )
    values = F.size("protocols") + F.when(F.col("has_null"), 1).otherwise(0)
    return per_device.filter(values >= 2)


def device_report_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: number of gaps between distinct report times, and min, lower median, max gap.

    The median is exact: gaps are counted per (device, gap value), and a
    cumulative count over those distinct values finds the ceil(n/2)-th gap.
    """
    times = reliable_checkpoint(
        load_readings(spark, data_dir).groupBy("id", "timestamp").agg(F.count(F.lit(1)).alias("_n"))
    )
    times = with_previous(times, ["id"], ["timestamp"], [], hour_chunk())
    gaps = times.select("id", seconds_between("timestamp", "prev_timestamp").alias("gap")).filter(
        F.col("gap").isNotNull()
    )
    hist = gaps.groupBy("id", "gap").agg(F.count(F.lit(1)).alias("c"))
    # Cumulative counts over a device's distinct gaps, chunked by the gap's
    # order of magnitude so that a device with many distinct gaps is spread.
    magnitude = F.floor(F.log2(F.col("gap") + F.lit(1.0)) * F.lit(16.0))
    hist = with_running_sum(hist, ["id"], ["gap"], "c", magnitude, "cum")
    totals = gaps.groupBy("id").agg(
        F.count(F.lit(1)).alias("gaps"), F.min("gap").alias("min_gap"), F.max("gap").alias("max_gap")
    )
    ranked = hist.join(totals, "id")
    median = ranked.filter(F.col("cum") >= F.ceil(F.col("gaps") / 2)).groupBy("id").agg(
        F.min("gap").alias("median_gap")
    )
    return totals.join(median, "id").select("id", "gaps", "min_gap", "median_gap", "max_gap")


def _sequenced(readings: DataFrame, values: list[str]) -> DataFrame:
    """Readings with their device's previous reading, materialized once.

    The input is narrowed and checkpointed first: the sequence operators read
    it twice (rows and per-chunk summary), and a later pass reads the result
    again, so the JSON is decoded once and later passes read compact Parquet.
    """
    narrow = reliable_checkpoint(readings)
    return reliable_checkpoint(with_previous(narrow, ["id"], list(POSITION), values, hour_chunk()))


def device_sessions(
    spark: SparkSession, data_dir: str, device_timeout_s: int = DEVICE_TIMEOUT_S
) -> DataFrame:
    """Connection sessions: a new one starts after more than the timeout without readings."""
    seq = _sequenced(load_readings(spark, data_dir).select("id", "speed", *POSITION), [])
    starts = seq.withColumn(
        "_start",
        F.when(
            F.col("prev_timestamp").isNull()
            | (seconds_between("timestamp", "prev_timestamp") > device_timeout_s),
            1,
        ).otherwise(0),
    )
    numbered = with_running_sum(starts, ["id"], list(POSITION), "_start", hour_chunk(), "_session")
    return numbered.groupBy("id", "_session").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("readings"),
        F.max("speed").alias("max_speed"),
    ).drop("_session")


def fuel_level_drops(
    spark: SparkSession, data_dir: str, min_drop: int = 10, max_seconds: int = 600
) -> DataFrame:
    """Falls of at least ``min_drop`` in fuel between consecutive readings within ``max_seconds``.

    Readings with fuel 0 (often an absent field) are left out.
    """
    readings = load_readings(spark, data_dir).filter(F.col("fuel") != 0).select("id", "fuel", *POSITION)
    seq = _sequenced(readings, ["fuel"])
    drop = F.col("prev_fuel") - F.col("fuel")
    return seq.filter(
        (drop >= min_drop) & (seconds_between("timestamp", "prev_timestamp") <= max_seconds)
    ).select(
        "id",
        F.col("prev_timestamp").alias("from_ts"),
        F.col("timestamp").alias("to_ts"),
        F.col("prev_fuel").alias("fuel_before"),
        F.col("fuel").alias("fuel_after"),
        drop.alias("fuel_drop"),
    )


def stationary_periods(
    spark: SparkSession, data_dir: str, min_seconds: int = 300, max_gap_s: int = DEVICE_TIMEOUT_S
) -> DataFrame:
    """Runs of consecutive zero-speed readings lasting at least ``min_seconds``.

    A run breaks at a moving reading or at a gap of more than ``max_gap_s``.
    """
    readings = load_readings(spark, data_dir).select("id", "speed", "lat", "lon", *POSITION)
    seq = _sequenced(readings, ["speed"])
    starts = seq.withColumn(
        "_start",
        F.when(
            (F.col("speed") == 0)
            & (
                F.col("prev_speed").isNull()
                | (F.col("prev_speed") != 0)
                | (seconds_between("timestamp", "prev_timestamp") > max_gap_s)
            ),
            1,
        ).otherwise(0),
    )
    numbered = with_running_sum(starts, ["id"], list(POSITION), "_start", hour_chunk(), "_stop")
    stops = numbered.filter(F.col("speed") == 0).groupBy("id", "_stop").agg(
        F.min("timestamp").alias("stop_start"),
        F.max("timestamp").alias("stop_end"),
        F.count(F.lit(1)).alias("readings"),
        F.min(F.struct(*POSITION, "lat", "lon")).alias("_first"),
    )
    return stops.filter(seconds_between("stop_end", "stop_start") >= min_seconds).select(
        "id", "stop_start", "stop_end", "readings", F.col("_first.lat").alias("lat"), F.col("_first.lon").alias("lon")
    )


def top_devices_by_readings(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` busiest devices per protocol, ranked by readings then id."""
    counts = load_readings(spark, data_dir).groupBy("protocol", "id").agg(
        F.count(F.lit(1)).alias("readings")
    )
    ranked = top_k_per_group(
        counts,
        ["protocol"],
        [F.col("readings").desc(), F.col("id").asc()],
        k,
        salt=F.xxhash64("id"),
    )
    return ranked.select("protocol", F.col("rank").cast("int"), "id", "readings")


def swapped_coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices reporting latitudes beyond 90 degrees, a sign of swapped coordinates."""
    lat, lon = F.col("lat"), F.col("lon")
    per_device = load_readings(spark, data_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.abs(lat) > 90, 1)).alias("impossible"),
        F.count(F.when((lat == 0) & (lon == 0), 1)).alias("no_fix"),
    )
    return per_device.filter(F.col("impossible") > 0).withColumn(
        "share", F.col("impossible") / F.col("readings")
    )


def grid_cells(readings: DataFrame, cell_size: float = 0.01) -> DataFrame:
    """Add ``cell_lat`` and ``cell_lon``: floor of the reported coordinates per cell size."""
    scale = 1.0 / cell_size
    return readings.withColumns(
        {
            "cell_lat": F.floor(F.col("lat") * F.lit(scale)).cast("long"),
            "cell_lon": F.floor(F.col("lon") * F.lit(scale)).cast("long"),
        }
    )


def with_fix(readings: DataFrame) -> DataFrame:
    """Readings with a position fix (not lat = lon = 0)."""
    return readings.filter(~((F.col("lat") == 0) & (F.col("lon") == 0)))


def position_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and distinct devices per 0.01-degree grid cell (coordinates as reported)."""
    cells = grid_cells(with_fix(load_readings(spark, data_dir)))
    per_device = cells.groupBy("cell_lat", "cell_lon", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("cell_lat", "cell_lon").agg(
        F.sum("n").cast("long").alias("readings"), F.count(F.lit(1)).alias("devices")
    )


def route_mismatch_audit(spark: SparkSession, data_dir: str, default_topic: str = "H02") -> DataFrame:
    """Readings published on a topic other than their protocol's route."""
    routes = read_routes(spark, data_dir).select(
        F.col("protocol").alias("_route_protocol"), F.col("topic").alias("_route_topic")
    )
    readings = load_readings(spark, data_dir)
    joined = readings.join(routes, readings["protocol"] == routes["_route_protocol"], "left")
    expected = F.coalesce(F.col("_route_topic"), F.lit(default_topic))
    mismatched = joined.withColumn("expected_topic", expected).filter(
        F.col("topic") != F.col("expected_topic")
    )
    per_device = mismatched.groupBy("protocol", "topic", "expected_topic", "id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_device.groupBy("protocol", "topic", "expected_topic").agg(
        F.sum("n").cast("long").alias("readings"), F.count(F.lit(1)).alias("devices")
    )


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2):
    """Great-circle distance in km between two positions given in degrees."""
    rl1, rl2 = F.radians(lat1), F.radians(lat2)
    a = F.pow(F.sin((rl2 - rl1) / 2), 2) + F.cos(rl1) * F.cos(rl2) * F.pow(
        F.sin((F.radians(lon2) - F.radians(lon1)) / 2), 2
    )
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def device_trip_segments(
    spark: SparkSession, data_dir: str, max_gap_s: int = DEVICE_TIMEOUT_S
) -> DataFrame:
    """Trips: runs of consecutive moving readings of a device, between stops.

    A trip starts at a moving reading (speed above 0) whose previous reading
    stood still, or came more than ``max_gap_s`` earlier. Per trip: start and
    end time, readings, distance in km (great-circle steps between consecutive
    readings with a fix, rounded to metres), top speed, and fuel at the first
    and last reading.
    """
    readings = load_readings(spark, data_dir).select("id", "speed", "fuel", "lat", "lon", *POSITION)
    seq = _sequenced(readings, ["speed", "lat", "lon"])
    start = (F.col("speed") > 0) & (
        F.col("prev_speed").isNull()
        | (F.col("prev_speed") <= 0)
        | (seconds_between("timestamp", "prev_timestamp") > max_gap_s)
    )
    starts = seq.withColumn("_start", F.when(start, 1).otherwise(0))
    numbered = with_running_sum(starts, ["id"], list(POSITION), "_start", hour_chunk(), "_trip")
    fixes = ~((F.col("lat") == 0) & (F.col("lon") == 0)) & ~((F.col("prev_lat") == 0) & (F.col("prev_lon") == 0))
    step = F.when(
        (F.col("_start") == 0) & fixes, haversine_km("prev_lat", "prev_lon", "lat", "lon")
    ).otherwise(F.lit(0.0))
    moving = numbered.filter(F.col("speed") > 0).withColumn("_km", step)
    return moving.groupBy("id", "_trip").agg(
        F.min("timestamp").alias("trip_start"),
        F.max("timestamp").alias("trip_end"),
        F.count(F.lit(1)).alias("readings"),
        F.round(F.sum("_km"), 3).alias("distance_km"),
        F.max("speed").alias("max_speed"),
        F.min(F.struct(*POSITION, "fuel")).alias("_first"),
        F.max(F.struct(*POSITION, "fuel")).alias("_last"),
    ).select(
        "id", "trip_start", "trip_end", "readings", "distance_km", "max_speed",
        F.col("_first.fuel").alias("fuel_start"), F.col("_last.fuel").alias("fuel_end"),
    )
