"""Connected-devices queries: arrivals, running totals, runs and presence.

All share the presence operators; the defaults are the job's parameters
(5 s batches, 3,600 s device and protocol timeouts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.defaults import BATCH_WIDTH_S, DEVICE_TIMEOUT_S, PROTOCOL_TIMEOUT_S
from trackflow.functions.columns import utc_date
from trackflow.operators import presence as P
from trackflow.plans.readings import decode_log_to_table, load_readings, read_decoded, readings_cte
from trackflow.session import run_folder
from trackflow.sinks.files import overwrite_parquet, write_quarantine
from trackflow.sources.tables import read_message_log

# Deduplicated micro-batches in DuckDB SQL: one row per (batch_time, id), the
# reading with the lowest (topic, partition, offset), with the gap to the
# device's previous batch.
BATCH_GAPS_SQL = """
batched AS (
  SELECT epoch_us("timestamp") // 5000000 * 5 AS batch_time, id, protocol,
         topic, "partition", "offset"
  FROM readings
), deduped AS (
  SELECT * FROM batched
  QUALIFY row_number() OVER (PARTITION BY batch_time, id
                             ORDER BY topic, "partition", "offset") = 1
), gaps AS (
  SELECT *, batch_time - lag(batch_time) OVER (PARTITION BY id ORDER BY batch_time) AS gap
  FROM deduped
)"""

# Per-(batch, protocol) arrival counts and protocol runs in DuckDB SQL.
PROTOCOL_RUNS_SQL = """
counts AS (
  SELECT batch_time, protocol, count(*) AS n
  FROM gaps WHERE gap IS NULL OR gap > 3600
  GROUP BY batch_time, protocol
), starts AS (
  SELECT *, CASE WHEN batch_time - lag(batch_time) OVER (PARTITION BY protocol ORDER BY batch_time)
                      <= 3600 THEN 0 ELSE 1 END AS is_start
  FROM counts
), runs AS (
  SELECT *, sum(is_start) OVER (PARTITION BY protocol ORDER BY batch_time) AS run FROM starts
), totals AS (
  SELECT batch_time, protocol, run, n,
         CAST(sum(n) OVER (PARTITION BY protocol, run ORDER BY batch_time) AS BIGINT) AS total
  FROM runs
)"""

# Running count of newly connected devices per protocol (DuckDB SQL).
CONNECTED_DEVICES_SQL = readings_cte(
    f", {BATCH_GAPS_SQL.strip()}, {PROTOCOL_RUNS_SQL.strip()}\n"
    "SELECT batch_time, protocol, total FROM totals"
)

# One row per protocol run between total restarts (DuckDB SQL).
TOTALS_RUN_HISTORY_SQL = readings_cte(
    f", {BATCH_GAPS_SQL.strip()}, {PROTOCOL_RUNS_SQL.strip()}\n"
    "SELECT protocol, min(batch_time) AS run_start, max(batch_time) AS run_end,\n"
    "       count(*) AS batches, CAST(sum(n) AS BIGINT) AS final_total\n"
    "FROM totals GROUP BY protocol, run"
)

# Arrivals per protocol for several device timeouts (DuckDB SQL).
ARRIVALS_BY_TIMEOUT_SQL = readings_cte(
    f", {BATCH_GAPS_SQL.strip()}\n"
    """SELECT CAST(t.timeout_s AS INTEGER) AS timeout_s, protocol,
       count(*) AS arrivals, count(DISTINCT id) AS devices
FROM gaps, (VALUES (600), (1800), (3600), (3660), (7200)) t(timeout_s)
WHERE gap IS NULL OR gap > t.timeout_s
GROUP BY t.timeout_s, protocol"""
)

# Arrivals and reporting devices per UTC day and protocol (DuckDB SQL).
DEVICE_ARRIVALS_PER_DAY_SQL = readings_cte(
    f", {BATCH_GAPS_SQL.strip()}, "
    """arr AS (
  SELECT CAST(make_timestamp(batch_time * 1000000) AS DATE) AS day, protocol, count(*) AS arrivals
  FROM gaps WHERE gap IS NULL OR gap > 3600 GROUP BY ALL
), dev AS (
  SELECT CAST(make_timestamp(epoch_us("timestamp") // 5000000 * 5000000) AS DATE) AS day, protocol,
         count(DISTINCT id) AS devices
  FROM readings GROUP BY ALL
)
SELECT dev.day, dev.protocol, COALESCE(arr.arrivals, 0) AS arrivals, dev.devices
FROM dev LEFT JOIN arr ON dev.day = arr.day AND dev.protocol IS NOT DISTINCT FROM arr.protocol"""
)

# Devices still present at the last batch, per protocol of their latest batch (DuckDB SQL).
LIVE_DEVICE_COUNT_SQL = readings_cte(
    f", {BATCH_GAPS_SQL.strip()}, "
    """last AS (
  SELECT id, protocol, batch_time FROM deduped
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_time DESC) = 1
)
SELECT protocol, count(*) AS devices FROM last
WHERE batch_time >= (SELECT max(batch_time) FROM deduped) - 3600
GROUP BY protocol"""
)

# Devices whose presence has expired by the last batch (DuckDB SQL).
IDLE_DEVICES_SQL = readings_cte(
    f", {BATCH_GAPS_SQL.strip()}, "
    """last AS (SELECT id, max(batch_time) AS last_batch_time FROM deduped GROUP BY id),
bound AS (SELECT max(batch_time) AS t FROM deduped)
SELECT id, last_batch_time, bound.t - last_batch_time AS idle_seconds
FROM last, bound WHERE bound.t - last_batch_time > 3600"""
)

# Periods in which each device's presence had not expired (DuckDB SQL).
DEVICE_ONLINE_INTERVALS_SQL = readings_cte(
    f", {BATCH_GAPS_SQL.strip()}, "
    """numbered AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 3600 THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY batch_time ROWS UNBOUNDED PRECEDING) AS n
  FROM gaps
)
SELECT id, to_timestamp(min(batch_time)) AS online_from, to_timestamp(max(batch_time) + 3600) AS online_until,
       count(*) AS batches
FROM numbered GROUP BY id, n"""
)

# Running totals and live devices at the end of each UTC day (DuckDB SQL).
PROTOCOL_DAY_END_SQL = readings_cte(
    f", {BATCH_GAPS_SQL.strip()}, {PROTOCOL_RUNS_SQL.strip()}, "
    """t AS (
  SELECT CAST(make_timestamp(batch_time * 1000000) AS DATE) AS day, protocol,
         arg_max(total, batch_time) AS total_at_end
  FROM totals WHERE batch_time >= (batch_time // 86400 + 1) * 86400 - 5 - 3600
  GROUP BY ALL
), last_batch AS (
  SELECT id, CAST(make_timestamp(batch_time * 1000000) AS DATE) AS day,
         arg_max(protocol, batch_time) AS protocol
  FROM deduped WHERE batch_time >= (batch_time // 86400 + 1) * 86400 - 5 - 3600
  GROUP BY ALL
), live AS (SELECT day, protocol, count(*) AS live_devices FROM last_batch GROUP BY ALL)
SELECT COALESCE(t.day, live.day) AS day, COALESCE(t.protocol, live.protocol) AS protocol,
       COALESCE(t.total_at_end, 0) AS total_at_end, COALESCE(live.live_devices, 0) AS live_devices
FROM t FULL OUTER JOIN live ON t.day = live.day AND t.protocol IS NOT DISTINCT FROM live.protocol"""
)

# Each device arrival with the position of the reading that counted (DuckDB SQL).
DEVICE_ARRIVALS_SQL = readings_cte(
    f", {BATCH_GAPS_SQL.strip()}\n"
    """SELECT batch_time, id, protocol, topic, "partition", "offset"
FROM gaps WHERE gap IS NULL OR gap > 3600"""
)


def connected_devices_job(
    spark: SparkSession,
    envelopes: DataFrame,
    output_path: str,
    quarantine_path: str,
    width_s: int = BATCH_WIDTH_S,
    device_timeout_s: int = DEVICE_TIMEOUT_S,
    protocol_timeout_s: int = PROTOCOL_TIMEOUT_S,
) -> DataFrame:
    """Batch connected-devices job over a message log.

    Decodes once into a durable decoded table next to the output, writes the
    quarantine (rejected records with their reason) and the running totals
    ``(batch_time, protocol, total)`` as Parquet, and returns them read back.
    """
    decoded_path = f"{output_path.rstrip('/')}_decoded"
    decode_log_to_table(envelopes, decoded_path)
    readings, rejects = read_decoded(spark, decoded_path)
    write_quarantine(rejects, quarantine_path)
    totals = P.running_totals(readings, width_s, device_timeout_s, protocol_timeout_s)
    overwrite_parquet(totals, output_path)
    return spark.read.parquet(output_path)


def connected_devices_batch(
    spark: SparkSession,
    data_dir: str,
    width_s: int = BATCH_WIDTH_S,
    device_timeout_s: int = DEVICE_TIMEOUT_S,
    protocol_timeout_s: int = PROTOCOL_TIMEOUT_S,
) -> DataFrame:
    """Running count of newly connected devices per protocol over the whole log.

    One row per micro-batch and protocol that gained a device:
    ``batch_time, protocol, total``. Rejected records go to a quarantine in
    the run folder.
    """
    out = run_folder(spark, "connected-devices")
    return connected_devices_job(
        spark,
        read_message_log(spark, data_dir),
        f"{out}/totals",
        f"{out}/quarantine",
        width_s,
        device_timeout_s,
        protocol_timeout_s,
    )


def totals_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per protocol run between total restarts.

    ``protocol, run_start, run_end, batches, final_total``: when the run began
    and ended (batch times), how many batches gained devices in it, and its
    final total (the run's arrivals).
    """
    counts = P.count_arrivals(P.device_arrivals(load_readings(spark, data_dir)))
    runs = P.protocol_runs(counts)
    return runs.groupBy("protocol", "run").agg(
        F.min("batch_time").alias("run_start"),
        F.max("batch_time").alias("run_end"),
        F.count(F.lit(1)).alias("batches"),
        F.sum("n").cast("long").alias("final_total"),
    ).drop("run")


ARRIVAL_TIMEOUTS_S = (600, 1800, 3600, 3660, 7200)


def arrivals_by_timeout(
    spark: SparkSession, data_dir: str, timeouts_s: tuple[int, ...] = ARRIVAL_TIMEOUTS_S
) -> DataFrame:
    """Device arrivals per protocol for several idle timeouts.

    The batch gaps are computed once; each gap is then tested against every
    timeout. Distinct devices are counted by a two-level aggregation (per
    device first), which avoids a distinct-aggregate expansion.
    """
    batches = P.flag_new_devices(P.first_reading_per_batch(load_readings(spark, data_dir)))
    gap = F.col("batch_time") - F.col("prev_batch_time")
    per_timeout = batches.select(
        "id",
        "protocol",
        gap.alias("gap"),
        F.explode(F.array(*[F.lit(t) for t in timeouts_s])).alias("timeout_s"),
    ).filter(F.col("gap").isNull() | (F.col("gap") > F.col("timeout_s")))
    per_device = per_timeout.groupBy("timeout_s", "protocol", "id").agg(
        F.count(F.lit(1)).alias("a")
    )
    return per_device.groupBy("timeout_s", "protocol").agg(
        F.sum("a").cast("long").alias("arrivals"), F.count(F.lit(1)).alias("devices")
    ).select(F.col("timeout_s").cast("int"), "protocol", "arrivals", "devices")


def device_arrivals_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and protocol: device arrivals counted by the totals, and reporting devices."""
    readings = load_readings(spark, data_dir)
    day = utc_date(F.timestamp_seconds(F.col("batch_time")))
    arrivals = (
        P.device_arrivals(readings)
        .groupBy(day.alias("day"), "protocol")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    devices = (
        P.with_batch_time(readings)
        .groupBy(day.alias("day"), "protocol", "id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("day", "protocol")
        .agg(F.count(F.lit(1)).alias("devices"))
    )
    joined = devices.join(
        arrivals,
        (devices["day"] == arrivals["day"]) & devices["protocol"].eqNullSafe(arrivals["protocol"]),
        "left",
    )
    return joined.select(
        devices["day"],
        devices["protocol"],
        F.coalesce(arrivals["arrivals"], F.lit(0)).cast("long").alias("arrivals"),
        devices["devices"],
    )


def live_device_count_as_of(
    spark: SparkSession, data_dir: str, as_of: int | None = None, device_timeout_s: int = DEVICE_TIMEOUT_S
) -> DataFrame:
    """Devices whose presence has not expired at ``as_of``, per protocol of their latest batch.

    ``as_of`` is in epoch seconds; the default is the largest batch_time.
    """
    readings = load_readings(spark, data_dir)
    if as_of is None:
        as_of = P.max_batch_time(readings)
    last = P.latest_batch_per_device(readings, as_of)
    return (
        last.filter(F.col("last_batch_time") >= F.lit(as_of) - F.lit(device_timeout_s))
        .groupBy("protocol")
        .agg(F.count(F.lit(1)).alias("devices"))
    )


def idle_devices_as_of(
    spark: SparkSession, data_dir: str, as_of: int | None = None, device_timeout_s: int = DEVICE_TIMEOUT_S
) -> DataFrame:
    """Devices seen at or before ``as_of`` whose presence has expired by then."""
    readings = load_readings(spark, data_dir)
    if as_of is None:
        as_of = P.max_batch_time(readings)
    last = P.with_batch_time(readings).filter(F.col("batch_time") <= F.lit(as_of))
    last = last.groupBy("id").agg(F.max("batch_time").alias("last_batch_time"))
    return last.select(
        "id",
        "last_batch_time",
        (F.lit(as_of) - F.col("last_batch_time")).cast("long").alias("idle_seconds"),
    ).filter(F.col("idle_seconds") > F.lit(device_timeout_s))


def device_arrivals_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device arrival (a device new in its batch) with the reading that counted."""
    return P.device_arrivals(load_readings(spark, data_dir))


def device_online_intervals(
    spark: SparkSession, data_dir: str, device_timeout_s: int = DEVICE_TIMEOUT_S
) -> DataFrame:
    """Periods in which each device's presence had not expired.

    A period starts at a batch in which the device is new and ends when its
    presence expires: ``device_timeout_s`` after its last batch of the period.
    ``batches`` counts the period's 5 s batches with a reading. After
    deduplication a device has at most one row per batch, so the per-device
    window is bounded by time, not by reading volume.
    """
    flagged = P.flag_new_devices(P.first_reading_per_batch(load_readings(spark, data_dir)), device_timeout_s)
    by_device = Window.partitionBy("id").orderBy("batch_time").rowsBetween(Window.unboundedPreceding, 0)
    numbered = flagged.withColumn("_n", F.sum(F.col("is_new").cast("int")).over(by_device))
    return numbered.groupBy("id", "_n").agg(
        F.timestamp_seconds(F.min("batch_time")).alias("online_from"),
        F.timestamp_seconds(F.max("batch_time") + F.lit(device_timeout_s)).alias("online_until"),
        F.count(F.lit(1)).alias("batches"),
    ).drop("_n")


def protocol_totals_at_day_end(
    spark: SparkSession,
    data_dir: str,
    device_timeout_s: int = DEVICE_TIMEOUT_S,
    protocol_timeout_s: int = PROTOCOL_TIMEOUT_S,
) -> DataFrame:
    """Per UTC day and protocol: the running total and the live devices at the day's last batch.

    The total is that of the protocol's last totals row at most
    ``protocol_timeout_s`` before the day's last batch (0 once the run has
    lapsed); live devices are those whose latest batch lies within
    ``device_timeout_s`` of it, counted under that batch's protocol. Both
    timeouts are shorter than a day, so only each day's last hour is read: no
    day-by-protocol grid is built. Pairs with neither are left out.
    """
    width = BATCH_WIDTH_S
    day_last_batch = (F.floor(F.col("batch_time") / F.lit(86400)) + 1) * 86400 - width
    day = utc_date(F.timestamp_seconds(F.col("batch_time")))
    readings = load_readings(spark, data_dir)
    batches = P.first_reading_per_batch(readings, width)
    counts = P.count_arrivals(P.device_arrivals(readings, width, device_timeout_s))
    totals = P.protocol_runs(counts, protocol_timeout_s)
    at_end = (
        totals.filter(F.col("batch_time") >= day_last_batch - protocol_timeout_s)
        .groupBy(day.alias("day"), "protocol")
        .agg(F.max(F.struct("batch_time", "total")).alias("_l"))
        .select("day", "protocol", F.col("_l.total").cast("long").alias("total_at_end"))
    )
    live = (
        batches.filter(F.col("batch_time") >= day_last_batch - device_timeout_s)
        .groupBy(day.alias("day"), "id")
        .agg(F.max(F.struct("batch_time", "protocol")).alias("_l"))
        .groupBy("day", F.col("_l.protocol").alias("protocol"))
        .agg(F.count(F.lit(1)).alias("live_devices"))
    )
    joined = at_end.join(
        live, (at_end["day"] == live["day"]) & at_end["protocol"].eqNullSafe(live["protocol"]), "full_outer"
    )
    return joined.select(
        F.coalesce(at_end["day"], live["day"]).alias("day"),
        F.coalesce(at_end["protocol"], live["protocol"]).alias("protocol"),
        F.coalesce(at_end["total_at_end"], F.lit(0)).cast("long").alias("total_at_end"),
        F.coalesce(live["live_devices"], F.lit(0)).cast("long").alias("live_devices"),
    )
