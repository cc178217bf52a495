"""The archive an older job wrote: migration to typed columns, reconciliation with the log,
and a check that its batch ranges cover the log without gaps or overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.functions.decode import decode_values
from trackflow.operators.ranges import count_in_ranges
from trackflow.plans.readings import DECODED, decoded_log
from trackflow.schemas import LEGACY_COLUMNS
from trackflow.session import run_folder
from trackflow.sinks.files import append_parquet
from trackflow.sources.tables import read_legacy_archive, read_message_log

_INTEGER_TEXT = r"^[+-]?[0-9]+$"

# Typed, de-duplicated legacy archive (DuckDB SQL).
LEGACY_MIGRATE_SQL = """
SELECT lat, lon, fuel, speed, CAST(fromOffset AS BIGINT) AS fromOffset,
       CAST(untilOffset AS BIGINT) AS untilOffset, CAST(kafkaPartition AS INTEGER) AS kafkaPartition, topic
FROM (SELECT DISTINCT * FROM legacy_archive)
WHERE regexp_full_match(fromOffset, '[+-]?[0-9]+') AND regexp_full_match(untilOffset, '[+-]?[0-9]+')
  AND regexp_full_match(kafkaPartition, '[+-]?[0-9]+')
"""

# Archive ranges whose row count differs from the readable records in them (DuckDB SQL).
ARCHIVE_RECONCILE_SQL = """
WITH ranges AS (
  SELECT topic, CAST(kafkaPartition AS INTEGER) AS kafkaPartition, CAST(fromOffset AS BIGINT) AS fromOffset,
         CAST(untilOffset AS BIGINT) AS untilOffset, count(*) AS archived
  FROM legacy_archive GROUP BY ALL
), src AS (
  SELECT topic, "partition", "offset",
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value)::JSON END AS j
  FROM message_log
), rec AS (
  SELECT topic, "partition", "offset",
    (j IS NOT NULL AND json_type(j) = 'OBJECT'
     AND (json_type(j, '$.id') IS NULL OR json_type(j, '$.id') = 'NULL'
          OR (json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract(j, '$.id') AS INTEGER) IS NOT NULL))
     AND (json_type(j, '$.fuel') IS NULL OR json_type(j, '$.fuel') = 'NULL'
          OR (json_type(j, '$.fuel') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract(j, '$.fuel') AS INTEGER) IS NOT NULL))
     AND (json_type(j, '$.speed') IS NULL OR json_type(j, '$.speed') = 'NULL'
          OR TRY_CAST(json_extract_string(j, '$.speed') AS DOUBLE) BETWEEN -2147483648 AND 2147483647)
     AND (json_type(j, '$.lat') IS NULL OR json_type(j, '$.lat') IN ('NULL', 'UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE'))
     AND (json_type(j, '$.lon') IS NULL OR json_type(j, '$.lon') IN ('NULL', 'UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE'))
     AND (json_type(j, '$.protocol') IS NULL OR json_type(j, '$.protocol') IN ('NULL', 'VARCHAR'))
     AND (json_type(j, '$.metaData') IS NULL OR json_type(j, '$.metaData') = 'NULL'
          OR (json_type(j, '$.metaData') = 'OBJECT'
              AND COALESCE(list_bool_and(list_transform(json_extract(j, '$.metaData.*'),
                                                        lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), TRUE)))
    ) AS readable
  FROM src
), counted AS (
  SELECT r.topic, r.kafkaPartition, r.fromOffset, r.untilOffset, r.archived,
         count(rec."offset") AS records, count(*) FILTER (WHERE rec.readable) AS readable
  FROM ranges r LEFT JOIN rec ON rec.topic = r.topic AND rec."partition" = r.kafkaPartition
                            AND rec."offset" >= r.fromOffset AND rec."offset" < r.untilOffset
  GROUP BY ALL
)
SELECT topic, kafkaPartition, fromOffset, untilOffset, archived, records, readable,
       CASE WHEN readable > 0 AND archived > readable AND archived % readable = 0
            THEN 'doubled' ELSE 'mismatch' END AS status
FROM counted WHERE archived <> readable
"""

# Gaps and overlaps between consecutive archive ranges (DuckDB SQL).
ARCHIVE_COVERAGE_SQL = """
WITH ranges AS (
  SELECT DISTINCT topic, CAST(kafkaPartition AS INTEGER) AS kafkaPartition,
         CAST(fromOffset AS BIGINT) AS fromOffset, CAST(untilOffset AS BIGINT) AS untilOffset
  FROM legacy_archive
), p AS (
  SELECT *, lag(untilOffset) OVER (PARTITION BY topic, kafkaPartition ORDER BY fromOffset, untilOffset) AS prev_until
  FROM ranges
), spans AS (
  SELECT topic, kafkaPartition, 'overlap' AS kind, fromOffset AS span_from, prev_until AS span_until
  FROM p WHERE fromOffset < prev_until
  UNION ALL
  SELECT topic, kafkaPartition, 'gap' AS kind, prev_until AS span_from, fromOffset AS span_until
  FROM p WHERE fromOffset > prev_until
), counted AS (
  SELECT s.*, (SELECT count(*) FROM message_log m WHERE m.topic = s.topic AND m."partition" = s.kafkaPartition
                 AND m."offset" >= s.span_from AND m."offset" < s.span_until) AS records
  FROM spans s
)
SELECT * FROM counted WHERE kind = 'overlap' OR records > 0
"""


MIGRATED = (
    "lat double, lon double, fuel int, speed int, fromOffset long, untilOffset long, kafkaPartition int, topic string"
)


def typed_legacy(legacy: DataFrame) -> DataFrame:
    """Distinct legacy rows with offsets as BIGINT and partition as INT; ``_ok`` marks parsable rows."""
    distinct = legacy.select(*LEGACY_COLUMNS).distinct()
    ok = (
        F.col("fromOffset").rlike(_INTEGER_TEXT)
        & F.col("untilOffset").rlike(_INTEGER_TEXT)
        & F.col("kafkaPartition").rlike(_INTEGER_TEXT)
        & F.col("fromOffset").try_cast("long").isNotNull()
        & F.col("untilOffset").try_cast("long").isNotNull()
        & F.col("kafkaPartition").try_cast("int").isNotNull()
    )
    return distinct.withColumn("_ok", F.coalesce(ok, F.lit(False))).withColumns(
        {
            "fromOffset_t": F.col("fromOffset").try_cast("long"),
            "untilOffset_t": F.col("untilOffset").try_cast("long"),
            "kafkaPartition_t": F.col("kafkaPartition").try_cast("int"),
        }
    )


def migrate_legacy_archive(legacy: DataFrame, output_path: str, quarantine_path: str) -> None:
    """Write the legacy archive as typed Parquet partitioned by topic and kafkaPartition.

    Whole-row repeats collapse to one row; rows whose offset or partition text
    is not an integer go to the quarantine with their original text.
    """
    typed = typed_legacy(legacy)
    good = typed.filter("_ok").select(
        "lat", "lon", "fuel", "speed",
        F.col("fromOffset_t").alias("fromOffset"),
        F.col("untilOffset_t").alias("untilOffset"),
        F.col("kafkaPartition_t").alias("kafkaPartition"),
        "topic",
    )
    bad = typed.filter(~F.col("_ok")).select(*LEGACY_COLUMNS, F.lit("unparsable_offset").alias("reason"))
    append_parquet(good, output_path, partition_by=("topic", "kafkaPartition"))
    append_parquet(bad, quarantine_path)


def legacy_archive_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the legacy archive to typed columns, dropping whole-row repeats; read it back."""
    out = run_folder(spark, "legacy-migrate")
    migrate_legacy_archive(read_legacy_archive(spark, data_dir), f"{out}/archive", f"{out}/quarantine")
    return spark.read.schema(MIGRATED).parquet(f"{out}/archive").select(*LEGACY_COLUMNS)


def _legacy_ranges(legacy: DataFrame) -> DataFrame:
    """Batch ranges of the legacy archive as integers; rows whose text is not a number are left out."""
    ranges = legacy.select(
        "topic",
        F.col("kafkaPartition").try_cast("int").alias("kafkaPartition"),
        F.col("fromOffset").try_cast("long").alias("fromOffset"),
        F.col("untilOffset").try_cast("long").alias("untilOffset"),
    )
    return ranges.dropna(subset=["topic", "kafkaPartition", "fromOffset", "untilOffset"])


def readable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log record with ``_readable``: whether the older archive job could read it.

    That job also read a decimal or numeric-text speed. Statuses come from the
    decoded log; only records rejected for a field type are parsed again, with
    the lenient speed rule, so the JSON of the whole log is not parsed twice.
    """
    decoded = spark.read.schema(DECODED).parquet(decoded_log(spark, data_dir))
    settled = decoded.filter(F.col("status") != "bad_type").select(
        "topic", "partition", "offset", (F.col("status") == "ok").alias("_readable")
    )
    retried = decode_values(
        decoded.filter(F.col("status") == "bad_type").select("topic", "partition", "offset", "timestamp", "value"),
        lenient_speed=True,
    ).select("topic", "partition", "offset", F.col("reject_reason").isNull().alias("_readable"))
    return settled.unionByName(retried)


def archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive batch ranges whose archived rows differ from the readable log records in them.

    ``status`` is 'doubled' when the archived count is a multiple (above one)
    of the readable count, e.g. a batch appended twice after a restart, and
    'mismatch' otherwise (partly or not archived).
    """
    ranges = _legacy_ranges(read_legacy_archive(spark, data_dir)).groupBy(
        "topic", "kafkaPartition", "fromOffset", "untilOffset"
    ).agg(F.count(F.lit(1)).alias("archived"))
    records = readable_records(spark, data_dir).withColumnRenamed("partition", "kafkaPartition")
    counted = count_in_ranges(
        records, ranges, ["topic", "kafkaPartition"], "offset", "fromOffset", "untilOffset",
        {"records": F.count(F.lit(1)), "readable": F.count(F.when(F.col("_readable"), 1))},
    )
    doubled = (
        (F.col("readable") > 0)
        & (F.col("archived") > F.col("readable"))
        & (F.col("archived") % F.col("readable") == 0)
    )
    return counted.filter(F.col("archived") != F.col("readable")).select(
        "topic", "kafkaPartition", "fromOffset", "untilOffset", "archived", "records", "readable",
        F.when(doubled, "doubled").otherwise("mismatch").alias("status"),
    )


def archive_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps and overlaps between consecutive batch ranges of the archive, per partition.

    An overlap is reported always; a gap only when the log holds a record of
    the partition inside it. ``records`` counts log records in the span.
    """
    ranges = _legacy_ranges(read_legacy_archive(spark, data_dir)).distinct()
    w = Window.partitionBy("topic", "kafkaPartition").orderBy("fromOffset", "untilOffset")
    prev = ranges.withColumn("prev_until", F.lag("untilOffset").over(w))
    overlaps = prev.filter(F.col("fromOffset") < F.col("prev_until")).select(
        "topic", "kafkaPartition", F.lit("overlap").alias("kind"),
        F.col("fromOffset").alias("span_from"), F.col("prev_until").alias("span_until"),
    )
    gaps = prev.filter(F.col("fromOffset") > F.col("prev_until")).select(
        "topic", "kafkaPartition", F.lit("gap").alias("kind"),
        F.col("prev_until").alias("span_from"), F.col("fromOffset").alias("span_until"),
    )
    spans = overlaps.unionByName(gaps).distinct()
    log = read_message_log(spark, data_dir).select(
        "topic", F.col("partition").alias("kafkaPartition"), "offset"
    )
    counted = count_in_ranges(log, spans, ["topic", "kafkaPartition"], "offset", "span_from", "span_until")
    return counted.filter((F.col("kind") == "overlap") | (F.col("records") > 0))
