"""Decoding the message log into the typed readings table."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackflow.functions.decode import decode_values
from trackflow.schemas import ENVELOPE, POSITIONED_READING, READING_FIELDS
from trackflow.session import path_exists, run_folder, shared_root, table_path
from trackflow.sinks.files import append_parquet, write_quarantine
from trackflow.sources.tables import read_message_log

# Accepted readings of the message log in DuckDB SQL: the same acceptance rules
# (valid JSON object, exact JSON types, 32-bit integers) and the same defaults.
ACCEPTED_READINGS_SQL = """
SELECT COALESCE(CAST(json_extract(j, '$.id') AS INTEGER), 0) AS id,
       COALESCE(CAST(json_extract(j, '$.lat') AS DOUBLE), 0) AS lat,
       COALESCE(CAST(json_extract(j, '$.lon') AS DOUBLE), 0) AS lon,
       COALESCE(CAST(json_extract(j, '$.speed') AS INTEGER), 0) AS speed,
       json_extract_string(j, '$.protocol') AS protocol,
       COALESCE(CAST(json_extract(j, '$.fuel') AS INTEGER), 0) AS fuel,
       CAST(json_extract(j, '$.metaData') AS MAP(VARCHAR, VARCHAR)) AS "metaData",
       topic, "partition", "offset", "timestamp"
FROM (
  SELECT m.*, CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                   THEN decode(value)::JSON END AS j
  FROM message_log m
) t
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
  AND (json_type(j, '$.id') IS NULL OR json_type(j, '$.id') = 'NULL'
       OR (json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
           AND TRY_CAST(json_extract(j, '$.id') AS INTEGER) IS NOT NULL))
  AND (json_type(j, '$.speed') IS NULL OR json_type(j, '$.speed') = 'NULL'
       OR (json_type(j, '$.speed') IN ('UBIGINT', 'BIGINT')
           AND TRY_CAST(json_extract(j, '$.speed') AS INTEGER) IS NOT NULL))
  AND (json_type(j, '$.fuel') IS NULL OR json_type(j, '$.fuel') = 'NULL'
       OR (json_type(j, '$.fuel') IN ('UBIGINT', 'BIGINT')
           AND TRY_CAST(json_extract(j, '$.fuel') AS INTEGER) IS NOT NULL))
  AND (json_type(j, '$.lat') IS NULL
       OR json_type(j, '$.lat') IN ('NULL', 'UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE'))
  AND (json_type(j, '$.lon') IS NULL
       OR json_type(j, '$.lon') IN ('NULL', 'UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE'))
  AND (json_type(j, '$.protocol') IS NULL OR json_type(j, '$.protocol') IN ('NULL', 'VARCHAR'))
  AND (json_type(j, '$.metaData') IS NULL OR json_type(j, '$.metaData') = 'NULL'
       OR (json_type(j, '$.metaData') = 'OBJECT'
           AND COALESCE(list_bool_and(list_transform(json_extract(j, '$.metaData.*'),
                                                     lambda x: json_type(x) IN ('VARCHAR', 'NULL'))),
                        TRUE)))
"""

READING_DECODE_SQL = ACCEPTED_READINGS_SQL

# Decoded log: typed fields, raw value of rejected records, and their status.
DECODED = T.StructType(
    list(POSITIONED_READING.fields)
    + [T.StructField("value", T.BinaryType()), T.StructField("status", T.StringType())]
)


def readings_cte(body: str) -> str:
    """Wrap a DuckDB statement so that it can read ``readings`` (accepted readings)."""
    return f"WITH readings AS ({ACCEPTED_READINGS_SQL})\n{body}"


# Part of the decoded-table key: change it whenever the decoding rules change.
DECODER_VERSION = "readings-v3"


def log_fingerprint(spark: SparkSession, path: str) -> str:
    """A key for one version of a log: the path, length and modification time of each of its files.

    Executors hash one row of metadata per file; no file is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    sums = [
        F.sum(F.xxhash64(F.lit(seed), "path", "length", "modificationTime").cast("decimal(38,0)")) for seed in (1, 2)
    ]
    found = files.agg(F.count(F.lit(1)), *sums).first()
    return hashlib.sha256(f"{DECODER_VERSION}|{path}|{tuple(map(str, found))}".encode()).hexdigest()[:24]


def _complete_copies(spark: SparkSession, folder: str) -> list[str]:
    """Finished copies of a decoded log, in the order of their names."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(root)] if fs.exists(root) else []
    return [f"{folder}/{n}" for n in sorted(names) if path_exists(spark, f"{folder}/{n}/_SUCCESS")]


def decoded_log(spark: SparkSession, data_dir: str) -> str:
    """Path of the decoded table of the message log in ``data_dir``, decoding it if needed.

    The log is decoded once per version (see ``log_fingerprint``) into a table
    in the shared folder; every query on that version reads the compact typed
    table instead of parsing JSON again. Each writer has a folder of its own,
    which counts once Spark has marked it as finished, so readers never see a
    partial table and writers that start together don't touch each other's files.
    """
    log_path = table_path(data_dir, "message_log")
    versions = f"{shared_root(spark)}/decoded-log/{log_fingerprint(spark, log_path)}"
    if not _complete_copies(spark, versions):
        decode_log_to_table(read_message_log(spark, data_dir), f"{versions}/{uuid.uuid4().hex[:12]}")
    return _complete_copies(spark, versions)[0]


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted readings of the message log in ``data_dir`` (from its decoded table)."""
    return read_decoded(spark, decoded_log(spark, data_dir))[0]


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records of the message log in ``data_dir``: position, raw value and reason."""
    return read_decoded(spark, decoded_log(spark, data_dir))[1]


def decode_log_to_table(envelopes: DataFrame, decoded_path: str) -> None:
    """Decode a log once into a durable table partitioned by ``status``.

    ``status`` is ``ok`` for accepted readings and the reject reason otherwise.
    Accepted rows keep the typed fields (their raw value is dropped); rejected
    rows keep the raw value for the quarantine. One parse and one write serve
    both, and later steps read the compact typed table instead of re-parsing
    or holding the whole log in memory; a lost executor recomputes from it.
    """
    decoded = decode_values(envelopes)
    status = F.coalesce(F.col("reject_reason"), F.lit("ok"))
    out = decoded.select(
        *READING_FIELDS, "topic", "partition", "offset", "timestamp",
        F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value"),
        status.alias("status"),
    )
    out.write.mode("append").partitionBy("status").parquet(decoded_path)


def read_decoded(spark: SparkSession, decoded_path: str) -> tuple[DataFrame, DataFrame]:
    """(accepted readings, quarantine) of a decoded table; each read prunes to its partitions."""
    decoded = spark.read.schema(DECODED).parquet(decoded_path)
    readings = decoded.filter(F.col("status") == "ok").select(*POSITIONED_READING.fieldNames())
    quarantine = decoded.filter(F.col("status") != "ok").select(
        "topic", "partition", "offset", "value", F.col("status").alias("reason")
    )
    return readings, quarantine


def decode_log_to_tables(envelopes: DataFrame, readings_path: str, quarantine_path: str) -> None:
    """Write the typed readings table (by topic) and the quarantine (by reason) from one parse."""
    spark = envelopes.sparkSession
    staged = f"{readings_path.rstrip('/')}_decoded"
    decode_log_to_table(envelopes, staged)
    readings, quarantine = read_decoded(spark, staged)
    append_parquet(readings, readings_path, partition_by=("topic",))
    write_quarantine(quarantine, quarantine_path)


def reading_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the message log into the typed readings table and a quarantine.

    Writes both tables to a fresh run folder and returns the readings table
    read back: one row per accepted record with its position and timestamp.
    """
    out = run_folder(spark, "reading-decode")
    decode_log_to_tables(read_message_log(spark, data_dir), f"{out}/readings", f"{out}/quarantine")
    return spark.read.schema(POSITIONED_READING).parquet(f"{out}/readings").select(
        *POSITIONED_READING.fieldNames()
    )
