"""Recover quarantined readings whose numbers were written as text or decimals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions.decode import accepted_readings, decode_values
from trackflow.plans.readings import decode_log_to_tables
from trackflow.schemas import POSITIONED_READING
from trackflow.session import run_folder, written_table
from trackflow.sinks.files import append_parquet, write_quarantine
from trackflow.sources.tables import read_archive, read_message_log

WHOLE_NUMBERS = ("id", "speed", "fuel")
POSITION = ["topic", "partition", "offset"]
QUARANTINE = "topic string, partition int, offset long, value binary, reason string"


def _whole(value: Column) -> Column:
    """A JSON number cut towards zero, or text of digits, as an integer; any other value as it is."""
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    digits = F.when(kind == "STRING", F.regexp_extract(text, r"\A-?[0-9]+\z", 0)).when(
        kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"),
        # Plain decimals are cut as text, since a binary fraction could round up.
        F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), F.substring_index(text, ".", 1)).otherwise(F.try_variant_get(value, "$", "double").try_cast("long").cast("string")),
    )
    number = digits.try_cast("int")
    return F.when(number.isNotNull(), F.try_parse_json(number.cast("string"))).otherwise(value)


def recovered_readings(quarantine: DataFrame) -> DataFrame:
    """The readings among rejected records (value, position and timestamp) once their whole numbers are read leniently."""
    fields = F.try_variant_get(F.try_parse_json(F.col("value").cast("string")), "$", "map<string,variant>")
    mended = F.transform_values(fields, lambda name, value: F.when(name.isin(*WHOLE_NUMBERS), _whole(value)).otherwise(value))
    objects = quarantine.filter("reason = 'bad_type'").withColumn("value", F.to_json(mended).cast("binary"))
    return accepted_readings(decode_values(objects))


def recover_quarantine(log: DataFrame, readings_path: str, quarantine_path: str, remaining_path: str) -> None:
    """Add recovered readings to the readings table, and write the other rejected records to ``remaining_path``.

    A reading that the table holds already, by position, isn't added again. ``log`` gives
    the records' timestamps, which the quarantine lacks.
    """
    spark = log.sparkSession
    quarantine = read_archive(spark, quarantine_path, QUARANTINE)
    dated = quarantine.join(log.select(*POSITION, "timestamp").dropDuplicates(POSITION), POSITION)
    recovered = written_table(recovered_readings(dated), "recovered")
    known = read_archive(spark, readings_path, POSITIONED_READING).select(*POSITION)
    append_parquet(recovered.join(known, POSITION, "left_anti").select(*POSITIONED_READING.fieldNames()), readings_path, partition_by=("topic",))
    write_quarantine(quarantine.join(recovered.select(*POSITION), POSITION, "left_anti"), remaining_path)


def quarantine_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the log, recover what the older archiver accepted, and return the readings this added."""
    out, log = run_folder(spark, "quarantine-recover"), read_message_log(spark, data_dir)
    decode_log_to_tables(log, f"{out}/readings", f"{out}/quarantine")
    recover_quarantine(log, f"{out}/readings", f"{out}/quarantine", f"{out}/remaining")
    rejected = read_archive(spark, f"{out}/quarantine", QUARANTINE).select(*POSITION)
    readings = read_archive(spark, f"{out}/readings", POSITIONED_READING)
    return readings.join(rejected, POSITION, "left_semi").select(*POSITIONED_READING.fieldNames())
