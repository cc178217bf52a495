"""Job steps without a reference statement: round trips and invariants."""

from __future__ import annotations

from pyspark.sql import functions as F

from trackflow.functions.decode import decode_values
from trackflow.plans import steps
from trackflow.plans.readings import load_readings


def test_encode_then_decode_is_identity(spark, small_dir):
    encoded = steps.reading_encode(spark, small_dir).withColumn("timestamp", F.current_timestamp())
    decoded = decode_values(encoded).filter(F.col("reject_reason").isNull())
    cols = ["topic", "partition", "offset", "id", "lat", "lon", "speed", "protocol", "fuel"]
    original = load_readings(spark, small_dir).select(*cols)
    assert decoded.count() == original.count()
    assert decoded.select(*cols).exceptAll(original).count() == 0


def test_filter_and_decode_partition_the_log(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/message_log.parquet")
    rejected = steps.reading_filter(spark, small_dir)
    assert rejected.count() + load_readings(spark, small_dir).count() == log.count()
    assert {r["reason"] for r in rejected.select("reason").distinct().collect()} <= {
        "null_value", "not_json", "not_object", "bad_type"
    }


def test_stream_scan_lands_every_record(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/message_log.parquet")
    landed = steps.stream_scan(spark, small_dir)
    key = ["topic", "partition", "offset"]
    assert landed.count() == log.count()
    assert landed.select(*key).exceptAll(log.select(*key)).count() == 0


def test_lineage_map_matches_archive_columns(spark, small_dir):
    mapped = steps.lineage_attach(spark, small_dir).select(
        "topic", "partition", "offset",
        F.col("metaData")["fromOffset"].cast("long").alias("f"), F.col("metaData")["untilOffset"].cast("long").alias("u"),
    )
    archived = steps.archive_project(spark, small_dir).select(
        "topic", F.col("kafkaPartition").alias("partition"), "offset", F.col("fromOffset").alias("f"),
        F.col("untilOffset").alias("u"),
    )
    assert mapped.exceptAll(archived).count() == 0 and archived.exceptAll(mapped).count() == 0


def test_routing_sends_unrouted_protocols_to_default(spark, small_dir):
    routed = steps.topic_route(spark, small_dir)
    assert routed.filter("protocol = 'R5' AND routed_topic <> 'H02'").count() == 0
    assert routed.filter("protocol IS NULL AND routed_topic <> 'H02'").count() == 0
    assert routed.filter("protocol = 'X9' AND routed_topic <> 'X9'").count() == 0


def test_decoded_log_is_reused_per_log_version(spark, small_dir, scratch):
    from trackflow.functions.decode import decode_readings
    from trackflow.plans.readings import decoded_log, load_readings

    log = spark.read.parquet(f"{small_dir}/message_log.parquet")
    data_dir = f"{scratch}/data"
    log.limit(300).write.parquet(f"{data_dir}/message_log.parquet")
    first = decoded_log(spark, data_dir)
    assert decoded_log(spark, data_dir) == first
    cols = ["topic", "partition", "offset", "id", "lat", "lon", "speed", "protocol", "fuel"]
    fresh = decode_readings(spark.read.parquet(f"{data_dir}/message_log.parquet")).select(*cols)
    cached = load_readings(spark, data_dir).select(*cols)
    assert fresh.exceptAll(cached).count() == 0 and cached.exceptAll(fresh).count() == 0
    # A new log version (one more file) gets its own decoded table.
    log.limit(5).write.mode("append").parquet(f"{data_dir}/message_log.parquet")
    assert decoded_log(spark, data_dir) != first
    assert load_readings(spark, data_dir).count() > cached.count()


def test_catalog_lists_every_query_once():
    from trackflow.catalog import all_queries

    names = all_queries()
    assert "connected_devices_batch" in names and "offset_high_water" in names
    assert all(callable(fn) for fn in names.values()) and len(names) >= 75


def test_stream_reads_a_log_stored_as_a_folder(spark, small_dir, scratch):
    from trackflow.plans.streams import connected_devices_stream
    from trackflow.plans.presence import connected_devices_batch

    data_dir = f"{scratch}/data"
    spark.read.parquet(f"{small_dir}/message_log.parquet").repartition(3).write.parquet(
        f"{data_dir}/message_log.parquet"
    )
    streamed = connected_devices_stream(spark, data_dir).count()
    assert streamed > 0 and streamed == connected_devices_batch(spark, data_dir).count()


def test_command_line_parameters_are_typed():
    from trackflow.__main__ import _parameter

    assert _parameter("k=50") == ("k", 50)
    assert _parameter("share=0.02") == ("share", 0.02)
    assert _parameter("as_of=2026-11-03") == ("as_of", "2026-11-03")
