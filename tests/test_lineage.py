"""Batch lineage of archive rows and the archive's resume position."""

from __future__ import annotations

from helpers import envelopes
from trackflow.operators.lineage import exact_rows, offset_high_water
from trackflow.plans.archive import archive_log_batch
from trackflow.schemas import LEGACY_ARCHIVE


def test_ranges_cover_the_whole_batch_of_each_partition(spark):
    # Made-up records; "not json" is deliberately corrupted to show rejects count in the range.
    rows = [
        ('{"id":1}', "H02", 0, 97, 0.5),
        ("not json", "H02", 0, 98, 1.0),
        ('{"id":2}', "H02", 1, 0, 2.0),
        ('{"id":3}', "H02", 0, 99, 10.0),
    ]
    got = sorted(
        (r["kafkaPartition"], r["offset"], r["fromOffset"], r["untilOffset"])
        for r in archive_log_batch(envelopes(spark, rows)).collect()
    )
    assert got == [(0, 97, 97, 99), (0, 99, 99, 100), (1, 0, 0, 1)]


def test_high_water_compares_numbers_not_text(spark):
    # Made-up archive rows across a power of ten.
    legacy = spark.createDataFrame(
        [(0.0, 0.0, 0, 0, "97", "99", "0", "H02"), (0.0, 0.0, 0, 0, "99", "100", "0", "H02"),
         (0.0, 0.0, 0, 0, "99", "100", "0", "H02"), (0.0, 0.0, 0, 0, "0", "1", "1", "H02")],
        LEGACY_ARCHIVE,
    )
    got = sorted(tuple(r) for r in offset_high_water(legacy).collect())
    assert got == [("H02", 0, 100), ("H02", 1, 1)]


def test_exact_rows_drop_copies(spark):
    rows = archive_log_batch(envelopes(spark, [('{"id":1}', "H02", 0, 5, 0.0), ('{"id":2}', "H02", 0, 6, 0.0)]))
    doubled = rows.unionByName(rows)
    assert doubled.count() == 4 and exact_rows(doubled).count() == 2


def test_kafka_starting_offsets_resume_saved_partitions_and_start_others_earliest():
    import json

    from trackflow.streaming.source import starting_offsets_json

    spec = json.loads(starting_offsets_json([("H02", 0, 100), ("H02", 1, 1)], {"H02": [0, 1, 2], "X9": [0]}))
    assert spec == {"H02": {"0": 100, "1": 1, "2": -2}, "X9": {"0": -2}}
