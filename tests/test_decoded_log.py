"""The decoded copy of a log: new versions of its files, and writers that start together."""

from __future__ import annotations

import os

from helpers import envelopes
from trackflow.plans import legacy, readings
from trackflow.schemas import LEGACY_ARCHIVE


def _write(spark, folder, device):
    # A made-up reading.
    log = envelopes(spark, [(f'{{"id":{device}}}', "H02", 0, 1, 0.0)])
    log.coalesce(1).write.mode("overwrite").parquet(f"{folder}/message_log.parquet")


def test_rewritten_file_of_the_same_size_is_decoded_anew(spark, tmp_path):
    path = tmp_path / "message_log.parquet"
    log = envelopes(spark, [('{"id":1}', "H02", 0, 1, 0.0)])
    log.toPandas().to_parquet(path, coerce_timestamps="us")
    before = readings.log_fingerprint(spark, str(path))
    assert readings.log_fingerprint(spark, str(path)) == before
    later = os.stat(path).st_mtime + 5
    os.utime(path, (later, later))
    assert readings.log_fingerprint(spark, str(path)) != before


def test_two_writers_at_once_leave_a_readable_log(spark, tmp_path, monkeypatch):
    _write(spark, tmp_path, 7)
    decode = readings.decode_log_to_table

    def while_another_writes(log, path):
        monkeypatch.setattr(readings, "decode_log_to_table", decode)
        readings.decoded_log(spark, str(tmp_path))
        decode(log, path)

    monkeypatch.setattr(readings, "decode_log_to_table", while_another_writes)
    assert [r["id"] for r in readings.load_readings(spark, str(tmp_path)).collect()] == [7]
    assert [r["id"] for r in readings.load_readings(spark, str(tmp_path)).collect()] == [7]


def test_empty_legacy_archive_migrates_to_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], LEGACY_ARCHIVE).write.parquet(f"{tmp_path}/legacy_archive.parquet")
    assert legacy.legacy_archive_migrate(spark, str(tmp_path)).count() == 0
