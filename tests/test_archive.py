"""Archive maintenance: resume positions, totals upsert and missing archives."""

from __future__ import annotations

import os

from helpers import envelopes
from trackflow.plans.archive import (
    archive_from_positions,
    archive_log_batch,
    rebuild_totals,
    resume_positions,
    upsert_totals,
)
from trackflow.schemas import ARCHIVE_COLUMNS, ARCHIVE_PARTITIONS, LEGACY_ARCHIVE
from trackflow.sources.tables import read_archive


def _log(spark, n=60):
    # Made-up readings over two partitions and two topics.
    rows = [(f'{{"id":{i % 7},"protocol":"H02","speed":{i}}}', "H02" if i % 3 else "X9", i % 2, 100 + i, i * 2.5)
            for i in range(n)]
    return envelopes(spark, rows)


def test_missing_archive_means_no_position(spark, tmp_path):
    empty = read_archive(spark, str(tmp_path / "nothing-here"), LEGACY_ARCHIVE)
    assert empty.count() == 0 and resume_positions(empty).count() == 0


def test_resume_has_no_gap_or_overlap(spark, tmp_path):
    log = _log(spark)
    full = {(r["topic"], r["kafkaPartition"], r["offset"]) for r in archive_log_batch(log).collect()}
    first = archive_log_batch(log.filter("offset < 130"))
    old = str(tmp_path / "old")
    first.write.partitionBy(*ARCHIVE_PARTITIONS).parquet(old)
    positions = resume_positions(read_archive(spark, old))
    new = str(tmp_path / "new")
    archive_from_positions(log, positions, new)
    a = {(r["topic"], r["kafkaPartition"], r["offset"]) for r in read_archive(spark, old).collect()}
    b = {(r["topic"], r["kafkaPartition"], r["offset"]) for r in read_archive(spark, new).collect()}
    assert not (a & b) and (a | b) == full


def test_upsert_replaces_rather_than_adds(spark, tmp_path):
    archive = archive_log_batch(_log(spark))
    path = str(tmp_path / "totals")
    rows = rebuild_totals(archive.unionByName(archive))
    upsert_totals(spark, rows, path)
    once = sorted(tuple(r) for r in spark.read.parquet(path).drop("day").collect())
    upsert_totals(spark, rows, path)
    twice = sorted(tuple(r) for r in spark.read.parquet(path).drop("day").collect())
    assert once == twice and len(once) == rows.count()
    assert os.path.isdir(path)
