"""Every query with a reference statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck
from trackflow.plans import (
    archive,
    devices,
    readings,
    steps,
    streams,
)

STREAM_CASES = [
    (streams.connected_devices_stream, streams.CONNECTED_DEVICES_STREAM_SQL),
    (streams.device_arrivals_stream, streams.DEVICE_ARRIVALS_STREAM_SQL),
    (streams.live_totals, streams.LIVE_TOTALS_SQL),
    (streams.hourly_devices_stream, devices.HOURLY_DEVICES_SQL),
    (streams.archive_ingest_stream, archive.ARCHIVE_ROWS_SQL),
    (archive.archive_compact, archive.ARCHIVE_ROWS_SQL),
    (archive.totals_rebuild_from_archive, archive.TOTALS_REBUILD_SQL),
    (streams.live_totals_during_run, streams.LIVE_TOTALS_DURING_RUN_SQL),
    (steps.progress_commit, steps.PROGRESS_COMMIT_SQL),
]


def _check(spark, data_dir, fn, sql):
    got = fn(spark, data_dir).toPandas()
    want = duck(data_dir).execute(sql).df()
    assert_same_rows(got, want[list(got.columns)] if set(got.columns) == set(want.columns) else want)


@pytest.mark.parametrize("fn,sql", STREAM_CASES, ids=[f.__name__ for f, _ in STREAM_CASES])
def test_stream_query_matches_sql(spark, small_dir, fn, sql):
    _check(spark, small_dir, fn, sql)


ODD_STREAM_CASES = [STREAM_CASES[i] for i in (0, 1, 4, 7, 8)]


@pytest.mark.parametrize("fn,sql", ODD_STREAM_CASES, ids=[f.__name__ for f, _ in ODD_STREAM_CASES])
def test_stream_query_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    _check(spark, odd_dir, fn, sql)
