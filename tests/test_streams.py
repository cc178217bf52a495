"""The stream jobs over several triggers, restarts, late records and a lost checkpoint, against batch results."""

from __future__ import annotations

import os
import pickle
import random
import subprocess
import sys
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql import functions as F

from helpers import T0, envelopes
from trackflow.functions.decode import decode_readings, decode_values, rejected_records
from trackflow.operators import presence as P
from trackflow.operators.lineage import archive_project
from trackflow.plans import steps, streams
from trackflow.schemas import ARCHIVE_COLUMNS
from trackflow.streaming.archiver import LogArchiver
from trackflow.session import PREALLOCATE, SHUFFLE_PARTITIONS, STATE_STORE, keyed_state
from trackflow.streaming.arrivals import ROWS_AT_ONCE, ConnectedPeriods, joined_periods, running_totals
from trackflow.streaming.connected_devices import ConnectedDevicesJob
from trackflow.streaming.hourly import HourlyDevicesJob
from trackflow.streaming.source import read_log_stream

START = int(T0.timestamp())


def made_up_log(n=160, seed=4):
    """Readings of a few devices over some hours, some of them late, and some records that are no readings."""
    rng = random.Random(seed)
    times = sorted(rng.choice([0, 3600, 7205, 14000]) + rng.randrange(3000) for _ in range(n))
    for i in range(0, n, 7):
        j = min(n - 1, i + rng.randrange(30))
        times[i], times[j] = times[j], times[i]
    values = [f'{{"id":{rng.randrange(9)},"protocol":"{rng.choice(["H02", "X9"])}"}}' for _ in range(n)]
    values = [rng.choice(['{"id":1}', "{", None]) if i % 11 == 0 else v for i, v in enumerate(values)]
    return [(v, "H02", i % 2, 100 + i // 2, t) for i, (v, t) in enumerate(zip(values, times))]


def land(spark, rows, folder):
    envelopes(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def totals(df):
    return sorted(((r.t, r.protocol, r.total) for r in df.select(F.unix_seconds("written_at").alias("t"), "protocol", "total").collect()), key=repr)


def batch_totals(spark, rows):
    found = P.running_totals(decode_readings(envelopes(spark, rows))).collect()
    return sorted(((r.batch_time, r.protocol, r.total) for r in found), key=repr)


def test_totals_after_every_delivery_equal_the_batch_job(spark, scratch):
    rows, folder = made_up_log(), os.path.join(scratch, "log")
    for end in (50, 51, 110, 160):
        land(spark, rows[{50: 0, 51: 50, 110: 51, 160: 110}[end] : end], folder)
        job = ConnectedDevicesJob(spark, os.path.join(scratch, "job"))
        job.start_totals(read_log_stream(spark, folder)).awaitTermination()
        assert totals(job.read_totals()) == batch_totals(spark, rows[:end])


def test_late_records_take_arrivals_back(spark, scratch):
    folder = os.path.join(scratch, "log")
    job = ConnectedDevicesJob(spark, os.path.join(scratch, "job"))
    reading = '{"id":1,"protocol":"H02"}'
    for offset, second in enumerate([0, 7000, 3500]):  # the third joins the first two
        land(spark, [(reading, "H02", 0, offset, second)], folder)
        job.start_arrivals(read_log_stream(spark, folder)).awaitTermination()
        assert job.read_arrivals().count() == [1, 2, 1][offset]


def test_idle_devices_leave_the_state(spark, scratch):
    folder = os.path.join(scratch, "log")
    job = ConnectedDevicesJob(spark, os.path.join(scratch, "job"), lateness_s=60)
    for offset, (device, second) in enumerate([(1, 0), (2, 20000), (99, 5), (3, 40000)]):
        land(spark, [(f'{{"id":{device},"protocol":"H02"}}', "H02", 0, offset, second)], folder)
        job.start_totals(read_log_stream(spark, folder)).awaitTermination()
    # Device 99 came later than allowed; 1 and 2 are forgotten.
    assert totals(job.read_totals()) == [(START + s, "H02", 1) for s in (0, 20000, 40000)]
    state = spark.read.format("statestore").option("path", f"{job.out}/checkpoints/totals").option("stateVarName", "periods")
    stores = [state.option("operatorId", i).load() for i in (0, 1) if _has(state, i)]
    assert [r.key.id for r in stores[0].collect()] == [3]


def _has(state, operator):
    try:
        return "id" in state.option("operatorId", operator).load().schema["key"].dataType.fieldNames()
    except Exception:  # the other operator has no such state variable
        return False


def test_periods_and_totals():
    at = lambda start, last, offset=0: (start, last, "H02", 0, offset, None)
    assert joined_periods([at(0, 9, 5), at(0, 0, 3)], 10) == [at(0, 9, 3)]
    assert joined_periods([at(30, 40), at(0, 9), at(19, 19)], 10) == [at(0, 19), at(30, 40)]
    assert running_totals({5: 1, 15: 2, 40: 1}, 0, 7, 10) == {5: 8, 15: 10, 40: 1}


def test_a_device_with_more_readings_than_are_taken_at_once():
    # Made-up readings every 5 s in two periods, in any order; the second period begins after a gap.
    times = [5 * i + (7200 if i >= ROWS_AT_ONCE else 0) for i in range(2 * ROWS_AT_ONCE + 1)]
    rows = [Row(at=None, batch_time=t, id=1, protocol="H02", topic="H02", partition=0, offset=i) for i, t in enumerate(times)]
    random.Random(1).shuffle(rows)
    step = ConnectedPeriods(3600)
    step.handle, step.state = Mock(), Mock(**{"get.return_value": None})
    changes = sorted((r.batch_time, r.change, r.id, r.offset) for r in step.handleInputRows((1,), iter(rows), None))
    assert changes == [(0, 1, 1, 0), (times[ROWS_AT_ONCE], 1, 1, ROWS_AT_ONCE)]


# The archive


def archived(rows):
    return Counter((r.topic, r.kafkaPartition, r.offset) for r in rows)


def test_archive_ledger_and_lost_checkpoint(spark, scratch):
    rows, folder = made_up_log(), os.path.join(scratch, "log")
    readings = {(r.topic, r.partition, r.offset) for r in decode_readings(envelopes(spark, rows)).collect()}
    first = LogArchiver(spark, scratch, run=1)
    for a, b in ((0, 40), (40, 90)):
        land(spark, rows[a:b], folder)
        first.start(read_log_stream(spark, folder)).awaitTermination()
    positions = first.positions()
    assert {(r.partition, r.position) for r in positions.collect()} == {(0, 145), (1, 145)}
    land(spark, rows[90:], folder)
    second = LogArchiver(spark, scratch, run=2)
    second.start(streams.from_positions(read_log_stream(spark, folder), positions)).awaitTermination()
    assert archived(second.read_archive().collect()) == Counter(readings)
    assert second.read_quarantine().count() == len(rows) - len(readings)
    for part in (0, 1):
        ledger = second.read_ledger().filter(F.col("partition") == part).orderBy("trigger_id").collect()
        assert [(r.from_offset, r.until_offset, r.records) for r in ledger] == [(100, 120, 20), (120, 145, 25), (145, 180, 35)]
        assert sum(r.accepted for r in ledger) == sum(p == part for _, p, _ in readings)


def test_a_repeated_trigger_archives_nothing_twice(spark, scratch, monkeypatch):
    rows = made_up_log(60)
    archiver = LogArchiver(spark, scratch)
    archiver.write_trigger(envelopes(spark, rows[:30]), 0)

    def stop(change):
        raise OSError("stopped")

    with monkeypatch.context() as patch:  # everything is written, but not published
        patch.setattr(archiver.live, "publish", stop)
        with pytest.raises(OSError):
            archiver.write_trigger(envelopes(spark, rows[30:]), 1)
    want = lambda part: archived(readings_of(spark, part))
    assert archived(archiver.read_archive().collect()) == want(rows[:30])
    for _ in range(2):
        archiver.write_trigger(envelopes(spark, rows[30:]), 1)
        assert archived(archiver.read_archive().collect()) == want(rows)
    assert archiver.read_ledger().agg(F.sum("records")).first()[0] == 60


def test_a_trigger_reads_its_offsets_once_and_leaves_readings_in_place(spark, scratch, monkeypatch):
    seen = []
    monkeypatch.setattr("trackflow.streaming.archiver.archive_project", lambda df: seen.append(df) or archive_project(df))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        LogArchiver(spark, scratch).write_trigger(envelopes(spark, made_up_log(30)), 0)
        plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert "FileScan" not in plan


def test_a_trigger_keeps_only_what_it_writes(spark, scratch, monkeypatch):
    kept = []

    def look(rows):
        kept.append((set(rows.columns), rows.filter("reject_reason IS NULL AND value IS NOT NULL").count()))
        return rejected_records(rows)

    monkeypatch.setattr("trackflow.streaming.archiver.rejected_records", look)
    rows = made_up_log(40)
    archiver = LogArchiver(spark, scratch)
    archiver.write_trigger(envelopes(spark, rows), 0)
    assert not kept[0][0] & {"key", "timestampType", "metaData"} and kept[0][1] == 0
    want = rejected_records(decode_values(envelopes(spark, rows))).collect()
    assert None in {r.value for r in want} and len({r.value for r in want}) > 1
    assert Counter(archiver.read_quarantine().drop("trigger_id").collect()) == Counter(want)


def readings_of(spark, rows):
    return decode_readings(envelopes(spark, rows)).withColumnRenamed("partition", "kafkaPartition").collect()


def test_compaction_keeps_rows_readers_and_writers(spark, scratch, monkeypatch):
    rows = made_up_log(90)
    archiver = LogArchiver(spark, scratch)
    for i in range(3):
        archiver.write_trigger(envelopes(spark, rows[i * 20 : i * 20 + 20]).repartition(3), i)
    reader = archiver.read_archive_by_batch()
    before = Counter(reader.collect())
    publish = archiver.live.publish

    def write_then_publish(change):
        other = LogArchiver(spark, scratch)
        other.write_trigger(envelopes(spark, rows[60:]), 3)
        publish(change)

    monkeypatch.setattr(archiver.live, "publish", write_then_publish)
    archiver.compact()
    assert Counter(reader.collect()) == before
    assert archived(archiver.read_archive().collect()) == archived(readings_of(spark, rows))
    assert len(archiver.live.read()["folders"]) == 2  # the compacted one, and the one written meanwhile
    monkeypatch.undo()
    archiver.compact()
    assert {r.kafkaPartition: r.files for r in archiver.partition_files().collect()} == {0: 1, 1: 1}
    assert set(reader.columns) == set(ARCHIVE_COLUMNS)


def test_failover_and_ledger_queries_lose_no_record(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/message_log.parquet")
    rows = streams.archive_stream_failover(spark, small_dir).collect()
    assert archived(rows) == archived(decode_readings(log).withColumnRenamed("partition", "kafkaPartition").collect())
    assert all(r.fromOffset <= r.offset < r.untilOffset for r in rows) and {r.run for r in rows} == {1, 2}
    files = streams.archive_partition_files(spark, small_dir).collect()
    assert {(r.topic, r.kafkaPartition) for r in files} == {(r.topic, r.kafkaPartition) for r in rows}


# Hourly counts


def test_hourly_stream_restart_equals_batch(spark, scratch):
    # Made-up readings over three hours, one of them arriving late.
    rows = [
        ('{"id":1,"protocol":"H02"}', "H02", 0, 0, 10),
        ('{"id":2,"protocol":"H02"}', "H02", 0, 1, 20),
        ('{"id":1,"protocol":"H02"}', "H02", 0, 2, 3700),
        ('{"id":3}', "H02", 1, 0, 3710),
        ('{"id":2,"protocol":"H02"}', "H02", 0, 3, 30),
        ('{"id":4,"protocol":"X9"}', "X9", 0, 0, 7300),
    ]
    folder, out = os.path.join(scratch, "log"), os.path.join(scratch, "job")
    land(spark, rows[:3], folder)
    HourlyDevicesJob(spark, out, lateness_s=3600).run_to_end(read_log_stream(spark, folder), finish=False)
    land(spark, rows[3:], folder)
    job = HourlyDevicesJob(spark, out, lateness_s=3600)
    job.run_to_end(read_log_stream(spark, folder))
    hours = job.read_hours().select(F.unix_seconds("hour").alias("hour"), "protocol", "devices", "readings").collect()
    want = [(0, "H02", 2, 3), (3600, "H02", 1, 1), (3600, None, 1, 1), (7200, "X9", 1, 1)]
    assert sorted(((r.hour - START, *r[1:]) for r in hours), key=repr) == sorted(want, key=repr)


def test_keyed_state_loads_where_the_library_is_not_installed(scratch):
    code = "import pickle, sys; p = pickle.load(sys.stdin.buffer); print(p.timeout, 'trackflow' in sys.modules)"
    paths = os.pathsep.join(p for p in sys.path if "pyspark" in p or "py4j" in p)
    sent = cloudpickle.dumps(ConnectedPeriods(60), pickle.DEFAULT_PROTOCOL)
    found = subprocess.run([sys.executable, "-c", code], input=sent, capture_output=True, cwd=scratch, env=os.environ | {"PYTHONPATH": paths})
    assert found.stdout.split() == [b"60", b"False"], found.stderr


@pytest.mark.parametrize(
    "query",
    [
        steps.connected_devices,
        streams.connected_devices_event_time_stream,
        streams.connected_devices_stream,
        streams.consumed_offset_ledger,
        streams.device_arrivals_stream,
        streams.live_totals,
        streams.live_totals_during_run,
        steps.totals_append,
    ],
    ids=lambda query: query.__name__,
)
def test_jobs_run_in_a_session_with_the_default_state_store(spark, small_dir, query):
    before = spark.conf.get(STATE_STORE)
    spark.conf.unset(STATE_STORE)
    try:
        default = spark.conf.get(STATE_STORE)
        assert query(spark, small_dir).count() > 0
        assert spark.conf.get(STATE_STORE) == default
    finally:
        spark.conf.set(STATE_STORE, before)


def test_keyed_state_sets_no_disk_aside(spark):
    before = spark.conf.get(PREALLOCATE, None)
    with keyed_state(spark):
        assert spark.conf.get(PREALLOCATE) == "false"
    assert spark.conf.get(PREALLOCATE, None) == before


def test_a_replay_does_not_spread_its_state_over_empty_partitions(spark, small_dir):
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, "40")
    try:
        job = streams.replay_job(spark, "replay-partitions")
        job.start_arrivals(streams.log_stream(spark, small_dir)).awaitTermination()
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "40"
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)
    state = f"{job.out}/checkpoints/arrivals/state/0".removeprefix("file:")
    assert len([p for p in os.listdir(state) if p.isdigit()]) == max(16, 2 * spark.sparkContext.defaultParallelism)
