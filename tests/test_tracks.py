"""Mileage over several runs, peaks of connected devices and recovered readings, against plain versions."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import T0, duck, envelopes
from trackflow.functions.decode import decode_readings
from trackflow.operators.presence import latest_batch_per_device
from trackflow.plans import tracks
from trackflow.plans.readings import decode_log_to_tables
from trackflow.plans.recovery import recover_quarantine
from trackflow.schemas import POSITIONED_READING

START = int(T0.timestamp())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mileage_of_three_runs_equals_one(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {(r.id, r.day): r for r in tracks.daily_mileage_refresh(spark, data_dir).collect()}
    want = duck(data_dir).execute(tracks.DAILY_MILEAGE_SQL).fetchall()
    assert len(got) == len(want)
    for device, day, positions, km, speed in want:
        row = got[device, day]
        assert (row.positions, row.max_speed) == (positions, speed) and row.distance_km == pytest.approx(km)


def test_a_late_position_corrects_the_next_day(spark, scratch):
    # Made-up positions on the equator, a degree being 111.19 km; the one in the middle arrives last.
    point = lambda offset, second, lon: (f'{{"id":1,"lat":0,"lon":{lon}}}', "H02", 0, offset, second)
    table = tracks.MileageTable(spark, scratch)
    days = lambda: [round(r.distance_km / 111.19493, 3) for r in table.read().orderBy("day").collect()]
    table.add(decode_readings(envelopes(spark, [point(0, 100, 1), point(1, 90000, 3)])), 0)
    assert days() == [0, 2]
    for _ in range(2):  # a repeated run changes nothing
        table.add(decode_readings(envelopes(spark, [point(2, 80000, 9)])), 1)
        assert days() == [8, 6]


def test_peaks_equal_counts_at_every_moment(spark):
    rng = random.Random(2)
    # Made-up readings with gaps around the timeout.
    rows = [(f'{{"id":{rng.randrange(6)},"protocol":"{rng.choice("AB")}"}}' if i % 9 else '{"id":7}', "H02", 0, i, rng.choice([40, 3600, 9000, 15000]) + rng.randrange(60) * 5)
            for i in range(60)]
    readings = decode_readings(envelopes(spark, rows)).persist()
    moments = range(START + min(r[4] for r in rows), START + max(r[4] for r in rows) + 1, 5)
    batches = {}
    for t in {int(r.timestamp.timestamp()) for r in readings.select(F.col("timestamp")).collect()}:
        batches[t] = {(r.id, r.last_batch_time, r.protocol) for r in latest_batch_per_device(readings, t).collect()}
    want, known = {}, set()
    for t in moments:
        known = batches.get(t, known)
        for protocol, n in Counter(p for _, last, p in known if last >= t - 3600).items():
            hour = (protocol, t - t % 3600)
            if n > want.get(hour, (0, 0))[0]:
                want[hour] = (n, t)
    got = tracks.connected_peaks(readings).select("protocol", F.unix_seconds("hour").alias("h"), "peak", F.unix_seconds("peak_at").alias("at")).collect()
    assert {(r.protocol, r.h): (r.peak, r.at) for r in got} == want
    readings.unpersist()


def test_recovered_readings_are_added_once(spark, scratch):
    values = {
        '{"id":"20","speed":20.7,"fuel":-3.9,"protocol":"H\\u00302","lat":1.5}': (20, 20, -3, "H02", 1.5),
        '{"id":20.99999999999999999,"speed":"-7","metaData":{"a":"1"}}': (20, -7, 0, None, 0.0),
        '{"id":1e2,"speed":null}': (100, 0, 0, None, 0.0),
        '{"id":"2x"}': None, '{"id":"3000000000"}': None, '{"id":"5","protocol":5}': None, '{"id":true}': None, '{"id":" 5"}': None,
        "[5]": None, '{"id":"4"': None, '{"id":8}': None,
    }
    log = envelopes(spark, [(v, "H02", 0, i, i) for i, v in enumerate(values)] + [(None, "H02", 0, 99, 9)])
    paths = [f"{scratch}/{name}" for name in ("readings", "quarantine")]
    decode_log_to_tables(log, *paths)
    for run in range(2):
        recover_quarantine(log, *paths, f"{scratch}/remaining-{run}")
        rows = spark.read.schema(POSITIONED_READING).parquet(paths[0]).collect()
        got = {r.offset: (r.id, r.speed, r.fuel, r.protocol, r.lat) for r in rows}
        assert len(rows) == len(got) and got.pop(10) == (8, 0, 0, None, 0.0)
        assert got == {i: want for i, want in enumerate(values.values()) if want}
        remaining = spark.read.parquet(f"{scratch}/remaining-{run}").collect()
        assert {r.offset for r in remaining} == {3, 4, 5, 6, 7, 8, 9, 99}
