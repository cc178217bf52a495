"""Approximate queries stay within their error bounds; the sample is uniform-by-construction and repeatable."""

from __future__ import annotations

from pyspark.sql import functions as F

from trackflow.plans import devices, sketches
from trackflow.plans.readings import load_readings


def test_hourly_sketches_within_bounds(spark, small_dir):
    exact = {(r["hour"], r["protocol"]): (r["devices"], r["readings"]) for r in devices.hourly_devices_per_protocol(spark, small_dir).collect()}
    approx = {(r["hour"], r["protocol"]): (r["devices_approx"], r["readings"]) for r in sketches.approx_hourly_devices_per_protocol(spark, small_dir).collect()}
    assert exact.keys() == approx.keys()
    for key, (d, n) in exact.items():
        a, m = approx[key]
        assert m == n
        assert abs(a - d) <= (1 if d < 20 else 0.05 * d)


def test_speed_quantiles_rank_error(spark, small_dir):
    speeds = {}
    for r in load_readings(spark, small_dir).filter("speed > 0").select("protocol", "speed").collect():
        speeds.setdefault(r["protocol"], []).append(r["speed"])
    for r in sketches.speed_quantiles_per_protocol(spark, small_dir).collect():
        values = sorted(speeds[r["protocol"]])
        n = len(values)
        assert r["moving"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = values.index(got)  # readings strictly below: the value spans ranks (lo, hi]
            hi = n - values[::-1].index(got)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_devices(spark, small_dir):
    counts = load_readings(spark, small_dir).groupBy("id").count().collect()
    total = sum(r["count"] for r in counts)
    got = {r["id"]: r["readings_est"] for r in sketches.approx_heavy_devices(spark, small_dir).collect()}
    for r in counts:
        if r["count"] > 0.01 * total:
            assert r["id"] in got and abs(got[r["id"]] - r["count"]) <= 0.001 * total
        if r["count"] <= 0.009 * total:
            assert r["id"] not in got


def test_sample_is_bounded_complete_and_repeatable(spark, small_dir):
    per_device = {r["id"]: r["count"] for r in load_readings(spark, small_dir).groupBy("id").count().collect()}
    one = sketches.sample_readings_per_device(spark, small_dir, k=5, seed=3)
    two = sketches.sample_readings_per_device(spark, small_dir, k=5, seed=3)
    rows = one.collect()
    got = {}
    for r in rows:
        got[r["id"]] = got.get(r["id"], 0) + 1
    assert got == {i: min(5, n) for i, n in per_device.items()}
    key = ["topic", "partition", "offset"]
    assert sorted(tuple(r) for r in one.select(*key).collect()) == sorted(tuple(r) for r in two.select(*key).collect())
    assert one.select(*key).distinct().count() == len(rows)
    other = sketches.sample_readings_per_device(spark, small_dir, k=5, seed=4)
    assert other.select(*key).exceptAll(one.select(*key)).count() > 0
    assert one.filter(F.col("id").isNull()).count() == 0
