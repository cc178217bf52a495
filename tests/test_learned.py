"""Open-ended analytics checked by their purpose against brute-force computations."""

from __future__ import annotations

import math

import pandas as pd

from trackflow.plans import behaviour, places
from trackflow.plans.readings import load_readings


def test_position_clusters_cover_every_fixed_reading(spark, small_dir):
    centres = places.position_clusters(spark, small_dir, k=4, seed=3).toPandas()
    readings = load_readings(spark, small_dir).filter("NOT (lat = 0 AND lon = 0)").select("id", "lat", "lon").toPandas()
    assert len(centres) == 4
    assert centres["readings"].sum() == len(readings)
    # Brute force: every reading belongs to its nearest centre.
    nearest = readings.apply(
        lambda r: min(range(4), key=lambda i: (r.lat - centres.center_lat[i]) ** 2 + (r.lon - centres.center_lon[i]) ** 2),
        axis=1,
    )
    counts = nearest.value_counts().to_dict()
    assert {int(c): int(n) for c, n in zip(centres.cluster, centres.readings)} == {i: counts.get(i, 0) for i in range(4)}


def test_speed_anomaly_z_scores_match_pandas(spark, small_dir):
    scores = behaviour.speed_anomaly_scores(spark, small_dir).toPandas()
    readings = load_readings(spark, small_dir).select("id", "speed", "topic", "partition", "offset").toPandas()
    assert len(scores) == len(readings)
    stats = readings.groupby("id")["speed"].agg(["mean", lambda s: s.std(ddof=0)])
    stats.columns = ["m", "s"]
    merged = scores.merge(stats, left_on="id", right_index=True)
    want = merged.apply(lambda r: (r.speed - r.m) / r.s if r.s > 0 else 0.0, axis=1)
    assert (abs(merged["z_speed"] - want) < 1e-9).all()
    assert (merged["score"] >= merged["z_speed"].abs() - 1e-9).all()


def test_behaviour_classes_label_every_device(spark, small_dir):
    classes = behaviour.device_behaviour_classes(spark, small_dir, k=3).toPandas()
    devices = load_readings(spark, small_dir).select("id").distinct().count()
    assert len(classes) == devices and classes["id"].is_unique
    assert set(classes["label"]) <= {"heartbeat", "trip_bursts", "rare_reports"}
    assert classes["class"].between(0, 2).all()
    assert not pd.isna(classes["log_median_gap"]).any() and all(math.isfinite(x) for x in classes["mean_speed"])
