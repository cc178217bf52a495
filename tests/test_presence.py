"""Device newness, running totals and expiry."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import T0, envelopes
from trackflow.functions.decode import decode_readings
from trackflow.operators import presence as P
from trackflow.plans.archive import archive_log_batch
from trackflow.plans.streams import live_totals_as_of
from trackflow.streaming.connected_devices import totals_rows

# (batch_time, [(id, protocol), ...]) in offset order: the timeout scenario.
SCENARIO = [
    (0, [(1, "H02"), (1, "H02"), (2, "H02"), (7, "X9")]),
    (5, [(1, "H02"), (3, "H02"), (2, "X9")]),
    (3000, [(1, "H02")]),
    (3605, [(3, "H02"), (4, "H02"), (7, "X9")]),
    (6000, [(1, "H02")]),
    (7210, [(2, "H02")]),
]
EXPECTED = [(0, "H02", 2), (0, "X9", 1), (5, "H02", 3), (3605, "H02", 4), (3605, "X9", 1), (7210, "H02", 1)]


def scenario_rows():
    """Envelope rows of the scenario; the readings are made up for the test."""
    rows, offset = [], 0
    for bt, readings in SCENARIO:
        for i, (dev, proto) in enumerate(readings):
            value = f'{{"id":{dev},"protocol":"{proto}","speed":10}}'
            rows.append((value, "H02", 0, offset, bt + 0.1 * i))
            offset += 1
    return rows


T0_S = int(T0.timestamp())


def totals_of(df):
    """(seconds after T0, protocol, total) of a totals DataFrame with absolute batch_time."""
    return sorted((r["batch_time"] - T0_S, r["protocol"], r["total"]) for r in df.collect())


def test_batch_totals_follow_the_timeout_rules(spark):
    readings = decode_readings(envelopes(spark, scenario_rows()))
    assert totals_of(P.running_totals(readings)) == EXPECTED


def test_arrivals_use_first_position_in_batch(spark):
    readings = decode_readings(envelopes(spark, scenario_rows()))
    arrivals = P.device_arrivals(readings).collect()
    first = {(r["batch_time"] - T0_S, r["id"]): r["offset"] for r in arrivals}
    assert first[(0, 1)] == 0 and (5, 1) not in first and (3605, 7) in first and (3605, 3) not in first


def test_totals_rows_expire_after_ttl(spark):
    readings = decode_readings(envelopes(spark, scenario_rows()))
    totals = totals_rows(P.running_totals(readings)).cache()
    assert totals.select("id").distinct().count() == totals.count()

    def live_at(seconds):
        rows = live_totals_as_of(totals, T0 + dt.timedelta(seconds=seconds)).collect()
        return sorted((r["protocol"], r["total"]) for r in rows)

    assert live_at(5) == [("H02", 2), ("H02", 3), ("X9", 1)]
    assert live_at(120) == [("H02", 3)]
    assert live_at(125) == []


def test_demo_fleet(spark):
    # Three made-up devices reporting every 1, 2 and 3 seconds for 30 seconds.
    rows, off = [], 0
    for sec in range(30):
        for dev, every in ((1, 1), (2, 2), (3, 3)):
            if sec % every == 0:
                rows.append((f'{{"id":{dev},"protocol":"H02"}}', "H02", off % 3, off, sec))
                off += 1
    env = envelopes(spark, rows)
    assert archive_log_batch(env).count() == 55
    readings = decode_readings(env)
    assert P.first_reading_per_batch(readings).count() == 18
    assert totals_of(P.running_totals(readings)) == [(0, "H02", 3)]


def sequential_totals(readings, device_timeout=3600, protocol_timeout=3600):
    """A plain sequential model of the rules, one batch at a time in order."""
    last_seen, runs, out = {}, {}, []
    by_batch = {}
    for bt, pos, dev, proto in sorted(readings):
        by_batch.setdefault(bt, {}).setdefault(dev, proto)  # first position wins
    for bt in sorted(by_batch):
        new = {}
        for dev, proto in by_batch[bt].items():
            prev = last_seen.get(dev)
            if prev is None or bt - prev > device_timeout:
                new[proto] = new.get(proto, 0) + 1
            last_seen[dev] = bt
        for proto in sorted(new, key=lambda p: (p is None, p)):
            last, total = runs.get(proto, (None, 0))
            total = total + new[proto] if last is not None and bt - last <= protocol_timeout else new[proto]
            runs[proto] = (bt, total)
            out.append((bt, proto, total))
    return sorted(out, key=lambda r: (r[0], r[1] is None, r[1]))


@settings(max_examples=12, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 5, 10, 1800, 3600, 3605, 3610, 5400, 7200, 7205, 7215, 10900]),
            st.integers(0, 5),
            st.sampled_from(["H02", "X9", None]),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_batch_totals_match_sequential_model(spark, readings):
    rows = []
    for off, (bt, dev, proto) in enumerate(readings):
        # Made-up readings; the protocol may be absent.
        value = f'{{"id":{dev}}}' if proto is None else f'{{"id":{dev},"protocol":"{proto}"}}'
        rows.append((value, "H02", 0, off, bt + 0.5))
    got = sorted(
        ((r["batch_time"] - T0_S, r["protocol"], r["total"]) for r in P.running_totals(decode_readings(envelopes(spark, rows))).collect()),
        key=lambda r: (r[0], r[1] is None, r[1]),
    )
    model = sequential_totals([(bt, off, dev, proto) for off, (bt, dev, proto) in enumerate(readings)])
    assert got == model
