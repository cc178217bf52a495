"""Skew-safe operators against brute-force versions on small generated rows."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from trackflow.operators.components import connected_cells
from trackflow.operators.ranges import count_in_long_ranges, count_in_ranges
from trackflow.operators.sequence import with_previous, with_running_max_before, with_running_sum
from trackflow.operators.topk import top_k_per_group


def _rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    # Key 0 is hot: about a third of the rows.
    return [(0 if rnd.random() < 0.33 else rnd.randint(1, 6), i, rnd.randint(0, 50), rnd.randint(-5, 5)) for i in range(n)]


def test_sequence_operators_match_plain_scans(spark):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "k int, pos long, t long, v long")
    chunk = F.floor(F.col("t") / F.lit(7))
    order = ["t", "pos"]
    prev = {r["pos"]: r["prev_v"] for r in with_previous(df, ["k"], order, ["v"], chunk).collect()}
    run = {r["pos"]: r["s"] for r in with_running_sum(df, ["k"], order, "v", chunk, "s").collect()}
    mx = {r["pos"]: r["m"] for r in with_running_max_before(df, ["k"], order, "v", chunk, "m").collect()}
    by_key = defaultdict(list)
    for k, pos, t, v in rows:
        by_key[k].append((t, pos, v))
    for seq in by_key.values():
        seq.sort()
        total, best, last = 0, None, None
        for t, pos, v in seq:
            assert prev[pos] == last
            total += v
            assert run[pos] == total
            assert mx[pos] == best
            best = v if best is None else max(best, v)
            last = v


def test_range_counts_match_brute_force(spark):
    rnd = random.Random(2)
    records = [(rnd.choice("ab"), rnd.randint(0, 3000)) for _ in range(600)]
    ranges = {(rnd.choice("ab"), lo, lo + rnd.randint(0, 2500)) for lo in (rnd.randint(0, 3000) for _ in range(40))}
    rec = spark.createDataFrame(records, "topic string, offset long")
    rng = spark.createDataFrame(sorted(ranges), "topic string, lo long, hi long")
    got = {(r["topic"], r["lo"], r["hi"]): r["records"] for r in count_in_ranges(rec, rng, ["topic"], "offset", "lo", "hi", bucket=64).collect()}
    for t, lo, hi in ranges:
        assert got[(t, lo, hi)] == sum(1 for rt, o in records if rt == t and lo <= o < hi)


def test_top_k_matches_sorting(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "k int, pos long, t long, v long")
    got = top_k_per_group(df, ["k"], [F.col("v").desc(), F.col("pos").asc()], 5, salt=F.col("pos"), salts=7)
    got = sorted((r["k"], r["rank"], r["pos"]) for r in got.collect())
    want = []
    for k in {r[0] for r in rows}:
        best = sorted((r for r in rows if r[0] == k), key=lambda r: (-r[3], r[1]))[:5]
        want += [(k, i + 1, r[1]) for i, r in enumerate(best)]
    assert got == sorted(want)


def test_connected_cells_of_a_long_bent_region(spark):
    """A corridor that climbs and comes down again is one region, named by its smallest cell."""
    leg = 300
    cells = [(i, 0) for i in range(leg)] + [(leg, 1)] + [(i, 2) for i in range(leg)]
    df = spark.createDataFrame([(a + 5, b) for a, b in cells], "cell_lat long, cell_lon long")
    got = connected_cells(df).collect()
    assert len(got) == len(cells) and {(r["region_lat"], r["region_lon"]) for r in got} == {(5, 0)}


def test_long_ranges_match_brute_force(spark):
    rnd = random.Random(8)
    records = [(k, p) for k in "ab" for p in rnd.sample(range(9000), 4000)]
    edges = [(0, 1024), (1024, 1024), (5, 9), (1000, 1030), (2048, 8192), (100, 8999), (8990, 20000)]
    ranges = [(g, k, lo, hi) for g in (1, 2) for k in "abc" for lo, hi in edges]
    got = count_in_long_ranges(
        spark.createDataFrame(records, "k string, pos long"),
        spark.createDataFrame(ranges, "g int, k string, lo long, hi long"),
        ["k"], "pos", "lo", "hi",
    )
    want = {r: sum(k == r[1] and r[2] <= p < r[3] for k, p in records) for r in ranges}
    assert {tuple(r)[:4]: r["records"] for r in got.collect()} == want


def test_connected_cells_match_flood_fill(spark):
    rnd = random.Random(4)
    cells = {(rnd.randint(0, 14), rnd.randint(0, 14)) for _ in range(90)}
    # A long diagonal chain, so labels travel far.
    cells |= {(20 + i, 40 + i) for i in range(25)}
    df = spark.createDataFrame(sorted(cells), "cell_lat long, cell_lon long")
    got = {(r["cell_lat"], r["cell_lon"]): (r["region_lat"], r["region_lon"]) for r in connected_cells(df).collect()}
    seen = {}
    for start in sorted(cells):
        if start in seen:
            continue
        comp, todo = [], [start]
        seen[start] = None
        while todo:
            c = todo.pop()
            comp.append(c)
            for dl in (-1, 0, 1):
                for do in (-1, 0, 1):
                    n = (c[0] + dl, c[1] + do)
                    if n in cells and n not in seen:
                        seen[n] = None
                        todo.append(n)
        for c in comp:
            assert got[c] == min(comp)
