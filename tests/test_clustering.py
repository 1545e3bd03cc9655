"""Clustering of net flow against every group of other stations; the stations are made up for the test."""

import math
import random
from itertools import combinations
from statistics import fmean, pvariance

import pytest

from dockflow.operators.clustering import net_flow_clustering, random_groups

SCHEMA = "station string, net_mean double, lat double, lon double"


def angle(a, b):
    """Angle between two positions from their unit vectors."""
    x, y = ((math.cos(math.radians(p[2])) * math.cos(math.radians(p[3])), math.cos(math.radians(p[2])) * math.sin(math.radians(p[3])), math.sin(math.radians(p[2])))
            for p in (a, b))
    return 2 * math.asin(min(1.0, math.dist(x, y) / 2))


@pytest.mark.parametrize("block", [1024, 5])
def test_equals_all_groups_of_others(spark, block):
    rng = random.Random(9)
    rows = [(f"s{i:02}", float(rng.randint(-3, 3)), 40 + rng.random(), -74 + rng.random()) for i in range(13)]
    rows += [("t1", 2.0, 40.5, -73.5), ("t3", -3.0, 40.5, -73.5), ("t2", 1.0, 40.5, -73.5)]  # one position
    got = {r.station: r for r in net_flow_clustering(spark.createDataFrame(rows, SCHEMA), k=3, block=block).collect()}
    assert len(got) == len(rows)
    m, v = fmean(r[1] for r in rows), pvariance([r[1] for r in rows])
    for row in rows:
        others = [r for r in rows if r is not row]
        around = fmean(r[1] for r in sorted(others, key=lambda r: (round(angle(row, r), 12), r[0]))[:3])
        every = [fmean(c) >= around - 1e-9 for c in combinations([r[1] for r in others], 3)]
        r = got[row[0]]
        assert (r.net_mean, r.neighbour_mean, r.local_i) == pytest.approx((row[1], around, (row[1] - m) * (around - m) / v))
        assert r.p_high == pytest.approx(fmean(every), abs=0.03)


def test_few_or_equal_stations(spark):
    rows = [("a", 1.0, 40.0, -74.0), ("b", 1.0, 41.0, -74.0), ("c", 1.0, 42.0, -74.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in net_flow_clustering(df).collect()} == {(s, 1.0, 1.0, None, 1.0) for s in "abc"}
    assert [tuple(r) for r in net_flow_clustering(df.where("station = 'a'")).collect()] == [("a", 1.0, None, None, None)]
    assert net_flow_clustering(df.limit(0)).collect() == []


def test_random_groups_hold_different_numbers():
    drawn = random_groups(6, 4, 30_000, 1)
    assert all(len(set(row)) == 4 for row in drawn.tolist()) and drawn.min() == 0 and drawn.max() == 5
    for column in drawn.T:
        assert all(abs((column == i).mean() - 1 / 6) < 0.015 for i in range(6))
