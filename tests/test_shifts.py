"""Level shifts against every way to cut short series; the counts are made up for the test."""

import datetime
import math
from itertools import combinations

import numpy as np
import pytest

from dockflow.operators.shifts import segment_starts, station_level_shifts


def log_likelihood(counts, weekend):
    """Poisson log likelihood of a segment at its best rates."""
    total = 0.0
    for kind in (False, True):
        for side in (0, 1):
            own = [int(c[side]) for c, w in zip(counts, weekend, strict=True) if w == kind]
            rate = sum(own) / len(own) if own else 0.0
            total += sum((y * math.log(rate) if y else 0.0) - rate - math.lgamma(y + 1) for y in own)
    return total


def cost(counts, weekend, starts, cut_cost):
    ends = [*starts[1:], len(counts)]
    return -2 * sum(log_likelihood(counts[a:b], weekend[a:b]) for a, b in zip(starts, ends, strict=True)) + cut_cost * (len(starts) - 1)


@pytest.mark.parametrize("seed", range(25))
def test_no_other_way_to_cut_costs_less(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 11))
    levels = np.repeat(rng.choice([0.0, 1.0, 5.0, 20.0], (n, 2)), rng.integers(1, 5, n), axis=0)[:n]
    counts, weekend = rng.poisson(levels), (np.arange(n) + seed) % 7 >= 5
    cut_cost = float(rng.choice([0.5, 3.0, 10.0]))
    least = min(cost(counts, weekend, [0, *cuts], cut_cost) for k in range(n) for cuts in combinations(range(1, n), k))
    assert cost(counts, weekend, segment_starts(counts, weekend, cut_cost), cut_cost) == pytest.approx(least, abs=1e-6)


def test_days_without_rows_count_as_zero(spark):
    monday = datetime.date(2023, 5, 1)
    day = lambda i: monday + datetime.timedelta(days=i)
    rows = [("moved", day(i), 10, 2) for i in range(20)] + [("moved", day(59), 1, 0)] + [("steady", day(i), 3, 3) for i in range(30)] + [("once", monday, 1, 0)]
    got = station_level_shifts(spark.createDataFrame(rows, "station string, day date, arrivals long, departures long")).orderBy("station", "segment").collect()
    assert [tuple(r) for r in got] == [
        ("moved", 1, monday, day(19), 10.0, 2.0), ("moved", 2, day(20), day(59), 1 / 40, 0.0),
        ("once", 1, monday, monday, 1.0, 0.0), ("steady", 1, monday, day(29), 3.0, 3.0)]


def test_no_rows(spark):
    assert station_level_shifts(spark.createDataFrame([], "station string, day date, arrivals long, departures long")).collect() == []
