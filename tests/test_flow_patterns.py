"""Typical flows against planted ones and a plain fit in NumPy; all trips are made up for the test."""

import numpy as np
import pytest

from dockflow.operators.flow_patterns import trip_flow_patterns

SCHEMA = "start_station string, end_station string, trips long"


def planted(rng, stations=45):
    """Three groups of stations: each feeds one other group and hardly any else."""
    rates = np.full((stations, stations), 0.02)
    for k, volume in enumerate((9.0, 6.0, 3.0)):
        rates[k::3, (k + 1) % 3::3] = volume * rng.uniform(0.5, 1.5, (stations // 3, 1))
    return rng.poisson(rates)


def frame(spark, counts):
    return spark.createDataFrame([(f"s{i:03}", f"s{j:03}", int(n)) for (i, j), n in np.ndenumerate(counts) if n], SCHEMA)


def as_arrays(rows, patterns, stations):
    shares = {side: np.zeros((stations, patterns)) for side in ("start", "end")}
    trips = np.zeros(patterns)
    for r in rows:
        shares[r.side][int(r.station[1:]), r.pattern - 1] = r.share
        trips[r.pattern - 1] = r.trips
    return shares["start"], shares["end"], trips


def log_likelihood(counts, rates):
    seen = counts > 0
    return (counts[seen] * np.log(rates[seen])).sum() - rates.sum()


def plain_fit(counts, patterns, rng, passes=400):
    left, right = (rng.exponential(size=(len(counts), patterns)) for _ in range(2))
    for _ in range(passes):
        left *= (counts / np.maximum(left @ right.T, 1e-300)) @ right / right.sum(axis=0)
        right *= (counts / np.maximum(left @ right.T, 1e-300)).T @ left / left.sum(axis=0)
    return log_likelihood(counts, left @ right.T)


def test_planted_flows_come_back_from_several_blocks(spark):
    rng = np.random.default_rng(3)
    counts = planted(rng)
    found = trip_flow_patterns(frame(spark, counts), patterns=3, block=16).collect()
    start, end, trips = as_arrays(found, 3, len(counts))
    assert start.sum(axis=0) == pytest.approx(np.ones(3)) and end.sum(axis=0) == pytest.approx(np.ones(3))
    assert start @ trips == pytest.approx(counts.sum(axis=1)) and end @ trips == pytest.approx(counts.sum(axis=0))
    assert list(trips) == sorted(trips, reverse=True)
    for k in range(3):
        assert start[k::3, k].sum() > 0.95 and end[(k + 1) % 3::3, k].sum() > 0.95
    rates = (start * trips) @ end.T
    single = log_likelihood(counts, np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum())
    best = max(plain_fit(counts, 3, rng) for _ in range(5))
    assert log_likelihood(counts, rates) - single > 0.97 * (best - single)


def test_few_stations_and_no_trips(spark):
    assert trip_flow_patterns(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = trip_flow_patterns(spark.createDataFrame([("s000", "s000", 5)], SCHEMA), patterns=2, block=4).collect()
    start, end, trips = as_arrays(rows, 2, 1)
    assert trips.sum() == pytest.approx(5) and (start @ trips)[0] == pytest.approx(5) and (end @ trips)[0] == pytest.approx(5)
