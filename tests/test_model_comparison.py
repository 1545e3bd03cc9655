"""Scores of unseen days against integration over a grid, a fit for each row left out; counts are made up for the test."""

import datetime
import math

import numpy as np
import pytest

from dockflow.operators import hier_math as hm
from dockflow.operators.model_comparison import held_out_model_comparison, held_out_scores

SCHEMA = "station string, day date, arrivals long, departures long, is_weekend int"


def made_up_frame():
    rng = np.random.default_rng(3)
    friday = datetime.date(2023, 3, 3)
    days = {"a": 4, "b": 3, "c": 3, "d": 4}
    return [(s, friday + datetime.timedelta(days=d), int(rng.poisson(rate)), int(rng.poisson(2 * rate)), int(0 < d < 3))
            for (s, n), rate in zip(days.items(), (2.0, 6.0, 1.0, 3.0), strict=True) for d in range(n)]


def test_equals_a_fit_without_each_row(spark):
    rows = made_up_frame()
    got = {(r.station, r.day): r for r in held_out_scores(spark.createDataFrame(rows, SCHEMA), draws=4000).collect()}
    assert len(got) == len(rows)
    grid = [g.ravel() for g in np.meshgrid(np.linspace(-4, 5, 28), np.linspace(-3, 1.5, 24), np.linspace(-2.5, 2.5, 26), indexing="ij")]
    a = np.linspace(-7, 6, 131)[:, None]

    def per_station(side, own):
        """The same sum split by station, so that leaving out a row changes one part only."""
        log_f = -0.5 * ((a - grid[0]) / np.exp(grid[1])) ** 2 - grid[1] - 0.5 * math.log(2 * math.pi)
        for r in own:
            log_rate = a + grid[2] * r[4]
            log_f = log_f + r[side] * log_rate - np.exp(log_rate) - math.lgamma(r[side] + 1)
        return np.logaddexp.reduce(log_f, axis=0)

    expected = {r[:2]: 0.0 for r in rows}
    for side in (2, 3):
        parts = {s: per_station(side, [r for r in rows if r[0] == s]) for s in "abcd"}
        whole = hm.log_prior(*grid) + sum(parts.values())
        for r in rows:
            less = whole - parts[r[0]] + per_station(side, [x for x in rows if x[0] == r[0] and x is not r])
            expected[r[:2]] += np.logaddexp.reduce(whole) - np.logaddexp.reduce(less)
    for key, value in expected.items():
        assert got[key].hierarchical == pytest.approx(value, abs=0.05)
    for r in rows:  # a Gamma posterior from the station's other rows gives a negative binomial count
        own = [x for x in rows if x[0] == r[0] and x is not r]
        value = 0.0
        for side in (2, 3):
            shape, rate = 0.001 + sum(x[side] for x in own), 0.001 + len(own)
            value += math.lgamma(shape + r[side]) - math.lgamma(shape) - math.lgamma(r[side] + 1) + shape * math.log(rate / (rate + 1)) - r[side] * math.log(rate + 1)
        assert got[r[:2]].conjugate == pytest.approx(value, abs=1e-8)


def test_totals_and_repeated_rows(spark):
    rows = made_up_frame() + made_up_frame()[:2] + [("single", datetime.date(2023, 3, 4), 2, 0, 1)]
    frame = spark.createDataFrame(rows, SCHEMA)
    scored = held_out_scores(frame).toPandas()
    assert len(scored) == len(rows) and np.isfinite(scored[["conjugate", "hierarchical"]].to_numpy()).all()
    gain = scored["hierarchical"] - scored["conjugate"]
    base, pooled = held_out_model_comparison(frame).orderBy("model").collect()
    assert tuple(base) == ("conjugate", len(rows), pytest.approx(scored["conjugate"].sum()), 0.0, 0.0)
    assert tuple(pooled) == ("hierarchical", len(rows), pytest.approx(scored["hierarchical"].sum()), pytest.approx(gain.sum()),
                             pytest.approx(math.sqrt(len(rows)) * gain.std(ddof=0)))
    assert held_out_model_comparison(frame.limit(0)).collect() == []
