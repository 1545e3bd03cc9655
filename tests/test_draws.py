"""Conjugate draws against closed forms, under different partitionings."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow.operators import draws as drw


@pytest.fixture(scope="module")
def posterior(spark):
    rows = [("A", 40.001, 55.001, 20.001), ("B", 3.001, 0.001, 4.001), ("C", 500.001, 480.001, 100.001)]
    return spark.createDataFrame(rows, "station string, shape_arr double, shape_dep double, rate double")


def test_draw_moments(posterior):
    d = drw.rate_draws(posterior, n_draws=4000).toPandas()
    for r in posterior.collect():
        g = d[d.station == r.station]
        n = len(g)
        assert n == 4000
        m, v = r.shape_arr / r.rate, r.shape_arr / r.rate ** 2
        assert abs(g.lam_arr.mean() - m) < 5 * math.sqrt(v / n)
        pm = (r.shape_arr - r.shape_dep) / r.rate
        pv = (r.shape_arr + r.shape_dep) / r.rate * (1 + 1 / r.rate)
        assert abs(g.pred_net.mean() - pm) < 5 * math.sqrt(pv / n)
        assert abs(g.pred_net.var() - pv) < 5 * pv * math.sqrt(2 / n) + 0.05


def test_draws_ignore_partitioning(posterior):
    a = drw.rate_draws(posterior.repartition(1)).orderBy("station", "draw").toPandas()
    b = drw.rate_draws(posterior.repartition(3, "station")).orderBy("station", "draw").toPandas()
    assert a.equals(b)


def _beta_cdf_half(a, b, n=200000):
    # P(X < 0.5) for X ~ Beta(a, b) by midpoint integration in log space.
    x = (np.arange(n) + 0.5) / n * 0.5
    logpdf = (a - 1) * np.log(x) + (b - 1) * np.log1p(-x) - (math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b))
    return float(np.exp(logpdf).sum() * 0.5 / n)


def test_source_probability_and_interval(spark, posterior):
    s = {r.station: r for r in drw.draw_summaries(posterior).collect()}
    for r in posterior.where(F.col("station") != "B").collect():
        # P(lam_arr < lam_dep) = I_0.5(shape_arr, shape_dep)
        assert abs(s[r.station].p_source - _beta_cdf_half(r.shape_arr, r.shape_dep)) < 0.04
        sd = math.sqrt(r.shape_arr + r.shape_dep) / r.rate
        mean = (r.shape_arr - r.shape_dep) / r.rate
        assert abs(s[r.station].net_lo - (mean - 1.6449 * sd)) < 0.2 * sd + 0.05 * sd
        assert abs(s[r.station].net_hi - (mean + 1.6449 * sd)) < 0.2 * sd + 0.05 * sd
