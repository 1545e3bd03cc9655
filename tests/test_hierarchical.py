"""Hierarchical fit against brute-force integration, and diagnostics on known chains."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dockflow.operators import diagnostics as dg
from dockflow.operators import hier_math as hm
from dockflow.operators import hierarchical as hi
from dockflow.operators import replicates as rp


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(7)
    rows = []
    start = datetime.date(2023, 1, 2)
    for s, (la, ld) in {"S1": (1.5, 1.2), "S2": (0.7, 0.9), "S3": (1.1, 1.1)}.items():
        for k in range(60):
            day = start + datetime.timedelta(days=k)
            w = 1 if day.weekday() >= 5 else 0
            rows.append((s, s, day, int(rng.poisson(math.exp(ld - 0.3 * w))),
                         int(rng.poisson(math.exp(la - 0.3 * w))), w))
    return spark.createDataFrame(rows, "raw_station string, station string, day date, departures bigint, "
                                       "arrivals bigint, is_weekend int")


@pytest.fixture(scope="module")
def trace(frame):
    fit = hi.fit_hierarchical(hi.model_frame(frame, None), draws=1000, tune=500, chains=4, seed=3)
    return fit.trace.checkpoint(eager=True)


def _brute_force_means(stats: pd.DataFrame, ycol: str, y1col: str, box):
    """Posterior means of (mu, sigma, beta) by grid integration, intercepts by dense trapezoids."""
    mus = np.linspace(*box[0], 25)
    lss = np.linspace(*box[1], 25)
    bs = np.linspace(*box[2], 25)
    M, L, B = np.meshgrid(mus, lss, bs, indexing="ij")
    mu, ls, b = M.ravel(), L.ravel(), B.ravel()
    sig = np.exp(ls)
    logp = hm.log_prior(mu, ls, b)
    a = np.linspace(-4, 4, 1601)[:, None]
    for r in stats.itertuples():
        y, y1 = getattr(r, ycol), getattr(r, y1col)
        lp_total = np.empty(len(mu))
        for lo in range(0, len(mu), 2000):
            sl = slice(lo, lo + 2000)
            E = r.n0 + r.n1 * np.exp(b[sl])
            f = a * y + b[sl] * y1 - np.exp(a) * E - 0.5 * ((a - mu[sl]) / sig[sl]) ** 2 - np.log(sig[sl]) - 0.5 * math.log(2 * math.pi)
            fm = f.max(axis=0)
            lp_total[sl] = fm + np.log(np.trapezoid(np.exp(f - fm), a[:, 0], axis=0))
        logp += lp_total
    w = np.exp(logp - logp.max())
    w /= w.sum()
    mean = np.array([w @ mu, w @ sig, w @ b])
    sd = np.sqrt(np.array([w @ mu ** 2, w @ sig ** 2, w @ b ** 2]) - mean ** 2)
    return mean, sd


def test_fit_matches_brute_force(frame):
    """Many draws, so that what is left of the difference is the fit's and not the sampling noise's."""
    stats = hi.sufficient_statistics(frame).toPandas()
    t = hi.fit_hierarchical(hi.model_frame(frame, None), draws=5000, tune=500, chains=4, seed=3).trace.where("station is null").toPandas()
    for side, (ycol, y1col) in (("arrivals", ("y_arr", "y1_arr")), ("departures", ("y_dep", "y1_dep"))):
        names = hi.PARAM_NAMES[side][:3]
        draws = [t[t.param == n].value.to_numpy() for n in names]
        box = [(draws[0].min() - 0.5, draws[0].max() + 0.5),
               (math.log(max(draws[1].min(), 1e-3)) - 1.0, math.log(draws[1].max()) + 0.5),
               (draws[2].min() - 0.1, draws[2].max() + 0.1)]
        mean, sd = _brute_force_means(stats, ycol, y1col, box)
        for k in range(3):
            assert abs(draws[k].mean() - mean[k]) < 0.1 * sd[k], names[k]
            assert abs(draws[k].std() / sd[k] - 1) < 0.1, names[k]


def test_fit_converges_and_is_repeatable(frame, trace):
    report = dg.convergence_report(dg.convergence_diagnostics(trace)).first()
    assert report.passed
    again = hi.fit_hierarchical(hi.model_frame(frame.repartition(7, "day"), None), draws=1000, tune=500, chains=4, seed=3).trace
    key = ["param", "station", "chain", "draw"]
    assert trace.orderBy(*key).collect() == again.orderBy(*key).collect()


def test_diagnostics_flag_disagreeing_chains(spark):
    rng = np.random.default_rng(1)
    good = rng.standard_normal((4, 1000))
    bad = good + np.array([0.0, 0.0, 0.0, 1.0])[:, None]
    rows = [(name, None, c, d, float(x[c, d])) for name, x in (("good", good), ("bad", bad))
            for c in range(4) for d in range(1000)]
    t = spark.createDataFrame(rows, hi.TRACE_SCHEMA)
    diag = {r.param: r for r in dg.convergence_diagnostics(t).collect()}
    assert diag["good"].r_hat < 1.01 and diag["good"].ess_bulk > 3000
    assert diag["bad"].r_hat > 1.05
    assert not dg.convergence_report(t.where("param = 'bad'").transform(dg.convergence_diagnostics)).first().passed


def test_posterior_summary_hdi(spark):
    rng = np.random.default_rng(2)
    vals = rng.gamma(2.0, 1.0, 4000)
    rows = [("p", None, i // 1000, i % 1000, float(v)) for i, v in enumerate(vals)]
    s = dg.posterior_summary(spark.createDataFrame(rows, hi.TRACE_SCHEMA)).first()
    v = np.sort(vals)
    m = int(math.floor(0.94 * len(v)))
    widths = v[m:] - v[: len(v) - m]
    i = int(np.argmin(widths))
    assert s.hdi_lo == v[i] and s.hdi_hi == v[i + m]
    assert s.mean == pytest.approx(vals.mean()) and s.sd == pytest.approx(vals.std(ddof=1))


def test_replicates_match_pooled_counts(frame, trace):
    mf = hi.model_frame(frame, None)
    reps = rp.replicate_counts(mf, trace)
    pooled = rp.pooled_net_predictive(mf, trace)
    direct = reps.groupBy("station", (F.col("arr_rep") - F.col("dep_rep")).alias("net")).agg(F.count("*").alias("direct"))
    diff = direct.join(pooled, ["station", "net"], "full").where(~F.col("direct").eqNullSafe(F.col("freq")))
    assert diff.count() == 0
    assert pooled.agg(F.sum("freq")).first()[0] == mf.count() * 4 * 1000


def test_posterior_store_reuses_only_a_matching_fit(spark, frame):
    import tempfile

    from dockflow.plans.hierarchical_job import stored_fit

    folder = tempfile.mkdtemp(prefix="posterior-store-")
    mf = hi.model_frame(frame, None)
    t1, acc1, reused1, err1 = stored_fit(mf, folder, draws=200, tune=200, chains=2, seed=5)
    t2, acc2, reused2, err2 = stored_fit(mf, folder, draws=200, tune=200, chains=2, seed=5)
    assert (reused1, reused2, err1, err2) == (False, True, None, None)
    key = ["param", "station", "chain", "draw"]
    assert t1.orderBy(*key).collect() == t2.orderBy(*key).collect()
    assert sorted(acc1.collect()) == sorted(acc2.collect())
    # Other settings or other rows give another fingerprint: a new fit.
    _t3, _a3, reused3, _e3 = stored_fit(mf, folder, draws=200, tune=200, chains=2, seed=6)
    _t4, _a4, reused4, _e4 = stored_fit(mf.where(F.col("station") != "S3"), folder, draws=200, tune=200, chains=2, seed=5)
    assert not reused3 and not reused4


def test_log_density_takes_parameters_for_each_side(frame):
    alphas = frame.sparkSession.createDataFrame([("S1", "arrivals", 0.5)], "station string, side string, alpha double")
    got = {r.side: r for r in hi.model_log_density(frame, mu={"arrivals": 0.2, "departures": -0.1}, sigma={"arrivals": 0.5, "departures": 2.0},
                                                   beta={"arrivals": -0.3, "departures": 0.1}, alphas=alphas).collect()}
    rows = frame.collect()
    normal = lambda x, m, s: -0.5 * ((x - m) / s) ** 2 - math.log(s) - 0.5 * math.log(2 * math.pi)
    for side, mu, sigma, beta in (("arrivals", 0.2, 0.5, -0.3), ("departures", -0.1, 2.0, 0.1)):
        alpha = {s: 0.5 if (s, side) == ("S1", "arrivals") else 0.0 for s in ("S1", "S2", "S3")}
        rate = lambda r: alpha[r.station] + beta * r.is_weekend
        lik = sum(r[side] * rate(r) - math.exp(rate(r)) - math.lgamma(r[side] + 1) for r in rows)
        prior = sum(normal(a, mu, sigma) for a in alpha.values()) + normal(mu, 0, 2) + math.log(2) + normal(sigma, 0, 1) + normal(beta, 0, 1)
        assert got[side].log_lik == pytest.approx(lik) and got[side].log_prior == pytest.approx(prior)
