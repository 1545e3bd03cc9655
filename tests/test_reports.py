"""Report read-outs checked against brute-force versions computed in Python from the same inputs."""

import glob
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow import jobs
from dockflow.operators import conjugate as conj
from dockflow.operators import diagnostics as dg
from dockflow.operators import draws as drw
from dockflow.plans.reports import read_panel_csv
from dockflow.session import latest_run

SUMMARY = ("station string, n_days bigint, s_arr bigint, s_dep bigint, lat double, lon double, "
           "obs_net_mean double, net_mean double, net_lo double, net_hi double, p_source double")


def _summaries(n, seed=5):
    """Made-up station summaries: both signs, exact zeros and tied means."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        net = float(rng.choice([-2.5, -1.0, 0.0, 0.5, 3.0])) if i % 3 == 0 else float(np.round(rng.normal(0, 2), 3))
        rows.append((f"S{(i * 7919) % 1000:03d}", 40, 100, 90, None, None, net + 0.1, net, net - 1.0, net + 1.0, 0.5))
    return rows


@pytest.mark.parametrize("n", [0, 1, 7, 60])
def test_top_and_spread_match_sorting_by_hand(spark, n):
    rows = _summaries(n)
    summary = spark.createDataFrame(rows, SUMMARY)
    by_net = sorted(rows, key=lambda r: (r[7], r[0]))
    sinks = sorted([r for r in rows if r[7] > 0], key=lambda r: (-r[7], r[0]))[:5]
    sources = [r for r in by_net if r[7] < 0][:5]
    got_sinks = [(r["rank"], r.station) for r in conj.top_sinks(summary).orderBy("rank").collect()]
    got_sources = [(r["rank"], r.station) for r in conj.top_sources(summary).orderBy("rank").collect()]
    assert got_sinks == [(i + 1, r[0]) for i, r in enumerate(sinks)]
    assert got_sources == [(i + 1, r[0]) for i, r in enumerate(sources)]
    k = 25
    want = [(i, by_net[(i * (n - 1)) // (k - 1)][0]) for i in range(k)] if n else []
    got = [(r.i, r.station) for r in conj.spread_sample(summary, k).orderBy("i").collect()]
    assert got == want


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    frame, trace = jobs._trace(spark, sf001)
    draws = trace.toPandas()  # test-sized: a few stations x 4 chains x 1000 draws
    return frame, trace, draws


def test_weekend_effect_and_histogram_by_hand(fitted):
    _frame, trace, draws = fitted
    b = {p: g.value.to_numpy() for p, g in draws[draws.param.isin(["b_arr_weekend", "b_dep_weekend"])].groupby("param")}
    w = dg.weekend_effect(trace).first()
    ma, md = b["b_arr_weekend"].mean(), b["b_dep_weekend"].mean()
    assert math.isclose(w.b_arr_mean, ma, rel_tol=1e-9) and math.isclose(w.b_dep_mean, md, rel_tol=1e-9)
    assert math.isclose(w.factor_arr, math.exp(ma), rel_tol=1e-9)
    assert math.isclose(w.pct_fewer, 100 * (1 - math.exp((ma + md) / 2)), rel_tol=1e-9, abs_tol=1e-12)
    hist = dg.coefficient_histogram(trace, bins=45).toPandas()
    for param, v in b.items():
        lo, hi = v.min(), v.max()
        width = (hi - lo) / 45
        idx = np.minimum(np.floor((v - lo) / width).astype(int) + 1, 45)
        want = np.bincount(idx, minlength=46)[1:] / (len(v) * width)
        got = hist[hist.param == param].sort_values("bin").density.to_numpy()
        np.testing.assert_allclose(got, want, rtol=1e-9)


def test_fitted_rates_and_agreement_by_hand(spark, sf001, fitted):
    frame, trace, draws = fitted
    rows = frame.select("raw_station", "day", "station", "is_weekend").toPandas()
    key = ["chain", "draw"]
    beta = {p: g.sort_values(key).value.to_numpy() for p, g in draws[draws.param.str.startswith("b_")].groupby("param")}
    alpha = {(p, s): g.sort_values(key).value.to_numpy()
             for (p, s), g in draws[draws.param.isin(["a_arr", "a_dep"])].groupby(["param", "station"])}
    got = dg.fitted_rates(frame, trace).toPandas().set_index(["raw_station", "day"])
    hier = {}
    for r in rows.itertuples():
        arr = np.exp(alpha[("a_arr", r.station)] + beta["b_arr_weekend"] * r.is_weekend).mean()
        dep = np.exp(alpha[("a_dep", r.station)] + beta["b_dep_weekend"] * r.is_weekend).mean()
        g = got.loc[(r.raw_station, r.day)]
        assert math.isclose(g.rate_arr, arr, rel_tol=1e-9) and math.isclose(g.rate_dep, dep, rel_tol=1e-9)
        hier.setdefault(r.station, []).append(arr - dep)
    roles = {r.station: r.role for r in jobs.classify_stations(spark, sf001).collect()}
    pairs = {}
    for s, nets in hier.items():
        if s in roles:
            m = np.mean(nets)
            h = "sink" if m > 0 else "source" if m < 0 else "balanced"
            pairs[(roles[s], h)] = pairs.get((roles[s], h), 0) + 1
    got_pairs = {(r.conj_role, r.hier_role): r.n_stations
                 for r in dg.model_agreement(jobs.classify_stations(spark, sf001), dg.fitted_rates(frame, trace)).collect()}
    assert got_pairs == pairs


def test_predicted_sink_histogram_by_hand(spark, sf001):
    pooled = jobs.pooled_net_predictive(spark, sf001).toPandas()
    means = {s: np.average(g.net, weights=g.freq) for s, g in pooled.groupby("station")}
    top = max(means.values())
    station = min(s for s, m in means.items() if m == top)
    g = pooled[pooled.station == station]
    values = np.repeat(g.net.to_numpy(float), g.freq.to_numpy())
    got = jobs.predicted_sink_histogram(spark, sf001).toPandas().sort_values("bin")
    assert set(got.station) == {station}
    p5, p95 = np.percentile(values, [5, 95])
    assert np.allclose(got.p5, p5) and np.allclose(got.p95, p95)
    lo, hi = values.min(), values.max()
    width = (hi - lo) / 40
    idx = np.minimum(np.floor((values - lo) / width).astype(int) + 1, 40)
    np.testing.assert_allclose(got.density.to_numpy(), np.bincount(idx, minlength=41)[1:] / (len(values) * width),
                               rtol=1e-9)


def test_intervals_and_density_against_the_exact_laws(spark, sf001):
    post = jobs.rate_posterior(spark, sf001).toPandas().set_index("station")
    rng = np.random.default_rng(11)
    for r in jobs.rate_interval(spark, sf001).collect():
        shape = post.loc[r.station, "shape_arr" if r.side == "arrivals" else "shape_dep"]
        rate = post.loc[r.station, "rate"]
        ref = rng.gamma(shape, 1 / rate, 400_000)
        lo, hi = np.percentile(ref, [5, 95])
        tol = 0.2 * math.sqrt(shape) / rate
        assert math.isclose(r.mean, shape / rate, rel_tol=1e-12)
        assert abs(r.lo - lo) <= tol and abs(r.hi - hi) <= tol
    for r in jobs.predictive_interval(spark, sf001).collect():
        a, d, b = post.loc[r.station, ["shape_arr", "shape_dep", "rate"]]
        assert math.isclose(r.pred_var, (a + d) / b * (1 + 1 / b), rel_tol=1e-12)
        net = rng.poisson(rng.gamma(a, 1 / b, 400_000)) - rng.poisson(rng.gamma(d, 1 / b, 400_000))
        lo, hi = np.percentile(net, [5, 95])
        tol = 1 + 0.2 * math.sqrt(r.pred_var)
        assert abs(r.pred_lo - lo) <= tol and abs(r.pred_hi - hi) <= tol
    for r in jobs.rate_density(spark, sf001).collect():
        shape = post.loc[r.station, "shape_arr" if r.side == "arrivals" else "shape_dep"]
        rate = post.loc[r.station, "rate"]
        exact = math.exp(shape * math.log(rate) - math.lgamma(shape) + (shape - 1) * math.log(r.x) - rate * r.x)
        assert math.isclose(r.pdf, exact, rel_tol=1e-6, abs_tol=1e-300)


def test_predictive_check_observed_side_is_exact(spark, sf001):
    check = jobs.predictive_check(spark, sf001).toPandas()
    frame = jobs.archive_analysis_frame(spark, sf001).toPandas()
    for station, g in check.groupby("station"):
        obs = (frame[frame.station == station].arrivals - frame[frame.station == station].departures).to_numpy()
        lo, hi = g.net.min(), g.net.max()
        inside = obs[(obs >= lo) & (obs <= hi)]
        assert (g.n_dropped == len(obs) - len(inside)).all()
        want = {v: np.mean(inside == v) for v in g.net}
        assert np.allclose(g.obs_share.to_numpy(), [want[v] for v in g.net])
        assert math.isclose(g.pred_share.sum(), 1.0, rel_tol=1e-9)
        assert list(g.sort_values("net").net) == list(range(lo, hi + 1))


def test_panel_csv_round_trip(spark, sf001):
    rows = jobs.panel_csv_export(spark, sf001).orderBy("ord").collect()
    assert [r.ord for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.station.encode("utf-8"), r.day) for r in rows]
    assert keys == sorted(keys)
    folder = latest_run(spark, "panel_export", "panel_csv").replace("file:", "", 1)
    parts = glob.glob(os.path.join(folder, "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == "station,day,departures,arrivals,is_weekend,lat,lon"
    back = read_panel_csv(spark, folder).collect()
    assert [tuple(r) for r in back] == [tuple(r)[1:] for r in rows]
    panel = jobs.station_day_panel(spark, sf001).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, panel), key=repr)


def test_stations_with_equal_totals_tie_in_every_ranking(spark):
    """Net flow is the same number at different traffic, so the smaller id comes first; the counts are made up."""
    stats = spark.createDataFrame([(s, 100, n + 10 * g, n, None, None, 0.1 * g) for s, n, g in
                                   [("B", 7, 1), ("A", 123457, 1), ("D", 3, -1), ("C", 99991, -1), ("E", 5, 0)]],
                                  "station string, n_days bigint, s_arr bigint, s_dep bigint, lat double, lon double, obs_net_mean double") \
        .where("s_dep >= 0")
    stats = stats.withColumns({"s_arr": F.col("s_arr") + 20, "s_dep": F.col("s_dep") + 20})
    post = conj.rate_posterior(stats)
    net = conj.net_flow_mean(post)
    summary = drw.station_flow_summary(stats, net, drw.draw_summaries(post, 50))
    assert {r.which: r.station for r in conj.extreme_stations(net).collect()} == {"sink": "A", "source": "C"}
    assert [r.station for r in conj.top_sinks(summary).orderBy("rank").collect()] == ["A", "B"]
    assert [r.station for r in conj.top_sources(summary).orderBy("rank").collect()] == ["C", "D"]
    assert [r.station for r in conj.top_of(net, "sink", 1).collect()] == ["A"]
    assert [r.station for r in conj.imbalance_concentration(net).orderBy("rank").collect()] == ["A", "B", "C", "D", "E"]
    assert [r.station for r in conj.spread_sample(summary, 5).orderBy("i").collect()] == ["C", "D", "E", "A", "B"]


def test_whole_build_writes_its_tables(spark, sf001):
    panel = jobs.station_day_panel(spark, sf001)
    base = latest_run(spark, "station_day_panel", "rejected_files").rsplit("/", 1)[0]
    read = lambda name: spark.read.parquet(f"{base}/{name}")
    assert read("panel").count() == panel.count() > 0
    rows = [(r.station, r.day) for r in read("panel").withColumn("p", F.spark_partition_id()).orderBy("p", F.monotonically_increasing_id()).collect()]
    assert len(set(rows)) == len(rows)
    assert read("stations").count() > 0
    assert read("ingest_report").where("month is null").first().kept_trips == panel.agg(F.sum("departures")).first()[0]
    assert {r.file_path for r in read("rejected_files").collect()} == {r.file_path for r in jobs.rejected_files(spark, sf001).collect()}
