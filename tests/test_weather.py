"""The weather model against brute-force integration on a grid; counts and readings are made up for the test."""

import datetime

import numpy as np
import pytest

from dockflow.operators import hier_math as hm
from dockflow.operators.weather import daily_weather, fit_weather

DAY = datetime.date(2023, 3, 1)


def made_up_rows(rng, stations, days, rates, effects, weather):
    rows = []
    for s in range(stations):
        for d in range(days):
            day = DAY + datetime.timedelta(days=d)
            weekend = int(day.weekday() >= 5)
            rate = rates[s] * np.exp(np.dot(effects, [weekend, *weather[d]]))
            rows.append((f"s{s}", day, int(rng.poisson(rate)), int(rng.poisson(2 * rate)), weekend))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "station string, day date, arrivals long, departures long, is_weekend int").repartition(3)


def readings(spark, rows):
    return spark.createDataFrame(rows, "day string, temp_c double, precip_mm double")


def test_daily_weather_skips_bad_readings(spark):
    rows = [("s", DAY + datetime.timedelta(days=d), 1, 1, 0) for d in range(3)]
    w = readings(spark, [("2023-03-01", 10.0, 0.0), ("2023-03-01", 20.0, None), ("2023-03-01", float("nan"), float("inf")), ("2023-03-02", 5.0, 20.0), ("2023-02-01", 99.0, 99.0)])
    got = sorted(tuple(r)[2:] for r in daily_weather(frame(spark, rows), w).collect())
    assert got == [(-0.5, 1.0), (0.0, 0.0), (0.5, -1.0)]


def test_planted_effects_are_found(spark):
    rng = np.random.default_rng(1)
    weather = np.column_stack([rng.normal(size=60), rng.exponential(0.5, 60)])
    weather -= weather.mean(axis=0)
    planted = np.exp(rng.normal(1.5, 0.7, 30))
    df = frame(spark, made_up_rows(rng, 30, 60, planted, [-0.3, 0.2, -0.4], weather))
    w = readings(spark, [(str(DAY + datetime.timedelta(days=d)), 10 * t + 12, 10 * r + 5) for d, (t, r) in enumerate(weather.tolist())])
    fit = fit_weather(df, w, draws=800)
    parameters = {(r.side, r.param): r for r in fit.parameters.collect()}
    for side in ("arrivals", "departures"):
        for param, value in (("weekend_effect", -0.3), ("temp_effect", 0.2), ("rain_effect", -0.4)):
            p = parameters[side, param]
            assert abs(p.mean - value) < 4 * p.sd and p.r_hat < 1.02 and p.ess_bulk > 400
    rates = fit.rates.where("side = 'arrivals'").toPandas()
    assert np.mean(np.abs(rates["rate"] - planted[rates["station"].str[1:].astype(int)]) < 2 * rates["rate_sd"]) > 0.8
    assert fit_weather(df.limit(0), w).rates.count() == 0


def test_posterior_equals_integration_over_a_grid(spark):
    """Without weekends or rain three shared parameters are left beside the prior of the others."""
    rng = np.random.default_rng(2)
    temp = rng.normal(size=5)
    temp -= temp.mean()
    rows = made_up_rows(rng, 3, 5, [2.0, 5.0, 0.5], [0, 0.3, 0], np.column_stack([temp, 0 * temp]))
    rows = [(*r[:4], 0) for r in rows]
    w = readings(spark, [(str(DAY + datetime.timedelta(days=d)), 10 * t, None) for d, t in enumerate(temp.tolist())])
    got = {r.station: r for r in fit_weather(frame(spark, rows), w, draws=3000).rates.where("side = 'arrivals'").collect()}
    mu, ls, t = (g.ravel() for g in np.meshgrid(np.linspace(-6, 6, 60), np.linspace(-3.5, 2, 60), np.linspace(-1.5, 2, 60), indexing="ij"))
    exposure = np.exp(np.outer(temp, t)).sum(axis=0)[None, :]
    log_p = hm.log_prior(mu, ls, 0 * mu) - 0.5 * t**2
    counts = np.array([[r[2] for r in rows if r[0] == f"s{s}"] for s in range(3)], float)
    y = counts.sum(axis=1)[:, None]
    # The intercept is summed over a fine grid too, so no step is shared with the fit.
    a = np.linspace(-9, 5, 561)
    moments = np.zeros((3, 3, len(mu)))
    for s in range(3):
        for at in range(0, len(mu), 20_000):
            part = slice(at, at + 20_000)
            f = np.exp(a[:, None] * y[s] - np.exp(a)[:, None] * exposure[:, part] - 0.5 * ((a[:, None] - mu[part]) / np.exp(ls[part])) ** 2 - ls[part])
            moments[s, :, part] = np.array([f.sum(axis=0), (np.exp(a)[:, None] * f).sum(axis=0), (np.exp(2 * a)[:, None] * f).sum(axis=0)])
    log_like = np.log(np.maximum(moments[:, 0], 1e-300)).sum(axis=0) + (counts @ temp).sum() * t
    weight = np.exp(log_p + log_like - (log_p + log_like).max())
    weight /= weight.sum()
    expected_t = weight @ t
    sd_t = np.sqrt(weight @ (t - expected_t) ** 2)
    for s in range(3):
        mean, square = (weight @ (moments[s, k] / np.maximum(moments[s, 0], 1e-300)) for k in (1, 2))
        sd = np.sqrt(square - mean**2)
        r = got[f"s{s}"]
        assert abs(r.rate - mean) < 0.1 * sd and r.rate_sd == pytest.approx(sd, rel=0.1)
        assert abs(r.temp_effect - expected_t) < 0.1 * sd_t
