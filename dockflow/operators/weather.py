"""Station rates with the effects of weekend, temperature and precipitation separated out.

Per side, independently::

    count[s, d] ~ Poisson(exp(alpha[s] + beta * is_weekend[d] + t * temp[d] + p * rain[d]))

with the priors of the hierarchical weekend model and t, p ~ Normal(0, 1).
A station's rows reduce to a few sums and the days it was active on.  Given
the shared parameters its intercept is integrated out inside Spark tasks, and
one job scores a whole batch of parameter values.  The driver holds parameter
values and one row for each day of the calendar.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from . import diag_math as dm
from . import hier_math as hm
from .hierarchical import SIDES, moment_matched, posterior_mode, proposals, starting_point, summed_over_stations

PARAMETERS = ("mu", "log_sigma", "weekend_effect", "temp_effect", "rain_effect")
COVARIATES = ("is_weekend", "temp", "rain")
CHAINS, DRAWS, SEED = 4, 2000, 42
# Parameter values that a task works on at once.
_CHUNK = 256


def daily_weather(frame: DataFrame, readings: DataFrame) -> DataFrame:
    """One row (day, is_weekend, temp, rain) for each day of ``frame``.

    Both values are means over the day's sites, less the mean over the frame's
    days, in tens of degrees or millimetres; a day without a reading has 0.
    """
    finite = lambda c: F.avg(F.when(~F.isnan(c) & (F.abs(c) != float("inf")), F.col(c)))
    known = readings.groupBy(F.to_date("day").alias("day")).agg(finite("temp_c").alias("temp"), finite("precip_mm").alias("rain"))
    days = materialize(frame.groupBy("day").agg(F.max("is_weekend").alias("is_weekend")).join(known, "day", "left"), "daily-weather")
    mean = days.agg(F.avg("temp").alias("temp"), F.avg("rain").alias("rain")).first()
    return days.select("day", "is_weekend", *(F.coalesce((F.col(c) - F.lit(mean[c])) / 10, F.lit(0.0)).alias(c) for c in ("temp", "rain")))


def station_days(frame: DataFrame, weather: DataFrame) -> DataFrame:
    """Per station: the places of its days in the order of the calendar with their rows, and both sides' counts, also weighted by each covariate."""
    sums = [F.sum(F.col(c) * F.col(w)).cast("double").alias(f"{c}_{w}") for c in SIDES for w in COVARIATES]
    by_day = frame.drop("is_weekend").join(F.broadcast(weather), "day").groupBy("station", "place") \
        .agg(F.count("*").alias("n"), *(F.sum(c).cast("double").alias(c) for c in SIDES), *(F.first(w).alias(w) for w in COVARIATES))
    return by_day.groupBy("station").agg(
        F.collect_list("place").alias("places"), F.collect_list("n").alias("ns"), *(F.sum(c).alias(c) for c in SIDES), *sums,
        F.sum(F.when(F.col("is_weekend") == 0, F.col("n")).otherwise(0)).cast("double").alias("n0"),
        F.sum(F.when(F.col("is_weekend") == 1, F.col("n")).otherwise(0)).cast("double").alias("n1"))


class Likelihood:
    """Log posterior of parameter values, rows of ``(side code, number, *PARAMETERS)``."""

    def __init__(self, days: np.ndarray):
        self.days = days  # one row of covariates for each day

    def exposure(self, stations: pd.DataFrame, effects: np.ndarray) -> np.ndarray:
        """For each station and row of effects, the sum over its days of the rate without its intercept."""
        active = np.zeros((len(stations), len(self.days)))
        for row, places, ns in zip(active, stations["places"], stations["ns"], strict=True):
            row[places] = ns
        return active @ np.exp(self.days @ effects.T)

    def by_station(self, stations: pd.DataFrame, side: int, thetas: np.ndarray) -> tuple[np.ndarray, ...]:
        """Count, covariate terms and exposure of each station, with mean and spread of the intercepts."""
        name = SIDES[side]
        linear = stations[[f"{name}_{w}" for w in COVARIATES]].to_numpy() @ thetas[:, 2:].T
        return stations[name].to_numpy()[:, None], linear, self.exposure(stations, thetas[:, 2:]), thetas[None, :, 0], np.exp(thetas[None, :, 1])

    def __call__(self, stats: DataFrame, thetas: np.ndarray) -> np.ndarray:
        side, values = thetas[:, 0].astype(int), thetas[:, 2:]

        def parts(stations: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for code in range(len(SIDES)):
                rows = np.flatnonzero(side == code)
                for at in range(0, len(rows), _CHUNK):
                    sel = rows[at : at + _CHUNK]
                    yield sel, hm.log_integral(*self.by_station(stations, code, values[sel]))

        normal = -0.5 * (values[:, 3:] ** 2).sum(axis=1) - math.log(2 * math.pi)
        return summed_over_stations(stats, len(thetas), parts) + hm.log_prior(*values[:, :3].T) + normal


@dataclass
class WeatherFit:
    """``rates`` (side, station, rate, rate_sd, temp_effect, rain_effect) and ``parameters`` (side, param, mean, sd, r_hat, ess_bulk)."""

    rates: DataFrame
    parameters: DataFrame


def _kept_values(thetas: np.ndarray, log_w: np.ndarray, chains: int, seed: int) -> np.ndarray:
    """Numbers of the proposals that each chain (row) holds, step by step."""
    rng = np.random.default_rng([seed, 7])
    return np.array([own[hm.independence_chain(log_w[own], rng.random(len(own)))[0]] for own in np.split(np.arange(len(thetas)), chains)])


def fit_weather(frame: DataFrame, readings: DataFrame, chains: int = CHAINS, draws: int = DRAWS, seed: int = SEED) -> WeatherFit:
    """Posterior of the model over the rows (station, day, arrivals, departures, is_weekend) of ``frame``.

    ``rate`` is the mean number of trips on a weekday with average weather,
    ``rate_sd`` its posterior sd; the two effects are the same on all rows of a
    side.  Shared parameters come from chains that accept or reject proposals
    around the posterior mode; rates are averaged over the values they hold.
    The same rows and seed give the same result.  An empty frame gives no rows.
    """
    spark = frame.sparkSession
    ship_package(spark)
    weather = daily_weather(frame, readings).orderBy("day").toPandas()
    rates_schema = "side string, station string, rate double, rate_sd double, temp_effect double, rain_effect double"
    parameters_schema = "side string, param string, mean double, sd double, r_hat double, ess_bulk double"
    if weather.empty:
        return WeatherFit(spark.createDataFrame([], rates_schema), spark.createDataFrame([], parameters_schema))
    places = spark.createDataFrame(weather.assign(place=np.arange(len(weather))), "day date, is_weekend int, temp double, rain double, place int")
    stats = station_days(frame, places).repartition(spark.sparkContext.defaultParallelism, "station").sortWithinPartitions("station")
    stats = materialize(stats, "station-days")
    score = Likelihood(weather[list(COVARIATES)].to_numpy(float))
    crude = stats.select("n0", "n1", F.col("arrivals").alias("y_arr"), F.col("departures").alias("y_dep"))
    start = {side: np.append(values, [0.0, 0.0]) for side, values in starting_point(crude).items()}
    modes = moment_matched(stats, posterior_mode(stats, start, score=score), seed, score=score)
    thetas, log_q = proposals(modes, chains, draws, seed)
    log_w = score(stats, thetas) - log_q
    summary, held = [], {}
    for side, name in enumerate(SIDES):
        own = thetas[:, 0] == side
        values = thetas[own, 2:]
        kept = _kept_values(values, log_w[own], chains, seed + side)
        for number, param in enumerate(PARAMETERS):
            x = values[kept, number]
            summary.append((name, param, float(x.mean()), float(x.std(ddof=1)), dm.r_hat(x), dm.ess_bulk(x)))
        used, times = np.unique(kept, return_counts=True)
        held[side] = values[used], times / times.sum()

    def rates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for stations in batches:
            for side, name in enumerate(SIDES):
                values, weight = held[side]
                first = second = 0.0
                for at in range(0, len(values), _CHUNK):
                    y, _, exposure, mu, sigma = score.by_station(stations, side, values[at : at + _CHUNK])
                    mean, square = hm.rate_moments(y, exposure, mu, sigma)
                    first, second = first + mean @ weight[at : at + _CHUNK], second + square @ weight[at : at + _CHUNK]
                effects = weight @ values[:, 3:]
                yield pd.DataFrame({"side": name, "station": stations["station"], "rate": first, "rate_sd": np.sqrt(np.maximum(second - first**2, 0.0)),
                                    "temp_effect": effects[0], "rain_effect": effects[1]})

    return WeatherFit(stats.mapInPandas(rates, rates_schema), spark.createDataFrame(summary, parameters_schema))
