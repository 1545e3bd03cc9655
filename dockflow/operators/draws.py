"""Posterior draws of the conjugate model, generated and reduced on executors.

Spark has no Gamma or Poisson variate, so draws come from NumPy inside
``mapInPandas``.  Each station's generator is seeded from (seed, xxhash64 of
the station id, purpose), so the same data and seed give the same draws
however the stations are partitioned.  Summaries (quantiles, tail
probabilities, value counts) are computed where the draws are made and only
they leave the worker; raw draws are emitted only on request.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.mathfn import gamma_log_density
from ..session import ship_package

N_DRAWS = 4000
SEED = 42
_RATES = 1  # purpose code of the rate and predictive stream

_KEYED = ["station", "shape_arr", "shape_dep", "rate", "key"]


def _with_key(posterior: DataFrame) -> DataFrame:
    ship_package(posterior.sparkSession)
    # Few small rows, but thousands of draws for each: they go to all cores.
    rows = posterior.select("station", "shape_arr", "shape_dep", "rate", F.xxhash64("station").alias("key"))
    return rows.repartition(posterior.sparkSession.sparkContext.defaultParallelism, "station")


def _station_draws(shape_arr: float, shape_dep: float, rate: float, key: int,
                   n_draws: int, seed: int):
    ss = np.random.SeedSequence([seed, int(key) & 0xFFFFFFFFFFFFFFFF, _RATES])
    rng = np.random.Generator(np.random.PCG64(ss))
    lam_arr = rng.gamma(shape_arr, 1.0 / rate, n_draws)
    lam_dep = rng.gamma(shape_dep, 1.0 / rate, n_draws)
    pred = rng.poisson(lam_arr) - rng.poisson(lam_dep)
    return lam_arr, lam_dep, pred.astype(np.int64)


def rate_draws(posterior: DataFrame, n_draws: int = N_DRAWS, seed: int = SEED) -> DataFrame:
    """Raw draws: station, draw, lam_arr, lam_dep, pred_net (n_draws rows per station)."""
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draw = np.arange(n_draws, dtype=np.int32)
        for b in batches:
            for r in b.itertuples(index=False):
                la, ld, pn = _station_draws(r.shape_arr, r.shape_dep, r.rate, r.key, n_draws, seed)
                yield pd.DataFrame({"station": r.station, "draw": draw,
                                    "lam_arr": la, "lam_dep": ld, "pred_net": pn})

    schema = "station string, draw int, lam_arr double, lam_dep double, pred_net bigint"
    return _with_key(posterior).mapInPandas(emit, schema)


DRAW_SUMMARY_SCHEMA = (
    "station string, net_lo double, net_hi double, p_source double, "
    "arr_lo double, arr_hi double, dep_lo double, dep_hi double, "
    "pred_lo double, pred_hi double, draw_min double, draw_max double"
)


def draw_summaries(posterior: DataFrame, n_draws: int = N_DRAWS, seed: int = SEED) -> DataFrame:
    """Per station, from its draws: 5th/95th percentiles of the rate difference,
    of each rate and of the one-day predictive net flow; P(difference < 0);
    and the range of the pooled rate draws.  Same draws as ``rate_draws``."""
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for r in b.itertuples(index=False):
                la, ld, pn = _station_draws(r.shape_arr, r.shape_dep, r.rate, r.key, n_draws, seed)
                d = la - ld
                q = lambda x: np.percentile(x, [5.0, 95.0])
                nl, nh = q(d)
                al, ah = q(la)
                dl, dh = q(ld)
                pl, ph = q(pn.astype(np.float64))
                out.append((r.station, nl, nh, float(np.mean(d < 0)), al, ah, dl, dh, pl, ph,
                            float(min(la.min(), ld.min())), float(max(la.max(), ld.max()))))
            yield pd.DataFrame(out, columns=[f.split()[0] for f in DRAW_SUMMARY_SCHEMA.split(", ")])

    return _with_key(posterior).mapInPandas(emit, DRAW_SUMMARY_SCHEMA)


def predictive_counts(posterior: DataFrame, n_draws: int = N_DRAWS, seed: int = SEED) -> DataFrame:
    """Frequency table of the predictive net-flow draws: station, net, freq."""
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples(index=False):
                _, _, pn = _station_draws(r.shape_arr, r.shape_dep, r.rate, r.key, n_draws, seed)
                values, counts = np.unique(pn, return_counts=True)
                yield pd.DataFrame({"station": r.station, "net": values.astype(np.int64),
                                    "freq": counts.astype(np.int64)})

    return _with_key(posterior).mapInPandas(emit, "station string, net bigint, freq bigint")


def station_flow_summary(stats: DataFrame, net: DataFrame, summaries: DataFrame) -> DataFrame:
    """Statistics, exact mean net flow, its 90% interval and P(station drains)."""
    return (stats.join(net.select("station", "net_mean"), "station")
            .join(summaries.select("station", "net_lo", "net_hi", "p_source"), "station")
            .select("station", "n_days", "s_arr", "s_dep", "lat", "lon", "obs_net_mean",
                    "net_mean", "net_lo", "net_hi", "p_source"))


def rate_interval(posterior: DataFrame, summaries: DataFrame, stations: list[str] | None = None) -> DataFrame:
    """90% credible interval and exact mean of each side's daily rate."""
    p = posterior if stations is None else posterior.where(F.col("station").isin(*stations))
    j = p.join(summaries, "station")
    sides = F.explode(F.array(
        F.struct(F.lit("arrivals").alias("side"), F.col("mean_arr").alias("mean"),
                 F.col("arr_lo").alias("lo"), F.col("arr_hi").alias("hi")),
        F.struct(F.lit("departures").alias("side"), F.col("mean_dep").alias("mean"),
                 F.col("dep_lo").alias("lo"), F.col("dep_hi").alias("hi")),
    ))
    return j.select("station", sides.alias("s")).select("station", "s.*")


def rate_density(posterior: DataFrame, summaries: DataFrame, stations: list[str], points: int = 400) -> DataFrame:
    """Both rate densities on ``points`` grid points spanning the station's pooled draws."""
    p = posterior.where(F.col("station").isin(*stations)).join(summaries, "station")
    width = (F.col("draw_max") - F.col("draw_min")) / F.lit(points - 1)
    grid = p.select("station", "shape_arr", "shape_dep", "rate", "draw_min", width.alias("step"),
                    F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
    grid = grid.withColumn("x", F.col("draw_min") + F.col("j") * F.col("step"))
    sides = F.explode(F.array(
        F.struct(F.lit("arrivals").alias("side"), F.col("shape_arr").alias("shape")),
        F.struct(F.lit("departures").alias("side"), F.col("shape_dep").alias("shape")),
    ))
    g = grid.select("station", "j", "x", "rate", sides.alias("s")).select("station", "j", "x", "rate", "s.*")
    pdf = F.when(F.col("x") > 0, F.exp(gamma_log_density(F.col("x"), F.col("shape"), F.col("rate")))) \
        .otherwise(F.lit(0.0))
    return g.select("station", "side", F.col("j").cast("int"), "x", pdf.alias("pdf"))


def predictive_interval(posterior: DataFrame, net: DataFrame, summaries: DataFrame) -> DataFrame:
    """One-day predictive net flow: exact mean and variance, 90% interval from draws."""
    var = (F.col("shape_arr") + F.col("shape_dep")) / F.col("rate") * (F.lit(1.0) + F.lit(1.0) / F.col("rate"))
    return (posterior.join(net.select("station", "net_mean"), "station")
            .join(summaries.select("station", "pred_lo", "pred_hi"), "station")
            .select("station", F.col("net_mean").alias("pred_mean"), var.alias("pred_var"),
                    "pred_lo", "pred_hi"))


def predictive_check(posterior: DataFrame, frame: DataFrame, stations: list[str],
                     n_draws: int = N_DRAWS, seed: int = SEED) -> DataFrame:
    """Predicted and observed daily net-flow shares on integer bins min(draw)-1 .. max(draw).

    Observed days outside the bins are dropped before normalising and counted
    in ``n_dropped``.
    """
    chosen = posterior.where(F.col("station").isin(*stations))
    pred = predictive_counts(chosen, n_draws, seed)
    bounds = pred.groupBy("station").agg((F.min("net") - 1).alias("lo"), F.max("net").alias("hi"),
                                         F.sum("freq").alias("n_pred"))
    obs = (frame.where(F.col("station").isin(*stations))
           .select("station", (F.col("arrivals") - F.col("departures")).alias("net"))
           .groupBy("station", "net").agg(F.count("*").alias("n_obs")))
    obs_b = obs.join(bounds, "station")
    inside = F.col("net").between(F.col("lo"), F.col("hi"))
    obs_tot = obs_b.groupBy("station").agg(
        F.coalesce(F.sum(F.when(inside, F.col("n_obs"))), F.lit(0)).alias("n_in"),
        F.coalesce(F.sum(F.when(~inside, F.col("n_obs"))), F.lit(0)).alias("n_dropped"))
    grid = bounds.select("station", "n_pred", F.explode(F.sequence("lo", "hi")).alias("net"))
    return (grid.join(pred, ["station", "net"], "left")
            .join(obs, ["station", "net"], "left")
            .join(obs_tot, "station", "left")
            .select("station", "net",
                    (F.coalesce("freq", F.lit(0)) / F.col("n_pred")).alias("pred_share"),
                    F.try_divide(F.coalesce("n_obs", F.lit(0)).cast("double"), F.col("n_in")).alias("obs_share"),
                    F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped")))
