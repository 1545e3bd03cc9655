"""Hierarchical Poisson regression with a weekend effect, fitted on Spark.

Per side (arrivals, departures), independently::

    count[s, t] ~ Poisson(exp(alpha[s] + beta * is_weekend[t]))
    alpha[s] ~ Normal(mu, sigma);  mu ~ Normal(0, 2);  sigma ~ HalfNormal(1);  beta ~ Normal(0, 1)

Given theta = (mu, log sigma, beta) the stations are independent, so the fit
never moves rows: the model frame collapses to four sufficient statistics per
station and side, each station's intercept is integrated out inside
``mapInPandas`` (``hier_math.log_marginal``) and one aggregation sums the
stations.  One Spark job scores a whole batch of theta values; Newton steps
find the posterior mode, independence Metropolis-Hastings proposals from a
Student t around it are all scored in one job and accepted or rejected per
chain in ``applyInPandas``, and finally every station's intercept is drawn
given each retained theta.  The driver only ever holds theta vectors, whose
number is set by the sampler settings, never by the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.mathfn import log_factorial, normal_log_density
from ..session import ship_package, storage_root
from . import hier_math as hm
from .archive import busiest_stations
from .joins import join_small
from .ranking import ranked

SIDES = ("arrivals", "departures")
# Trace parameter names per side: (mean, sd, weekend coefficient, intercept).
PARAM_NAMES = {
    "arrivals": ("mu_a", "sig_a", "b_arr_weekend", "a_arr"),
    "departures": ("mu_d", "sig_d", "b_dep_weekend", "a_dep"),
}
GLOBAL_PARAMS = tuple(n for side in SIDES for n in PARAM_NAMES[side][:3])
TRACE_SCHEMA = "param string, station string, chain int, draw int, value double"


# ----------------------------------------------------------------------- frame

def model_frame(frame: DataFrame, top_stations: int | None = 150) -> DataFrame:
    """Rows of the busiest stations with a 0-based station code ``sid`` in id order."""
    if top_stations is not None:
        top = busiest_stations(frame, top_stations).select("station")
        codes = top.select("station", (F.row_number().over(Window.orderBy("station")) - 1).cast("int").alias("sid"))
        rows = join_small(frame, codes, "station")
    else:
        rows = frame
        codes = ranked(frame.select("station").distinct(), [F.col("station")], name="sid", start=0)
        rows = rows.join(codes.select("station", F.col("sid").cast("int")), "station")
    return rows.select("raw_station", "station", "sid", "day", "departures", "arrivals", "is_weekend")


def sufficient_statistics(frame: DataFrame) -> DataFrame:
    """Per station: weekday and weekend rows and both sides' total and weekend counts."""
    w = F.col("is_weekend")
    return frame.groupBy("station").agg(
        F.count_if(w == 0).cast("double").alias("n0"),
        F.count_if(w == 1).cast("double").alias("n1"),
        F.sum("arrivals").cast("double").alias("y_arr"),
        F.sum(F.col("arrivals") * w).cast("double").alias("y1_arr"),
        F.sum("departures").cast("double").alias("y_dep"),
        F.sum(F.col("departures") * w).cast("double").alias("y1_dep"),
    )


# ---------------------------------------------------------------- log density

def model_log_density(frame: DataFrame, mu: float | dict = 0.0, sigma: float | dict = 1.0,
                      beta: float | dict = 0.0, alphas: DataFrame | None = None) -> DataFrame:
    """Log likelihood, log prior and their sum per side at one parameter value.

    mu, sigma and beta are numbers for both sides or a number for each by name
    (``{"arrivals": 0.1, "departures": 0.2}``).  ``alphas`` (station, side,
    alpha) sets intercepts; every other station's is 0.  All constants included.
    """
    by_side = {side: [float(p[side] if isinstance(p, dict) else p) for p in (mu, sigma, beta)] for side in SIDES}

    def of(i: int) -> Column:
        return F.when(F.col("side") == SIDES[0], by_side[SIDES[0]][i]).otherwise(by_side[SIDES[1]][i])

    sides = F.explode(F.array(
        F.struct(F.lit("arrivals").alias("side"), F.col("arrivals").alias("count")),
        F.struct(F.lit("departures").alias("side"), F.col("departures").alias("count")),
    ))
    rows = frame.select("station", "is_weekend", sides.alias("s")).select("station", "is_weekend", "s.*")
    a_tab = frame.select("station").distinct().select("station", F.explode(F.array(*[F.lit(s) for s in SIDES])).alias("side"))
    if alphas is None:
        a_tab = a_tab.withColumn("alpha", F.lit(0.0))
    else:
        given = alphas.select("station", "side", F.col("alpha").cast("double"))
        a_tab = a_tab.join(given, ["station", "side"], "left").fillna({"alpha": 0.0})
    rows = rows.join(a_tab, ["station", "side"])
    log_rate = F.col("alpha") + of(2) * F.col("is_weekend")
    lik = rows.groupBy("side").agg(F.sum(
        F.col("count") * log_rate - F.exp(log_rate) - log_factorial(F.col("count"))).alias("log_lik"))
    prior_alpha = a_tab.groupBy("side").agg(F.sum(normal_log_density(
        F.col("alpha"), of(0), of(1))).alias("lp_alpha"))
    shared = [float(hm.log_prior(np.array(m), np.array(math.log(s)), np.array(b)) - math.log(s)) for m, s, b in by_side.values()]
    shared = F.when(F.col("side") == SIDES[0], shared[0]).otherwise(shared[1])
    return (lik.join(prior_alpha, "side")
            .select("side", "log_lik", (F.col("lp_alpha") + shared).alias("log_prior"))
            .withColumn("log_density", F.col("log_lik") + F.col("log_prior")))


# ------------------------------------------------------------------ scoring

def _theta_frame(spark, thetas: np.ndarray) -> DataFrame:
    """thetas rows: (side code, k, mu, log_sigma, beta) -> DataFrame."""
    pdf = pd.DataFrame(thetas, columns=["side", "k", "mu", "log_sigma", "beta"]).astype(
        {"side": "int32", "k": "int64"})
    return spark.createDataFrame(pdf)


# Log likelihoods are added as two whole numbers, of this fraction and of what
# is left in a much smaller one: the same sum in any order and partitioning,
# as precise as the values themselves.
_UNITS, _REST = float(1 << 16), float(1 << 40)
# Hopeless parameter values count as this at a station, so that sums stay finite.
_WORST = -float(1 << 33)


def summed_over_stations(stats: DataFrame, n: int, parts: Callable[[pd.DataFrame], Iterator[tuple[np.ndarray, np.ndarray]]]) -> np.ndarray:
    """Sum over all stations of ``n`` values that each has (one Spark job).

    ``parts`` takes a batch of stations and gives numbers of values with these
    values, one row for each station.  Each task emits one partial sum per
    value; a final aggregation adds the partials.
    """
    ship_package(stats.sparkSession)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if b.empty:
                continue
            total, rest = np.zeros((2, n), np.int64)
            for sel, values in parts(b):
                scaled = np.clip(np.nan_to_num(values, nan=_WORST), _WORST, -_WORST) * _UNITS
                whole = np.rint(scaled)
                total[sel] += whole.astype(np.int64).sum(axis=0)
                rest[sel] += np.rint((scaled - whole) * _REST).astype(np.int64).sum(axis=0)
            yield pd.DataFrame({"row": np.arange(n, dtype=np.int64), "ll": total, "rest": rest})

    sums = (stats.mapInPandas(partial, "row bigint, ll bigint, rest bigint")
            .groupBy("row").agg(*(F.sum(F.col(c).cast("decimal(38,0)")).cast("double").alias(c) for c in ("ll", "rest"))).toPandas())
    out = np.zeros(n)
    out[sums["row"].to_numpy()] = (sums["ll"].to_numpy() + sums["rest"].to_numpy() / _REST) / _UNITS
    return out


def score_thetas(stats: DataFrame, thetas: np.ndarray, chunk: int = 256) -> np.ndarray:
    """Sum over stations of each theta's log marginal likelihood.

    ``thetas`` rows are (side code, k, mu, log_sigma, beta); side 0 uses the
    arrival counts, 1 the departures.  Each task integrates out its stations'
    intercepts for every theta.  Returns the sums in row order of ``thetas``
    (0 for a side with no stations).
    """
    side = thetas[:, 0].astype(int)
    mu, sigma, beta = thetas[:, 2], np.exp(thetas[:, 3]), thetas[:, 4]

    def parts(b: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        n0 = b["n0"].to_numpy()[:, None]
        n1 = b["n1"].to_numpy()[:, None]
        for code, (yc, y1c) in enumerate((("y_arr", "y1_arr"), ("y_dep", "y1_dep"))):
            idx = np.nonzero(side == code)[0]
            y = b[yc].to_numpy()[:, None]
            y1 = b[y1c].to_numpy()[:, None]
            for lo in range(0, len(idx), chunk):
                sel = idx[lo:lo + chunk]
                yield sel, hm.log_marginal(y, y1, n0, n1, mu[sel][None, :], sigma[sel][None, :], beta[sel][None, :])

    return summed_over_stations(stats, len(thetas), parts)


def log_posterior(stats: DataFrame, thetas: np.ndarray) -> np.ndarray:
    """Log posterior density of (mu, log sigma, beta), up to a constant per side."""
    return score_thetas(stats, thetas) + hm.log_prior(thetas[:, 2], thetas[:, 3], thetas[:, 4])


# --------------------------------------------------------------------- mode

def _stencil(center: np.ndarray, h: float) -> np.ndarray:
    pts = [center.copy()]
    for i in range(len(center)):
        for sgn in (1, -1):
            p = center.copy()
            p[i] += sgn * h
            pts.append(p)
    for i in range(len(center)):
        for j in range(i + 1, len(center)):
            for si in (1, -1):
                for sj in (1, -1):
                    p = center.copy()
                    p[i] += si * h
                    p[j] += sj * h
                    pts.append(p)
    return np.array(pts)


def _grad_hess(values: np.ndarray, h: float, d: int):
    f0 = values[0]
    g = np.zeros(d)
    H = np.zeros((d, d))
    k = 1
    for i in range(d):
        fp, fm = values[k], values[k + 1]
        g[i] = (fp - fm) / (2 * h)
        H[i, i] = (fp - 2 * f0 + fm) / (h * h)
        k += 2
    for i in range(d):
        for j in range(i + 1, d):
            fpp, fpm, fmp, fmm = values[k:k + 4]
            H[i, j] = H[j, i] = (fpp - fpm - fmp + fmm) / (4 * h * h)
            k += 4
    return g, H


def posterior_mode(stats: DataFrame, start: dict[int, np.ndarray], max_steps: int = 12,
                   h: float = 1e-3, score: Callable[[DataFrame, np.ndarray], np.ndarray] | None = None) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Damped Newton ascent on the parameters, by default (mu, log sigma, beta), per side.

    Each step scores a finite-difference stencil per side in one Spark
    job with ``score``, by default ``log_posterior``.  Returns per side the mode and the negative inverse Hessian there.
    """
    center = {s: v.astype(float).copy() for s, v in start.items()}
    last = {s: -np.inf for s in center}
    prev = {s: None for s in center}
    done = {s: False for s in center}
    result = {}
    for _ in range(max_steps):
        rows, owners = [], []
        for s, c in center.items():
            pts = _stencil(c, h)
            for p in pts:
                rows.append([s, len(rows), *p])
            owners.append((s, len(pts)))
        vals = (score or log_posterior)(stats, np.array(rows, dtype=float))
        pos = 0
        for s, n in owners:
            c, v = center[s], vals[pos:pos + n]
            pos += n
            if v[0] < last[s] - 1e-9 and prev[s] is not None:
                # The step overshot: go back half way and score again.
                center[s] = (center[s] + prev[s]) / 2.0
                continue
            g, H = _grad_hess(v, h, len(c))
            try:
                np.linalg.cholesky(-H)
                step = np.linalg.solve(-H, g)
            except np.linalg.LinAlgError:
                step = 0.1 * g / max(1.0, np.linalg.norm(g))
            step = np.clip(step, -1.0, 1.0)
            prev[s], last[s] = center[s].copy(), v[0]
            result[s] = (center[s].copy(), H)
            if np.max(np.abs(step)) < 1e-5:
                done[s] = True
            else:
                center[s] = center[s] + step
        if all(done.values()):
            break
    out = {}
    for s, (mode, H) in result.items():
        try:
            cov = np.linalg.inv(-H)
            np.linalg.cholesky(cov)
        except np.linalg.LinAlgError:
            cov = np.diag(1.0 / np.maximum(np.abs(np.diag(H)), 1e-6))
        out[s] = (mode, cov)
    return out


def starting_point(stats: DataFrame) -> dict[int, np.ndarray]:
    """mu and log sigma from the spread of crude log rates; beta 0."""
    rows = stats.agg(*[
        e for yc in ("y_arr", "y_dep") for e in (
            F.avg(F.log((F.col(yc) + 0.5) / (F.col("n0") + F.col("n1")))).alias(f"m_{yc}"),
            F.stddev_samp(F.log((F.col(yc) + 0.5) / (F.col("n0") + F.col("n1")))).alias(f"s_{yc}"))
    ]).first()
    out = {}
    for code, yc in enumerate(("y_arr", "y_dep")):
        m = rows[f"m_{yc}"] if rows[f"m_{yc}"] is not None else 0.0
        sd = rows[f"s_{yc}"] if rows[f"s_{yc}"] not in (None,) and rows[f"s_{yc}"] == rows[f"s_{yc}"] else 0.5
        out[code] = np.array([m, math.log(max(sd, 0.05)), 0.0])
    return out


# ------------------------------------------------------------------ sampling

@dataclass
class Fit:
    """A fitted posterior: the trace table and the sampler's acceptance rates."""

    trace: DataFrame
    acceptance: DataFrame


def proposals(modes: dict, chains: int, steps: int, seed: int, purpose: int = 2):
    """Independence proposals per side from the t mixture, with their log densities."""
    rows, lq = [], []
    for side, (mode, cov) in sorted(modes.items()):
        rng = np.random.Generator(np.random.PCG64(np.random.SeedSequence([seed, side, purpose])))
        n = chains * steps
        x, logq = hm.mixture_draws(rng, mode, cov, n)
        rows.append(np.column_stack([np.full(n, side), np.arange(n), x]))
        lq.append(logq)
    return np.vstack(rows), np.concatenate(lq)


def moment_matched(stats: DataFrame, modes: dict, seed: int, pilot: int = 4000,
                    score: Callable[[DataFrame, np.ndarray], np.ndarray] | None = None) -> dict:
    """Refine each side's proposal centre and scale by importance-weighted moments.

    A pilot batch from the curvature-based t proposal is scored in one job;
    its self-normalised weighted mean and covariance describe the posterior
    better than the curvature at the mode when the posterior is skewed (few
    stations, sigma near 0).  Falls back to the mode when the weights
    degenerate.
    """
    thetas, lq = proposals(modes, 1, pilot, seed, purpose=6)
    log_w = (score or log_posterior)(stats, thetas) - lq
    out = {}
    for side, (mode, cov) in modes.items():
        sel = thetas[:, 0] == side
        x, lw = thetas[sel, 2:], log_w[sel]
        w = np.exp(lw - lw.max())
        w /= w.sum()
        ess = 1.0 / np.sum(w * w)
        if not np.isfinite(ess) or ess < 200:
            out[side] = (mode, cov)
            continue
        mean = w @ x
        c = (x - mean).T @ ((x - mean) * w[:, None])
        try:
            np.linalg.cholesky(c)
            out[side] = (mean, c)
        except np.linalg.LinAlgError:
            out[side] = (mode, cov)
    return out


def _run_chains(spark, thetas: np.ndarray, log_w: np.ndarray, chains: int, tune: int,
                draws: int, seed: int) -> DataFrame:
    steps = tune + draws
    pdf = pd.DataFrame({
        "side": thetas[:, 0].astype("int32"),
        "chain": (thetas[:, 1] // steps).astype("int32"),
        "step": (thetas[:, 1] % steps).astype("int32"),
        "mu": thetas[:, 2], "log_sigma": thetas[:, 3], "beta": thetas[:, 4], "log_w": log_w,
    })

    def chain(g: pd.DataFrame) -> pd.DataFrame:
        g = g.sort_values("step")
        side, ch = int(g["side"].iloc[0]), int(g["chain"].iloc[0])
        rng = np.random.Generator(np.random.PCG64(np.random.SeedSequence([seed, side, ch, 3])))
        held, accepted = hm.independence_chain(g["log_w"].to_numpy(), rng.random(len(g)))
        keep = slice(tune, None)
        src = g.iloc[held[keep]]
        return pd.DataFrame({
            "side": side, "chain": ch, "draw": np.arange(draws, dtype=np.int32),
            "mu": src["mu"].to_numpy(), "sigma": np.exp(src["log_sigma"].to_numpy()),
            "beta": src["beta"].to_numpy(), "accepted": accepted[keep],
        })

    schema = "side int, chain int, draw int, mu double, sigma double, beta double, accepted boolean"
    return spark.createDataFrame(pdf).groupBy("side", "chain").applyInPandas(chain, schema)


def _draw_alphas(stats: DataFrame, theta: pd.DataFrame, seed: int) -> DataFrame:
    """Each station's intercept drawn given every retained theta, per side."""
    per_side = {}
    for side in (0, 1):
        t = theta[theta["side"] == side].sort_values(["chain", "draw"])
        per_side[side] = (t["chain"].to_numpy(np.int32), t["draw"].to_numpy(np.int32),
                          t["mu"].to_numpy(), t["sigma"].to_numpy(), t["beta"].to_numpy())

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples(index=False):
                for side, (yc, y1c) in enumerate((("y_arr", "y1_arr"), ("y_dep", "y1_dep"))):
                    chain, draw, mu, sigma, beta = per_side[side]
                    if len(mu) == 0:
                        continue
                    ss = np.random.SeedSequence([seed, int(r.key) & 0xFFFFFFFFFFFFFFFF, side, 4])
                    u = np.random.Generator(np.random.PCG64(ss)).random(len(mu))
                    a = hm.draw_intercepts(getattr(r, yc), getattr(r, y1c), r.n0, r.n1, mu, sigma, beta, u)
                    yield pd.DataFrame({"param": PARAM_NAMES[SIDES[side]][3], "station": r.station,
                                        "chain": chain, "draw": draw, "value": a})

    return stats.withColumn("key", F.xxhash64("station")).mapInPandas(emit, TRACE_SCHEMA)


def fit_hierarchical(frame: DataFrame, draws: int = 1000, tune: int = 1000, chains: int = 4,
                     seed: int = 42) -> Fit:
    """Posterior draws of both sides' parameters; see the module docstring.

    The station statistics are checkpointed (to the session's checkpoint
    folder) because every sampler job re-reads them.
    """
    spark = frame.sparkSession
    storage_root(spark)
    ship_package(spark)
    # Few rows with much work for each: spread over all cores, in a fixed order.
    stats = sufficient_statistics(frame).repartition(spark.sparkContext.defaultParallelism, "station") \
        .sortWithinPartitions("station").checkpoint(eager=True)
    modes = posterior_mode(stats, starting_point(stats))
    modes = moment_matched(stats, modes, seed)
    thetas, lq = proposals(modes, chains, tune + draws, seed)
    log_w = log_posterior(stats, thetas) - lq
    theta_df = _run_chains(spark, thetas, log_w, chains, tune, draws, seed).checkpoint(eager=True)
    theta = theta_df.toPandas()
    glob = []
    for side, name in enumerate(SIDES):
        t = theta[theta["side"] == side]
        for col, pname in zip(("mu", "sigma", "beta"), PARAM_NAMES[name][:3]):
            glob.append(pd.DataFrame({"param": pname, "station": None, "chain": t["chain"].astype("int32"),
                                      "draw": t["draw"].astype("int32"), "value": t[col].astype(float)}))
    globals_df = spark.createDataFrame(pd.concat(glob, ignore_index=True), TRACE_SCHEMA)
    trace = globals_df.unionByName(_draw_alphas(stats, theta, seed))
    acceptance = theta_df.groupBy("side", "chain").agg(F.avg(F.col("accepted").cast("double")).alias("acceptance")) \
        .select(F.when(F.col("side") == 0, F.lit("arrivals")).otherwise(F.lit("departures")).alias("side"),
                "chain", "acceptance")
    return Fit(trace, acceptance)
