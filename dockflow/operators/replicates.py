"""Posterior predictive replicates of the hierarchical model.

Every model row gets a replicated arrival and departure count for every
posterior draw: rows x chains x draws values, generated where they are needed.
Model rows and intercept draws are co-grouped by station, so a task holds one
station's rows and its intercept draws (days x draws values, set by the
calendar and the sampler, not by the trip volume).  Seeds derive from
(seed, station, chain), so reruns repeat every value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

_REPLICATES = 5  # purpose code of the replicate stream


def _betas(trace: DataFrame) -> dict:
    """(side param) -> array indexed [chain, draw]; sampler-sized, collected once."""
    pdf = trace.where(F.col("param").isin("b_arr_weekend", "b_dep_weekend")) \
        .select("param", "chain", "draw", "value").toPandas()
    out = {}
    for name, g in pdf.groupby("param"):
        chains = int(g["chain"].max()) + 1
        draws = int(g["draw"].max()) + 1
        arr = np.zeros((chains, draws))
        arr[g["chain"].to_numpy(), g["draw"].to_numpy()] = g["value"].to_numpy()
        out[name] = arr
    return out


def _simulate(rows: pd.DataFrame, alphas: pd.DataFrame, betas: dict, seed: int):
    """Yield (chain, rows, arr_rep, dep_rep) blocks for one station."""
    rows = rows.sort_values(["raw_station", "day"]).reset_index(drop=True)
    station = rows["station"].iloc[0]
    key = int(rows["key"].iloc[0]) & 0xFFFFFFFFFFFFFFFF
    w = rows["is_weekend"].to_numpy(float)[:, None]
    a = {p: g.sort_values(["chain", "draw"]) for p, g in alphas.groupby("param")}
    b_arr, b_dep = betas["b_arr_weekend"], betas["b_dep_weekend"]
    for chain in range(b_arr.shape[0]):
        rng = np.random.Generator(np.random.PCG64(np.random.SeedSequence([seed, key, chain, _REPLICATES])))
        aa = a["a_arr"]
        ad = a["a_dep"]
        aa = aa[aa["chain"] == chain]["value"].to_numpy()[None, :]
        ad = ad[ad["chain"] == chain]["value"].to_numpy()[None, :]
        arr = rng.poisson(np.exp(aa + w * b_arr[chain][None, :]))
        dep = rng.poisson(np.exp(ad + w * b_dep[chain][None, :]))
        yield station, chain, rows, arr, dep


def _cogrouped(model_frame: DataFrame, trace: DataFrame):
    ship_package(model_frame.sparkSession)
    rows = model_frame.select("raw_station", "day", "station", "is_weekend", F.xxhash64("station").alias("key"))
    alphas = trace.where(F.col("param").isin("a_arr", "a_dep")).select("station", "param", "chain", "draw", "value")
    return rows.groupBy("station").cogroup(alphas.groupBy("station"))


def replicate_counts(model_frame: DataFrame, trace: DataFrame, seed: int = 42) -> DataFrame:
    """One replicated (arr_rep, dep_rep) per model row, chain and draw."""
    betas = _betas(trace)

    def emit(rows: pd.DataFrame, alphas: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or alphas.empty:
            return pd.DataFrame(columns=["raw_station", "day", "station", "chain", "draw", "arr_rep", "dep_rep"])
        parts = []
        for station, chain, r, arr, dep in _simulate(rows, alphas, betas, seed):
            n_rows, n_draws = arr.shape
            parts.append(pd.DataFrame({
                "raw_station": np.repeat(r["raw_station"].to_numpy(), n_draws),
                "day": np.repeat(r["day"].to_numpy(), n_draws),
                "station": station, "chain": np.int32(chain),
                "draw": np.tile(np.arange(n_draws, dtype=np.int32), n_rows),
                "arr_rep": arr.ravel().astype(np.int64), "dep_rep": dep.ravel().astype(np.int64),
            }))
        return pd.concat(parts, ignore_index=True)

    schema = "raw_station string, day date, station string, chain int, draw int, arr_rep bigint, dep_rep bigint"
    return _cogrouped(model_frame, trace).applyInPandas(emit, schema)


def pooled_net_predictive(model_frame: DataFrame, trace: DataFrame, seed: int = 42) -> DataFrame:
    """Frequency table (station, net, freq) of replicated arr_rep - dep_rep.

    The same replicates as ``replicate_counts``, counted inside the task that
    draws them, so only one row per distinct net value leaves it.
    """
    betas = _betas(trace)

    def emit(rows: pd.DataFrame, alphas: pd.DataFrame) -> pd.DataFrame:
        counts: dict[int, int] = {}
        station = None
        if rows.empty or alphas.empty:
            return pd.DataFrame(columns=["station", "net", "freq"])
        for station, _chain, _r, arr, dep in _simulate(rows, alphas, betas, seed):
            vals, cnt = np.unique((arr - dep).ravel(), return_counts=True)
            for v, c in zip(vals.tolist(), cnt.tolist()):
                counts[v] = counts.get(v, 0) + c
        nets = np.array(sorted(counts), dtype=np.int64)
        return pd.DataFrame({"station": station, "net": nets,
                             "freq": np.array([counts[v] for v in nets.tolist()], dtype=np.int64)})

    return _cogrouped(model_frame, trace).applyInPandas(emit, "station string, net bigint, freq bigint")


def predicted_sink_histogram(pooled: DataFrame, bins: int = 40) -> DataFrame:
    """Density histogram and 5th/95th percentiles of the strongest predicted sink."""
    from .conjugate import histogram

    means = pooled.groupBy("station").agg(
        (F.sum(F.col("net") * F.col("freq")) / F.sum("freq")).alias("mean_net"))
    top = means.orderBy(F.col("mean_net").desc(), F.col("station")).limit(1).select("station")
    chosen = pooled.join(F.broadcast(top), "station")
    pct = chosen.groupBy("station").agg(
        F.expr("percentile(net, 0.05, freq)").alias("p5"), F.expr("percentile(net, 0.95, freq)").alias("p95"))
    h = histogram(chosen.withColumn("net", F.col("net").cast("double")), "net", bins, group="station", weight="freq")
    density = F.when(F.col("width") > 0, F.col("n") / (F.col("total") * F.col("width")))
    return h.join(pct, "station").select("station", "bin", "bin_lo", "bin_hi", density.alias("density"), "p5", "p95")
