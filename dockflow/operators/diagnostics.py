"""Read-outs of a hierarchical posterior trace (param, station, chain, draw, value)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from . import diag_math as dm
from .conjugate import histogram, role

DIAG_SCHEMA = "param string, station string, r_hat double, ess_bulk double, ess_tail double, mcse_mean double"


def _diagnose(g: pd.DataFrame) -> pd.DataFrame:
    g = g.sort_values(["chain", "draw"])
    chains = g["chain"].nunique()
    x = g["value"].to_numpy(float).reshape(chains, -1)
    sd = float(np.std(x, ddof=1)) if x.size > 1 else float("nan")
    em = dm.ess_mean(x)
    return pd.DataFrame({
        "param": [g["param"].iloc[0]], "station": [g["station"].iloc[0]],
        "r_hat": [dm.r_hat(x)], "ess_bulk": [dm.ess_bulk(x)], "ess_tail": [dm.ess_tail(x)],
        "mcse_mean": [sd / np.sqrt(em) if em else None],
    })


def _diagnostics_all(trace: DataFrame) -> DataFrame:
    """One grouped pass: each (param, station) holds chains x draws values, a size
    set by the sampler settings, not by the data."""
    ship_package(trace.sparkSession)
    return trace.groupBy("param", "station").applyInPandas(_diagnose, DIAG_SCHEMA)


def convergence_diagnostics(trace: DataFrame) -> DataFrame:
    """Rank-normalised split R-hat, bulk and tail ESS per parameter."""
    return _diagnostics_all(trace).select("param", "station", "r_hat", "ess_bulk", "ess_tail")


def convergence_report(diagnostics: DataFrame) -> DataFrame:
    """Largest R-hat, smallest bulk ESS, and whether they pass (< 1.01, > 400)."""
    finite = lambda c: F.when(~F.isnan(F.col(c)) & (F.abs(F.col(c)) != F.lit(float("inf"))), F.col(c))
    return diagnostics.agg(
        F.count("*").alias("n_params"),
        F.max(finite("r_hat")).alias("max_r_hat"),
        F.min(finite("ess_bulk")).alias("min_ess_bulk"),
    ).withColumn("passed", F.coalesce((F.col("max_r_hat") < 1.01) & (F.col("min_ess_bulk") > 400), F.lit(False)))


def posterior_summary(trace: DataFrame, hdi_prob: float = 0.94, params: list[str] | None = None,
                      diagnostics: DataFrame | None = None) -> DataFrame:
    """Mean, sd, narrowest interval holding hdi_prob of the draws, and MC error of the mean.

    The interval is found natively: values are ranked inside each parameter
    (a window over chains x draws values) and the narrowest span of
    floor(hdi_prob * n) steps wins, the smallest start on ties.
    """
    t = trace if params is None else trace.where(F.col("param").isin(*params))
    keys = ["param", "station"]
    w = Window.partitionBy(*keys).orderBy("value")
    n_per = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    ranked = t.select(*keys, "value", (F.row_number().over(w) - 1).alias("i"), n_per.alias("n"))
    ranked = ranked.withColumn("m", F.floor(F.lit(hdi_prob) * F.col("n")).cast("int"))
    # The span end is the value m places later; m is constant within a group,
    # so pair each rank i with rank i + m by an equi-join.
    lo = ranked.select(*keys, "i", "m", F.col("value").alias("lo_v"))
    hi = ranked.select(*keys, F.col("i").alias("j"), F.col("value").alias("hi_v2"))
    spans = lo.join(hi, (lo.param.eqNullSafe(hi.param)) & (lo.station.eqNullSafe(hi.station))
                    & (hi.j == lo.i + lo.m)).select(
        lo.param, lo.station, "i", "lo_v", "hi_v2", (F.col("hi_v2") - F.col("lo_v")).alias("width"))
    hdi = spans.groupBy("param", "station").agg(
        F.min_by(F.struct("lo_v", "hi_v2"), F.struct("width", "i")).alias("h"))
    moments = t.groupBy(*keys).agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    diag = (diagnostics if diagnostics is not None else _diagnostics_all(t)).select(*keys, "mcse_mean")
    out = moments.join(hdi, [moments.param.eqNullSafe(hdi.param), moments.station.eqNullSafe(hdi.station)]) \
        .select(moments.param, moments.station, "mean", "sd",
                F.col("h.lo_v").alias("hdi_lo"), F.col("h.hi_v2").alias("hdi_hi"))
    return out.join(diag, [out.param.eqNullSafe(diag.param), out.station.eqNullSafe(diag.station)], "left") \
        .select(out.param, out.station, "mean", "sd", "hdi_lo", "hdi_hi", "mcse_mean")


def weekend_effect(trace: DataFrame) -> DataFrame:
    """Mean weekend coefficients, their rate factors and one percentage fewer trips."""
    m = trace.where(F.col("param").isin("b_arr_weekend", "b_dep_weekend")).agg(
        F.avg(F.when(F.col("param") == "b_arr_weekend", F.col("value"))).alias("b_arr_mean"),
        F.avg(F.when(F.col("param") == "b_dep_weekend", F.col("value"))).alias("b_dep_mean"),
    )
    return m.select("b_arr_mean", "b_dep_mean",
                    F.exp("b_arr_mean").alias("factor_arr"), F.exp("b_dep_mean").alias("factor_dep"),
                    (F.lit(100.0) * (F.lit(1.0) - F.exp((F.col("b_arr_mean") + F.col("b_dep_mean")) / 2.0)))
                    .alias("pct_fewer"))


def coefficient_histogram(trace: DataFrame, bins: int = 45) -> DataFrame:
    """Density histograms of both weekend coefficients over all chains and draws."""
    b = trace.where(F.col("param").isin("b_arr_weekend", "b_dep_weekend")).select("param", "value")
    h = histogram(b, "value", bins, group="param")
    density = F.when(F.col("width") > 0, F.col("n") / (F.col("total") * F.col("width")))
    return h.select("param", "bin", "bin_lo", "bin_hi", density.alias("density"))


def _station_rate_means(trace: DataFrame) -> DataFrame:
    """Per station: posterior means of exp(a) and exp(a + b) for both sides.

    The intercept of each (chain, draw) is paired with that draw's weekend
    coefficient; the means then serve every weekday or weekend row.
    """
    alphas = trace.where(F.col("param").isin("a_arr", "a_dep"))
    betas = trace.where(F.col("param").isin("b_arr_weekend", "b_dep_weekend")).select(
        F.when(F.col("param") == "b_arr_weekend", F.lit("a_arr")).otherwise(F.lit("a_dep")).alias("param"),
        "chain", "draw", F.col("value").alias("beta"))
    # One beta per (side, chain, draw): bounded by the sampler settings.
    j = alphas.join(F.broadcast(betas), ["param", "chain", "draw"])
    arr = F.col("param") == "a_arr"
    return j.groupBy("station").agg(
        F.avg(F.when(arr, F.exp("value"))).alias("arr0"),
        F.avg(F.when(arr, F.exp(F.col("value") + F.col("beta")))).alias("arr1"),
        F.avg(F.when(~arr, F.exp("value"))).alias("dep0"),
        F.avg(F.when(~arr, F.exp(F.col("value") + F.col("beta")))).alias("dep1"),
    )


def fitted_rates(model_frame: DataFrame, trace: DataFrame) -> DataFrame:
    """Posterior mean fitted arrival and departure rates of each model row."""
    means = _station_rate_means(trace)
    wk = F.col("is_weekend") == 1
    return model_frame.join(means, "station").select(
        "raw_station", "day", "station",
        F.when(wk, F.col("arr1")).otherwise(F.col("arr0")).alias("rate_arr"),
        F.when(wk, F.col("dep1")).otherwise(F.col("dep0")).alias("rate_dep"),
    )


def model_agreement(classified: DataFrame, rates: DataFrame) -> DataFrame:
    """Counts of (conjugate role, hierarchical role) pairs over shared stations."""
    hier = rates.groupBy("station").agg(F.avg(F.col("rate_arr") - F.col("rate_dep")).alias("hier_net"))
    both = classified.select("station", F.col("role").alias("conj_role")).join(hier, "station")
    return both.select("conj_role", role("hier_net").alias("hier_role")) \
        .groupBy("conj_role", "hier_role").agg(F.count("*").alias("n_stations"))
