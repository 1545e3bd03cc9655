"""How well both rate models predict station-days that they have not seen."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.mathfn import log_factorial, log_gamma
from ..session import materialize, ship_package
from . import hier_math as hm
from .conjugate import PRIOR_RATE, PRIOR_SHAPE
from .hierarchical import SIDES, log_posterior, moment_matched, posterior_mode, proposals, starting_point, sufficient_statistics

DRAWS = 1000
SEED = 42
_NODES = 15
# Cases that a task scores at once, each for every draw.
_CHUNK = 256


def conjugate_score(count: Column, total: Column, n_days: Column) -> Column:
    """Log probability of one day's ``count`` given the station's other days: a Gamma mixture of Poissons."""
    shape = F.lit(PRIOR_SHAPE) + total - count
    rate = F.lit(PRIOR_RATE) + n_days - 1
    return log_gamma(shape + count) - log_gamma(shape) - log_factorial(count) + shape * F.log(rate / (rate + 1)) - count * F.log(rate + 1)


def hierarchical_scores(frame: DataFrame, draws: int = DRAWS, seed: int = SEED) -> DataFrame:
    """Log probability of each distinct (station, is_weekend, side, count) given all other rows.

    One fit serves all rows.  Leaving a row out changes the posterior of the
    shared parameters by a known factor, the station's likelihood without the
    row over that with it, so the draws are reweighted by it.  Intercepts are
    integrated out of both, which keeps the factor nearly constant over draws.
    """
    ship_package(frame.sparkSession)
    stats = materialize(sufficient_statistics(frame), "comparison-stations")
    modes = moment_matched(stats, posterior_mode(stats, starting_point(stats)), seed)
    thetas, log_q = proposals(modes, 1, draws, seed)
    log_w = log_posterior(stats, thetas) - log_q
    shared = {}
    for side in range(len(SIDES)):
        own = thetas[:, 0] == side
        shared[side] = thetas[own, 2:].T[:, None, :], log_w[own] - np.logaddexp.reduce(log_w[own])

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (side, _), cases in batch.groupby(["side", np.arange(len(batch)) // _CHUNK]):
                (mu, log_sigma, beta), weight = shared[side]
                y, w, n0, n1, total, total1 = (cases[c].to_numpy(float)[:, None] for c in ("y", "is_weekend", "n0", "n1", "total", "total1"))
                sigma = np.exp(log_sigma)
                whole = hm.log_marginal(total, total1, n0, n1, mu, sigma, beta, _NODES)
                exposure = np.maximum(n0 - (1 - w) + (n1 - w) * np.exp(beta), 1e-12)  # a station may have this day only
                without = hm.log_integral(total - y, beta * (total1 - w * y), exposure, mu, sigma, _NODES)
                yield cases[["station", "is_weekend", "side", "y"]].assign(score=-np.logaddexp.reduce(without - whole + weight, axis=1))

    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("arrivals").cast("long").alias("y")),
                              F.struct(F.lit(1).alias("side"), F.col("departures").cast("long").alias("y"))))
    cases = frame.select("station", "is_weekend", sides.alias("s")).select("station", "is_weekend", "s.*").distinct()
    own = [F.when(F.col("side") == 0, F.col(f"{c}_arr")).otherwise(F.col(f"{c}_dep")).alias(name) for c, name in (("y", "total"), ("y1", "total1"))]
    cases = cases.join(stats, "station").select("station", "is_weekend", "side", "y", "n0", "n1", *own)
    found = cases.repartition(frame.sparkSession.sparkContext.defaultParallelism).mapInPandas(scores, "station string, is_weekend int, side int, y long, score double")
    return found.withColumn("score", F.col("score") - log_factorial(F.col("y")))


def held_out_scores(frame: DataFrame, draws: int = DRAWS, seed: int = SEED) -> DataFrame:
    """``frame`` with both models' log probability of each row, arrivals plus departures, given all other rows."""
    station = Window.partitionBy("station")
    days = F.count("*").over(station)
    conjugate = sum(conjugate_score(F.col(c), F.sum(c).over(station), days) for c in SIDES)
    rows = frame.withColumn("conjugate", conjugate)
    scores = materialize(hierarchical_scores(frame, draws, seed), "held-out-scores")
    for side, name in enumerate(SIDES):
        own = scores.where(F.col("side") == side).select("station", "is_weekend", F.col("y").alias(name), F.col("score").alias(f"score_{name}"))
        rows = rows.join(own, ["station", "is_weekend", name])
    return rows.withColumn("hierarchical", F.col("score_arrivals") + F.col("score_departures")).drop("score_arrivals", "score_departures")


def held_out_model_comparison(frame: DataFrame, draws: int = DRAWS, seed: int = SEED) -> DataFrame:
    """Summed log probability that each model gives to rows it has not seen, beside the conjugate model's.

    ``frame`` holds rows (station, day, arrivals, departures, is_weekend);
    ``diff_se`` is the standard error of the difference.  An empty frame gives no rows.
    """
    frame = materialize(frame.select("station", "day", "arrivals", "departures", "is_weekend"), "comparison-frame")
    if frame.isEmpty():
        return frame.sparkSession.createDataFrame([], "model string, n_rows bigint, elpd double, elpd_diff double, diff_se double")
    gain = F.col("hierarchical") - F.col("conjugate")
    total = held_out_scores(frame, draws, seed).agg(F.count("*").alias("n_rows"), F.sum("conjugate").alias("base"), F.sum("hierarchical").alias("elpd"),
                                                    F.sum(gain).alias("gain"), F.stddev_pop(gain).alias("spread"))
    models = F.inline(F.array(
        F.struct(F.lit("conjugate").alias("model"), "n_rows", F.col("base").alias("elpd"), F.lit(0.0).alias("elpd_diff"), F.lit(0.0).alias("diff_se")),
        F.struct(F.lit("hierarchical").alias("model"), "n_rows", "elpd", F.col("gain").alias("elpd_diff"), (F.sqrt("n_rows") * F.col("spread")).alias("diff_se"))))
    return total.select(models)
