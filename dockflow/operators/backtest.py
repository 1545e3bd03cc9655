"""Forecasts of daily net flow from earlier months only, measured against what happened."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .conjugate import PRIOR_RATE, PRIOR_SHAPE

MIN_DAYS = 30
LOW, HIGH = 0.05, 0.95


def daily_count_law(shape: float, rate: float) -> tuple[int, np.ndarray]:
    """Distribution of one day's count when its Poisson rate is Gamma(shape, rate): first value and probabilities.

    Values further than ten standard deviations (and 30) from the mean are left
    out.  Each probability follows from the one before, and their sum scales them.
    """
    mean = shape / rate
    reach = 10 * np.sqrt(mean * (1 + 1 / rate)) + 30
    first = max(0, int(mean - reach))
    k = np.arange(first, int(mean + reach) + 1)
    log_p = np.concatenate([[0.0], np.cumsum(np.log((k[:-1] + shape) / ((k[:-1] + 1) * (rate + 1))))])
    p = np.exp(log_p - log_p.max())
    return first, p / p.sum()


def net_flow_bounds(shape_arr: float, shape_dep: float, rate: float) -> tuple[int, int]:
    """Smallest net flows of one day whose cumulative probability reaches ``LOW`` and ``HIGH``."""
    first_arr, arr = daily_count_law(shape_arr, rate)
    first_dep, dep = daily_count_law(shape_dep, rate)
    total = np.cumsum(np.convolve(arr, dep[::-1]))
    least = first_arr - (first_dep + len(dep) - 1)
    return least + int(np.searchsorted(total, LOW)), least + int(np.searchsorted(total, HIGH))


def _bounds(shape_arr: pd.Series, shape_dep: pd.Series, rate: pd.Series) -> pd.DataFrame:
    found = [net_flow_bounds(*row) for row in zip(shape_arr, shape_dep, rate, strict=True)]
    return pd.DataFrame(found, columns=["lo", "hi"], dtype="int64")


def net_flow_backtest(panel: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Per month: mean absolute errors of three forecasts of daily net flow, and how often the 90% interval held.

    ``panel`` has one row per station and day.  A station's history is all its
    rows before the month; months in which it has fewer than ``min_days`` are
    not tested.  The forecasts are the conjugate model's mean, the station's
    latest net flow, and zero.  Histories are running sums over one row per
    station and month, and the model's interval is computed once for each.
    """
    ship_package(panel.sparkSession)
    rows = panel.where("day is not null").select("station", F.trunc("day", "month").alias("month"), "day", "arrivals", "departures",
                                                  (F.col("arrivals") - F.col("departures")).alias("net"))
    months = rows.groupBy("station", "month").agg(F.count("*").alias("n"), F.sum("arrivals").alias("arr"), F.sum("departures").alias("dep"),
                                                  F.max_by("net", "day").alias("last"))
    ordered = Window.partitionBy("station").orderBy("month")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    history = months.select("station", "month", F.sum("n").over(earlier).alias("n_days"), F.sum("arr").over(earlier).alias("s_arr"),
                            F.sum("dep").over(earlier).alias("s_dep"), F.lag("last").over(ordered).alias("last")).where(F.col("n_days") >= min_days)
    rate = F.col("n_days") + F.lit(PRIOR_RATE)
    bounds = F.pandas_udf(_bounds, "lo long, hi long")(F.col("s_arr") + F.lit(PRIOR_SHAPE), F.col("s_dep") + F.lit(PRIOR_SHAPE), rate)
    model = history.select("station", "month", "last", ((F.col("s_arr") - F.col("s_dep")) / rate).alias("mean"), bounds.alias("within"))
    tests = rows.select("station", "month", "net").join(model, ["station", "month"])
    return tests.groupBy("month").agg(
        F.count("*").alias("n_tests"), F.avg(F.abs(F.col("net") - F.col("mean"))).alias("mae_model"),
        F.avg(F.abs(F.col("net") - F.col("last"))).alias("mae_last"), F.avg(F.abs("net")).alias("mae_zero"),
        F.avg(F.col("net").between(F.col("within.lo"), F.col("within.hi")).cast("int")).alias("coverage"))
