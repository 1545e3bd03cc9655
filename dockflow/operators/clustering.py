"""Whether stations that fill up or drain lie near others that do the same."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from .ranking import ranked

NEIGHBOURS = 8
# Stations compared with as many others in one task.
BLOCK = 1024
# Random groups of stations that a neighbourhood is compared with; the error of a share is about 0.0035.
GROUPS = 20_000
SEED = 42


def _nearest(stations: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``others`` for each station by great-circle distance; ties go to the smaller place."""
    others = others.sort_values("place")
    lat, lon, lat2, lon2 = (np.radians(t[c].to_numpy()) for t in (stations, others) for c in ("lat", "lon"))
    chord = np.sin((lat[:, None] - lat2) / 2) ** 2 + np.cos(lat)[:, None] * np.cos(lat2) * np.sin((lon[:, None] - lon2) / 2) ** 2
    angle = np.arcsin(np.sqrt(np.minimum(1.0, chord)))
    own = stations["place"].to_numpy()[:, None] == others["place"].to_numpy()
    angle[own] = np.inf
    best = np.argsort(angle, axis=1, kind="stable")[:, :k]
    row = np.repeat(np.arange(len(stations)), best.shape[1])
    best = best.ravel()
    found = pd.DataFrame({"place": stations["place"].to_numpy()[row], "angle": angle[row, best],
                          "other": others["place"].to_numpy()[best], "value": others["net_mean"].to_numpy()[best]})
    return found[np.isfinite(found["angle"])]


def neighbour_means(placed: DataFrame, n: int, k: int, block: int = BLOCK) -> DataFrame:
    """Mean ``net_mean`` of the ``k`` nearest others of each station, by ``place``.

    Stations are dealt into blocks, and each pair of blocks is one small task,
    whatever the number of stations.
    """
    blocks = max(1, -(-n // block))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = (F.col("place") % blocks).cast("int")
    stations = placed.select("place", "lat", "lon", own.alias("a"), every.alias("b"))
    others = placed.select("place", "lat", "lon", "net_mean", own.alias("b"), every.alias("a"))
    near = stations.groupBy("a", "b").cogroup(others.groupBy("a", "b")).applyInPandas(
        lambda left, right: _nearest(left, right, k), "place long, angle double, other long, value double")
    best = Window.partitionBy("place").orderBy("angle", "other")
    return near.withColumn("r", F.row_number().over(best)).where(F.col("r") <= k).groupBy("place").agg(F.avg("value").alias("neighbour_mean"))


def random_groups(n: int, size: int, groups: int, seed: int) -> np.ndarray:
    """``groups`` rows of ``size`` different numbers below ``n``, in random order."""
    rng = np.random.default_rng(seed)
    out = np.empty((groups, size), np.int64)
    for j in range(size):
        pick = rng.integers(0, n - j, groups)
        for earlier in np.sort(out[:, :j], axis=1).T:  # step over the numbers that are taken
            pick += pick >= earlier
        out[:, j] = pick
    return out


def net_flow_clustering(stations: DataFrame, k: int = NEIGHBOURS, groups: int = GROUPS, seed: int = SEED, block: int = BLOCK) -> DataFrame:
    """Each station's net flow beside that of its ``k`` nearest others.

    ``stations`` has one row (station, net_mean, lat, lon) for each station
    with a position.  ``local_i`` is the product of both deviations from the
    overall mean, by the variance: positive where like lies near like.
    ``p_high`` is the share of random groups of other stations, as many as the
    neighbours, whose mean is at least that of the neighbours; it is near 0
    among stations that fill up and near 1 among those that drain.  Without
    neighbours both are null, as is ``local_i`` if all stations are equal.
    """
    spark = stations.sparkSession
    ship_package(spark)
    placed = materialize(ranked(stations.select("station", "net_mean", "lat", "lon"), [F.col("station")], "place", start=0)
                         .withColumn("place", F.col("place").cast("long")), "placed_stations")
    n, mean, variance = placed.agg(F.count("*"), F.avg("net_mean"), F.var_pop("net_mean")).first()
    size = min(k, n - 1)
    out = placed.join(neighbour_means(placed, n, k, block), "place", "left")
    if size < 1:
        return out.select("station", "net_mean", "neighbour_mean", F.lit(None).cast("double").alias("local_i"), F.lit(None).cast("double").alias("p_high"))
    # One number more than a group needs, to stand in where the station itself was drawn.
    drawn = random_groups(n, size + 1, groups, seed)
    wanted = np.unique(drawn)
    values = placed.join(spark.createDataFrame(pd.DataFrame({"place": wanted})), "place", "left_semi").select("place", "net_mean").toPandas()
    drawn_values = values.sort_values("place")["net_mean"].to_numpy()[np.searchsorted(wanted, drawn)]
    sums = drawn_values[:, :size].sum(axis=1)
    slack = 1e-9 * float(np.abs(drawn_values).max(initial=0.0))

    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            share = []
            for place, around in zip(batch["place"], batch["neighbour_mean"], strict=True):
                row, column = np.nonzero(drawn[:, :size] == place)
                own = sums.copy()
                own[row] += drawn_values[row, size] - drawn_values[row, column]
                share.append(float(np.mean(own / size >= around - slack)))
            yield batch.drop(columns="place").assign(p_high=share)

    deviation = (F.col("net_mean") - mean) * (F.col("neighbour_mean") - mean)
    local = deviation / F.lit(variance) if variance > 0 else F.lit(None).cast("double")
    return out.select("place", "station", "net_mean", "neighbour_mean", local.alias("local_i")).mapInPandas(
        shares, "station string, net_mean double, neighbour_mean double, local_i double, p_high double")
