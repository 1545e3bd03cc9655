"""A few typical flows between stations that together make up all trips.

Trips between two stations count as Poisson, with a rate that sums over
patterns; each pattern has its own shares of stations where trips start and
where they end.  Stations are dealt into blocks, and the counts between two
blocks are one cell, so no task holds all pairs of stations or all shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import discard, materialize, ship_package
from .ranking import ranked

PATTERNS = 8
SEED = 42
BLOCK = 256
# Random beginnings, the passes after which only the best one goes on, and the least number of passes.
BEGINNINGS = 4
TRIAL_PASSES = 10
LEAST_PASSES = 20
# The fit is done once a pass adds less than this share of what the patterns gained over a single one.
TOLERANCE = 3e-4

PARTS = "side string, block long, other long, trips array<double>, fit array<double>"
SUMS = "side string, block long, trips array<double>, totals array<double>, fit array<double>"


def _cells(pairs: DataFrame, stations: DataFrame, block: int) -> DataFrame:
    """The counts between each two blocks of stations, as one row."""
    for end, column in (("i", "start_station"), ("j", "end_station")):
        pairs = pairs.join(stations.select(F.col("station").alias(column), F.col("place").alias(end)), column)
    counts = F.array_sort(F.collect_list(F.struct((F.col("i") % block).alias("i"), (F.col("j") % block).alias("j"), F.col("trips").cast("double").alias("n"))))
    return pairs.groupBy(F.floor(F.col("i") / block).alias("from_block"), F.floor(F.col("j") / block).alias("to_block")).agg(counts.alias("c")) \
        .select("from_block", "to_block", *(F.col(f"c.{x}").alias(x) for x in "ijn"))


def _beginnings(cells: DataFrame, shape: tuple[int, int, int], seed: int) -> DataFrame:
    """Each station's trips dealt to the patterns at random, several times."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b, i, j, n in zip(*(batch[c] for c in ("from_block", "to_block", "i", "j", "n")), strict=True):
                for number, (side, block, other, place) in enumerate((("start", a, b, i), ("end", b, a, j))):
                    chance = np.random.default_rng([seed, number, block]).exponential(size=shape)
                    trips = np.bincount(place, n, shape[1])
                    yield _part(side, block, other, chance * trips[:, None], np.zeros(shape[0]))

    return cells.mapInPandas(deal, PARTS)


def _part(side: str, block: int, other: int, trips: np.ndarray, fit: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"side": [side], "block": [block], "other": [other], "trips": [trips.ravel()], "fit": [fit]})


def _dealt_anew(cells: DataFrame, sums: DataFrame, totals: np.ndarray, block: int) -> DataFrame:
    """Every trip dealt to the patterns by how likely each of them is to have made it."""
    runs, patterns = totals.shape
    shape = (runs, block, patterns)
    scale = 1.0 / np.maximum(totals, 1e-300)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b, i, j, n, starts, ends in zip(*(batch[c] for c in ("from_block", "to_block", "i", "j", "n", "starts", "ends")), strict=True):
                starts, ends = starts.reshape(shape), ends.reshape(shape)
                left, right, fit = np.zeros(shape), np.zeros(shape), np.zeros(runs)
                for run in range(runs):
                    share = starts[run][i] * ends[run][j] * scale[run]
                    rate = np.maximum(share.sum(axis=1), 1e-300)
                    fit[run] = n @ np.log(rate)
                    share *= (n / rate)[:, None]
                    for k in range(patterns):
                        left[run, :, k] = np.bincount(i, share[:, k], block)
                        right[run, :, k] = np.bincount(j, share[:, k], block)
                yield _part("start", a, b, left, fit)
                yield _part("end", b, a, right, np.zeros(runs))

    of = lambda side, key, name: sums.where(F.col("side") == side).select(F.col("block").alias(key), F.col("trips").alias(name))
    return cells.join(of("start", "from_block", "starts"), "from_block").join(of("end", "to_block", "ends"), "to_block").mapInPandas(deal, PARTS)


def _summed(parts: DataFrame, shape: tuple[int, int, int]) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Trips by station and pattern as a table, with each pattern's total and the log likelihood of each run."""
    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("other")  # in one order, so that rounding is the same each time
        trips = np.sum(rows["trips"].tolist(), axis=0)
        return pd.DataFrame({"side": [key[0]], "block": [key[1]], "trips": [trips], "totals": [trips.reshape(shape).sum(axis=1).ravel()],
                             "fit": [np.sum(rows["fit"].tolist(), axis=0)]})

    sums = materialize(parts.groupBy("side", "block").applyInPandas(add, SUMS), "flow-patterns")
    found = sums.where("side = 'start'").select("block", "totals", "fit").toPandas().sort_values("block")
    return sums, np.sum(found["totals"].tolist(), axis=0).reshape(shape[0], shape[2]), np.sum(found["fit"].tolist(), axis=0)


def _single_pattern_fit(pairs: DataFrame) -> float:
    """Log likelihood, as far as it depends on the model, if starts and ends are independent."""
    ends = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("start_station").alias("s")), F.struct(F.lit(1).alias("side"), F.col("end_station").alias("s"))))
    trips = pairs.select(ends.alias("e"), "trips").groupBy("e").agg(F.sum("trips").alias("n"))
    each, both = trips.agg(F.sum(F.col("n") * F.log("n")), F.sum("n")).first()
    return each - both / 2 * float(np.log(both / 2))


def trip_flow_patterns(pairs: DataFrame, patterns: int = PATTERNS, seed: int = SEED, block: int = BLOCK, tolerance: float = TOLERANCE) -> DataFrame:
    """Each pattern's shares of starts and ends by station, and the trips it stands for, most first.

    ``pairs`` has one row (start_station, end_station, trips) for each pair of
    stations with trips.  The fit maximises the likelihood by expectation and
    maximisation, from several random beginnings of which the best goes on.
    Each pass keeps every station's counted starts and ends.  Without trips
    there are no rows.
    """
    spark = pairs.sparkSession
    ship_package(spark)
    pairs = materialize(pairs.select("start_station", "end_station", "trips"), "station-pairs")
    if pairs.isEmpty():
        return spark.createDataFrame([], "pattern int, side string, station string, share double, trips double")
    names = pairs.select(F.explode(F.array("start_station", "end_station")).alias("station")).distinct()
    stations = materialize(ranked(names, [F.col("station")], "place", start=0), "pattern-stations")
    cells = materialize(_cells(pairs, stations, block).repartition("from_block", "to_block"), "station-cells")
    single = _single_pattern_fit(pairs)

    shape = (BEGINNINGS, block, patterns)
    sums, totals, _ = _summed(_beginnings(cells, shape, seed), shape)
    turn, last = 0, -np.inf
    while True:
        before = sums
        sums, totals, fits = _summed(_dealt_anew(cells, before, totals, block), shape)
        discard(before)
        turn += 1
        if turn == TRIAL_PASSES:
            best = int(np.argmax(fits))
            size = block * patterns
            sums = sums.withColumn("trips", F.slice("trips", best * size + 1, size))
            totals, fits, shape = totals[best : best + 1], fits[best : best + 1], (1, block, patterns)
        fit = float(fits.max())
        if turn >= LEAST_PASSES and fit - last <= tolerance * max(fit - single, 0.0) + 1e-12 * abs(fit):
            break
        last = fit

    order = np.argsort(-totals[0], kind="stable")
    numbers = spark.createDataFrame([(int(k), at + 1, float(totals[0, k])) for at, k in enumerate(order)], "k int, pattern int, trips double")
    shares = sums.select("side", "block", F.posexplode("trips").alias("at", "own")).where("own > 0").select(
        "side", (F.col("block") * block + F.floor(F.col("at") / patterns)).alias("place"), (F.col("at") % patterns).alias("k"), "own")
    return shares.join(F.broadcast(numbers), "k").join(stations, "place").select(
        "pattern", "side", "station", (F.col("own") / F.col("trips")).alias("share"), "trips").where("share > 0")
