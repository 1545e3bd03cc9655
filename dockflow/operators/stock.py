"""Bikes that a station needs at midnight, from the order of its trips within the day."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import weekend_flag
from ..functions.ids import canonical_station_id, is_missing
from ..session import ship_package
from .joins import join_small


def _bike_events() -> Column:
    """A trip takes a bike from its start station and later brings one to its end station."""
    return F.explode(F.array(
        F.struct(F.col("start_station").alias("station"), F.col("start_ts").alias("at"), F.lit(-1).alias("change")),
        F.struct(F.col("end_station").alias("station"), F.col("end_ts").alias("at"), F.lit(1).alias("change"))))


def _known_docks(capacity: DataFrame) -> DataFrame:
    """The most docks listed for each station under any spelling of its id."""
    return capacity.where(~is_missing(F.col("station"))).groupBy(canonical_station_id(F.col("station")).alias("station")).agg(F.max("docks").alias("docks"))


def overnight_stock_range(clean: DataFrame, capacity: DataFrame) -> DataFrame:
    """Per station and day: the least stock that never runs out and the most that never overflows.

    The balance starts at 0 and changes with every bike taken or brought;
    events of one instant act together.  ``min_stock`` covers its lowest value,
    ``max_stock`` leaves room below the station's docks for its highest, and
    both are possible (``feasible``) if the first does not exceed the second.
    Without known docks the last two are null.  Events are summed per instant
    before the running balance, whose window holds one station's day.
    """
    instants = clean.select(_bike_events().alias("e")).groupBy("e.station", "e.at").agg(F.sum("e.change").alias("change"))
    so_far = Window.partitionBy("station", "day").orderBy("at")
    balance = instants.withColumn("day", F.to_date("at")).withColumn("balance", F.sum("change").over(so_far))
    days = balance.groupBy("station", "day").agg(
        F.sum("change").alias("net"), F.greatest(F.lit(0), -F.min("balance")).alias("min_stock"),
        F.greatest(F.lit(0), F.max("balance")).alias("max_rise"))
    room = F.col("docks") - F.col("max_rise")
    return join_small(days, _known_docks(capacity), "station", "left").select(
        "station", "day", "net", "min_stock", "max_rise", "docks", room.alias("max_stock"), (F.col("min_stock") <= room).alias("feasible"))


STEPS = "station string, is_weekend int, docks long, stock long, n_days long, failed_starts long, failed_ends long"


def _failure_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How the failures of each station's days change with the stock at midnight.

    Events come in order, one station's day after another.  At any time the
    stock is the one at midnight plus ``shift``, held between ``low`` and
    ``high``: all stocks below or above have met a bound and moved on together.
    So a start fails for all midnight stocks up to some number and an end for
    all from some number on, and one step in the counts tells which.
    """
    day, shift, low, high = None, 0, 0, 0
    for batch in batches:
        steps = defaultdict(lambda: [0, 0, 0])
        for station, on, weekend, docks, change in zip(*(batch[c].tolist() for c in ("station", "day", "is_weekend", "docks", "change")), strict=True):
            if day != (station, on):
                day, shift, low, high = (station, on), 0, 0, docks
                steps[station, weekend, docks, 0][0] += 1
            if change < 0:
                if low == 0:
                    steps[station, weekend, docks, 0][1] += 1
                    steps[station, weekend, docks, docks + 1 if high == 0 else 1 - shift][1] -= 1
                low, high = max(low - 1, 0), max(high - 1, 0)
            else:
                if high == docks:
                    steps[station, weekend, docks, 0 if low == docks else docks - shift][2] += 1
                low, high = min(low + 1, docks), min(high + 1, docks)
            shift += change
        yield pd.DataFrame([(*key, *counts) for key, counts in steps.items()],
                           columns=["station", "is_weekend", "docks", "stock", "n_days", "failed_starts", "failed_ends"])


def midnight_stock_targets(clean: DataFrame, capacity: DataFrame) -> DataFrame:
    """The stock at midnight with which the fewest trip starts and ends of a station fail, for working days and weekends.

    Every day begins anew with that stock.  An end fails at a full station and
    a start at an empty one; at one instant ends come first.  Of equally good
    stocks the smallest counts.  Stations without known docks get no row.  One
    pass over a day's events covers every possible stock, and days are spread
    over the tasks, so a busy station is the work of many.
    """
    ship_package(clean.sparkSession)
    events = join_small(clean.select(_bike_events().alias("e")).select("e.*"), _known_docks(capacity).where("docks >= 0"), "station")
    days = events.withColumn("day", F.to_date("at")).repartition("station", "day").sortWithinPartitions("station", "day", "at", F.desc("change"))
    steps = days.select("station", F.unix_date("day").alias("day"), weekend_flag(F.col("day")).alias("is_weekend"), "docks", "change") \
        .mapInPandas(_failure_steps, STEPS)
    counts = ("n_days", "failed_starts", "failed_ends")
    levels = steps.where("stock <= docks").groupBy("station", "is_weekend", "docks", "stock").agg(*(F.sum(c).alias(c) for c in counts))
    up_to = Window.partitionBy("station", "is_weekend").orderBy("stock")
    levels = levels.withColumns({c: F.sum(c).over(up_to) for c in counts})
    best = F.min_by(F.struct("stock", *counts), F.struct(F.col("failed_starts") + F.col("failed_ends"), F.col("stock")))
    return levels.groupBy("station", "is_weekend", "docks").agg(best.alias("b")).select(
        "station", "is_weekend", "docks", "b.n_days", "b.stock", "b.failed_starts", "b.failed_ends")
