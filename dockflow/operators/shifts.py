"""Days on which a station's arrivals or departures moved to another level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

# A cut must raise the log likelihood by half of this times the log of the series' days.
CUT_COST = 5.0


def segment_starts(counts: np.ndarray, weekend: np.ndarray, cut_cost: float) -> list[int]:
    """First days of the segments with the least total cost, over all ways to cut the series.

    ``counts`` holds arrivals and departures of each day.  A segment costs -2
    times its greatest Poisson log likelihood, with rates of its own for
    weekdays and weekend days, and every cut costs ``cut_cost``.  The best
    segmentation up to each day builds on those of earlier days.  A day drops
    out as a last cut once cutting later is at least as good whatever follows,
    so no optimum is lost (Killick, Fearnhead and Eckley 2012).
    """
    kinds = np.column_stack([~weekend, weekend]).astype(float)
    daily = np.concatenate([counts[:, :1] * kinds, counts[:, 1:] * kinds, kinds], axis=1)
    sums = np.concatenate([np.zeros((1, 6)), np.cumsum(daily, axis=0)])
    best = np.empty(len(sums))
    best[0] = -cut_cost
    last = np.zeros(len(sums), np.int64)
    open_cuts = np.zeros(1, np.int64)
    for day in range(1, len(sums)):
        inside = sums[day] - sums[open_cuts]
        trips, days = inside[:, :4], np.tile(inside[:, 4:], 2)
        # What depends on the counts of single days alone is the same in every segmentation.
        cost = best[open_cuts] - 2.0 * (trips * np.log(np.maximum(trips, 1.0) / np.maximum(days, 1.0))).sum(axis=1)
        at = int(np.argmin(cost))
        best[day], last[day] = cost[at] + cut_cost, open_cuts[at]
        open_cuts = np.append(open_cuts[cost < best[day]], day)
    starts, day = [], len(counts)
    while day > 0:
        day = int(last[day])
        starts.append(day)
    return starts[::-1]


def station_level_shifts(panel: DataFrame, cut_cost: float = CUT_COST) -> DataFrame:
    """Segments of constant rates in each station's days, in order of time.

    ``panel`` has one row (station, day, arrivals, departures) for each day
    with trips; the days between a station's first and last row count as 0.
    ``arr_mean`` and ``dep_mean`` are daily means of the segment.  A station's
    series is one task's work: its length is the calendar's, not the trips'.
    """
    ship_package(panel.sparkSession)

    def segments(rows: pd.DataFrame) -> pd.DataFrame:
        first = int(rows["day"].min())
        counts = np.zeros((int(rows["day"].max()) - first + 1, 2))
        counts[rows["day"].to_numpy() - first] = rows[["arrivals", "departures"]].to_numpy(float)
        weekend = (np.arange(len(counts)) + first + 3) % 7 >= 5  # day 0, 1970-01-01, was a Thursday
        starts = np.array(segment_starts(counts, weekend, cut_cost * math.log(len(counts))))
        ends = np.append(starts[1:], len(counts))
        means = np.add.reduceat(counts, starts) / (ends - starts)[:, None]
        return pd.DataFrame({"station": rows["station"].iloc[0], "segment": np.arange(1, len(starts) + 1), "first_day": starts + first,
                             "last_day": ends - 1 + first, "arr_mean": means[:, 0], "dep_mean": means[:, 1]})

    found = panel.select("station", F.unix_date("day").alias("day"), "arrivals", "departures").groupBy("station").applyInPandas(
        segments, "station string, segment int, first_day int, last_day int, arr_mean double, dep_mean double")
    return found.withColumns({c: F.date_from_unix_date(c) for c in ("first_day", "last_day")})
