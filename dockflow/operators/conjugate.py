"""Conjugate Gamma-Poisson analysis of daily net flow.

Daily arrivals and departures at a station are Poisson with rates that carry
independent Gamma(a0, b0) priors (b0 a rate).  The posteriors are
Gamma(a0 + s_arr, b0 + n_days) and Gamma(a0 + s_dep, b0 + n_days), so every
station reduces to three sufficient statistics and most read-outs are exact
column arithmetic.  Quantiles of the rate difference need draws; those come
from ``draws``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_small
from .quantiles import weighted_percentile
from .ranking import ranked

PRIOR_SHAPE = 0.001
PRIOR_RATE = 0.001


def station_statistics(frame: DataFrame) -> DataFrame:
    """Rows, arrival and departure totals, first position and observed mean net flow.

    The position is the first non-null value of each coordinate in order of
    day, then raw id; the raw id is absent from panels built from trips.
    """
    tie = [F.col("day")] + ([F.col("raw_station")] if "raw_station" in frame.columns else [])
    order = F.struct(*tie)
    return frame.groupBy("station").agg(
        F.count("*").alias("n_days"),
        F.sum("arrivals").cast("bigint").alias("s_arr"),
        F.sum("departures").cast("bigint").alias("s_dep"),
        F.min_by("lat", F.when(F.col("lat").isNotNull(), order)).alias("lat"),
        F.min_by("lon", F.when(F.col("lon").isNotNull(), order)).alias("lon"),
        F.avg(F.col("arrivals") - F.col("departures")).alias("obs_net_mean"),
    )


def rate_posterior(stats: DataFrame, a0: float = PRIOR_SHAPE, b0: float = PRIOR_RATE) -> DataFrame:
    """Posterior shapes, common rate and posterior mean rates per station."""
    return stats.select(
        "station",
        (F.lit(a0) + F.col("s_arr")).alias("shape_arr"),
        (F.lit(a0) + F.col("s_dep")).alias("shape_dep"),
        (F.lit(b0) + F.col("n_days")).alias("rate"),
    ).withColumns({
        "mean_arr": F.col("shape_arr") / F.col("rate"),
        "mean_dep": F.col("shape_dep") / F.col("rate"),
    })


def net_flow_mean(posterior: DataFrame) -> DataFrame:
    """Exact posterior mean and sd of arrival rate minus departure rate.

    Both shapes hold the same prior part, so they differ by a whole number of
    bikes; rounding to it lets stations with equal totals tie exactly.
    """
    return posterior.select(
        "station",
        (F.round(F.col("shape_arr") - F.col("shape_dep")) / F.col("rate")).alias("net_mean"),
        (F.sqrt(F.col("shape_arr") + F.col("shape_dep")) / F.col("rate")).alias("net_sd"),
    )


def role(value: str, threshold: float = 0.0):
    v = F.col(value)
    return (F.when(v > threshold, F.lit("sink"))
            .when(v < -threshold, F.lit("source"))
            .otherwise(F.lit("balanced")))


def classify_stations(net: DataFrame, threshold: float = 0.0) -> DataFrame:
    """``sink`` above +threshold, ``source`` below -threshold, else ``balanced``."""
    if threshold < 0:
        raise ValueError("threshold must be non-negative")
    return net.select("station", "net_mean", role("net_mean", threshold).alias("role"))


def relocation_volume(net: DataFrame) -> DataFrame:
    """Bikes to move per day (sum of positive mean net flow), abs total, sink and source counts."""
    return net.agg(
        F.count("*").alias("n_stations"),
        F.coalesce(F.sum(F.greatest(F.col("net_mean"), F.lit(0.0))), F.lit(0.0)).alias("bikes_per_day"),
        F.coalesce(F.sum(F.abs("net_mean")), F.lit(0.0)).alias("abs_total"),
        F.count_if(F.col("net_mean") > 0).alias("n_sinks"),
        F.count_if(F.col("net_mean") < 0).alias("n_sources"),
    )


def _top(summary: DataFrame, condition, order, k: int) -> DataFrame:
    top = summary.where(condition).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "station", "net_mean", "net_lo", "net_hi")


def top_sinks(summary: DataFrame, k: int = 5) -> DataFrame:
    """The k stations gaining most bikes per day (net_mean > 0), ties by id."""
    return _top(summary, F.col("net_mean") > 0, [F.col("net_mean").desc(), F.col("station")], k)


def top_sources(summary: DataFrame, k: int = 5) -> DataFrame:
    """The k stations losing most bikes per day (net_mean < 0), ties by id."""
    return _top(summary, F.col("net_mean") < 0, [F.col("net_mean").asc(), F.col("station")], k)


def extreme_stations(net: DataFrame) -> DataFrame:
    """Lowest (``source``) and highest (``sink``) mean net flow; ties to the smaller id."""
    picked = net.agg(
        F.min_by(F.struct("station", "net_mean"), F.struct("net_mean", "station")).alias("low"),
        F.min_by(F.struct("station", "net_mean"), F.struct((-F.col("net_mean")).alias("neg"), "station")).alias("high"),
    )
    rows = picked.select(F.explode(F.array(
        F.struct(F.lit("source").alias("which"), F.col("low").alias("s")),
        F.struct(F.lit("sink").alias("which"), F.col("high").alias("s")),
    )).alias("r"))
    return rows.where(F.col("r.s").isNotNull()).select(
        F.col("r.which").alias("which"), F.col("r.s.station").alias("station"),
        F.col("r.s.net_mean").alias("net_mean"))


def imbalance_concentration(net: DataFrame) -> DataFrame:
    """0-based rank by abs(net_mean) descending and the cumulative share of the total."""
    base = net.select("station", F.abs("net_mean").alias("abs_net"))
    total = base.agg(F.sum("abs_net")).scalar()
    r = ranked(base, [F.col("abs_net").desc(), F.col("station").asc()], name="rank", start=0,
               running_sum="abs_net", sum_name="_cum")
    return r.select(F.col("rank").cast("bigint"), "station", "abs_net",
                    F.try_divide(F.col("_cum"), F.when(total != 0, total)).alias("cum_share"))


def top_of(net: DataFrame, which: str, k: int = 5) -> DataFrame:
    """Ids of the k strongest ``sink`` or ``source`` stations, before anything is drawn for them."""
    sign = 1 if which == "sink" else -1
    return net.where(F.col("net_mean") * sign > 0).orderBy((F.col("net_mean") * sign).desc(), "station").limit(k).select("station")


def spread_sample(summary: DataFrame, k: int = 25) -> DataFrame:
    """Stations at evenly spaced ranks of net_mean: position floor(i (n-1) / (k-1))."""
    return spread_stations(summary, k).join(summary, "station") \
        .select("i", "station", "net_mean", "net_lo", "net_hi", "obs_net_mean")


def spread_stations(net: DataFrame, k: int = 25) -> DataFrame:
    """Number ``i`` and id of the stations of ``spread_sample``."""
    if k < 2:
        raise ValueError("k must be at least 2")
    spark = net.sparkSession
    r = ranked(net.select("station", "net_mean"), [F.col("net_mean").asc(), F.col("station").asc()], name="pos", start=0)
    n = net.agg(F.count("*")).scalar()
    picks = spark.range(k).select(
        F.col("id").cast("int").alias("i"),
        F.floor(F.col("id") * (n - 1) / F.lit(k - 1)).cast("bigint").alias("pos"),
    ).where(n > 0)
    return picks.join(r, "pos").select("i", "station")


def net_flow_map(summary: DataFrame, pct: float = 0.98) -> DataFrame:
    """Position, colour in [0, 1] scaled by the pct-quantile of imbalance, and marker size."""
    imbalance = summary.select(F.abs("net_mean").alias("value"), F.lit(1).alias("freq"))
    scale = weighted_percentile(imbalance, [], pct, name="scale").scalar()
    colour = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.lit(0.5) + F.col("net_mean") / (F.lit(2.0) * scale)))
    return summary.select(
        "station", "lat", "lon", "net_mean",
        F.when(scale != 0, colour).alias("colour"),
        (F.lit(6.0) + F.lit(1.6) * F.sqrt(F.abs("net_mean"))).alias("size"),
        scale.alias("scale"),
    )


def histogram(values: DataFrame, column: str, bins: int, group: str | None = None,
              weight: str | None = None) -> DataFrame:
    """Equal-width histogram over [min, max], the maximum in the last bin.

    One row per (group,) bin 1..bins with bin_lo, bin_hi and the (weighted)
    count ``n``; a value is in bin j when bin_lo <= v < bin_hi.  With zero
    width a single bin holds every value.  Ranges are one row per group:
    the global range is broadcast outright, per-group ranges only when their
    row count passes the size check (many groups fall back to a shuffle join).
    """
    if group is None:
        values = values.withColumn("_g", F.lit(0))
    keys = [group or "_g"]
    v = F.col(column)
    w = F.col(weight) if weight else F.lit(1)
    ranges = values.groupBy(*keys).agg(F.min(v).alias("lo"), F.max(v).alias("hi"),
                                       F.sum(w).alias("total")) \
        .withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(bins)) \
        .withColumn("nbins", F.when(F.col("width") > 0, F.lit(bins)).otherwise(F.lit(1)))
    lo_of = lambda b: F.col("lo") + (b - F.lit(1)) * F.col("width")
    if group is None:
        joined = values.join(F.broadcast(ranges), keys)
    else:
        joined = join_small(values, ranges, keys)
    guess = F.least(F.col("nbins"), F.greatest(F.lit(1), (F.floor((v - F.col("lo")) / F.col("width")) + 1).cast("int")))
    guess = F.when(F.col("width") > 0, guess).otherwise(F.lit(1))
    b0 = F.col("_b0")
    fixed = (F.when((b0 > 1) & (v < lo_of(b0)), b0 - 1)
             .when((b0 < F.col("nbins")) & (v >= lo_of(b0) + F.col("width")), b0 + 1)
             .otherwise(b0))
    counted = (joined.withColumn("_b0", guess).withColumn("bin", fixed)
               .groupBy(*keys, "bin").agg(F.sum(w).alias("n")))
    grid = ranges.select(*keys, "lo", "width", "total", "nbins",
                         F.explode(F.sequence(F.lit(1), F.col("nbins"))).alias("bin"))
    out = grid.join(counted, keys + ["bin"], "left").select(
        *keys, F.col("bin").cast("int").alias("bin"),
        lo_of(F.col("bin")).alias("bin_lo"),
        (lo_of(F.col("bin")) + F.col("width")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).alias("n"), "total", "width",
    )
    return out.drop("_g")


def net_mean_histogram(net: DataFrame, bins: int = 40) -> DataFrame:
    """Histogram of posterior mean net flow across stations."""
    return histogram(net, "net_mean", bins).select("bin", "bin_lo", "bin_hi", F.col("n").cast("bigint"))
