"""The exported station-day panel: typed read, id repair and its audits.

An earlier build exported its panel with station ids in mixed spellings, so
one station-day can appear under two ids.  Repair relabels ids to their
canonical form without summing rows (as the analysis has always done);
``merged_archive_panel`` is the variant that sums them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import weekend_flag
from ..functions.ids import canonical_station_id
from .panel import analysis_frame
from .ranking import ranked

ARCHIVE_COLUMNS = ["raw_station", "station", "day", "departures", "arrivals", "is_weekend", "lat", "lon"]


def repaired_archive_panel(archive: DataFrame) -> DataFrame:
    """Typed archive rows with raw and canonical ids and a weekend flag."""
    day = F.try_to_date(F.col("day"), "yyyy-MM-dd")
    typed = archive.select(
        F.col("station").alias("raw_station"),
        canonical_station_id(F.col("station")).alias("station"),
        day.alias("day"),
        F.col("departures").cast("bigint").alias("departures"),
        F.col("arrivals").cast("bigint").alias("arrivals"),
        F.col("is_weekend").cast("int").alias("is_weekend"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"),
    )
    return typed.withColumn("is_weekend", F.coalesce(F.col("is_weekend"), weekend_flag(F.col("day"))))


def archive_analysis_frame(repaired: DataFrame, year: int | None = 2023,
                           min_days: int | None = 30) -> DataFrame:
    """Repaired rows of one year, for canonical stations with enough rows."""
    return analysis_frame(repaired, year, min_days).select(*ARCHIVE_COLUMNS)


def split_id_audit(repaired: DataFrame) -> DataFrame:
    """Canonical stations written under several raw ids, and their colliding days."""
    per_station = repaired.groupBy("station").agg(
        F.count_distinct("raw_station").alias("n_spellings"), F.count("*").alias("n_rows"))
    collisions = (repaired.groupBy("station", "day").agg(F.count("*").alias("_k"))
                  .groupBy("station").agg(F.count_if(F.col("_k") > 1).alias("n_colliding_days")))
    return (per_station.where(F.col("n_spellings") > 1)
            .join(collisions, "station", "left")
            .select("station", "n_spellings", "n_rows",
                    F.coalesce("n_colliding_days", F.lit(0)).cast("bigint").alias("n_colliding_days")))


def merged_id_count(archive: DataFrame) -> DataFrame:
    """Distinct raw spellings minus distinct canonical ids, as one row ``merged_ids``."""
    return archive.select(F.col("station").alias("raw"), canonical_station_id(F.col("station")).alias("canon")).agg(
        (F.count_distinct("raw") - F.count_distinct("canon")).alias("merged_ids"))


def merged_archive_panel(repaired: DataFrame) -> DataFrame:
    """One row per canonical station and day, counts summed over spellings."""
    located = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.col("raw_station"))
    return repaired.groupBy("station", "day").agg(
        F.sum("departures").cast("bigint").alias("departures"),
        F.sum("arrivals").cast("bigint").alias("arrivals"),
        F.min_by("lat", located).alias("lat"),
        F.min_by("lon", located).alias("lon"),
    ).select("station", "day", "departures", "arrivals",
             weekend_flag(F.col("day")).alias("is_weekend"), "lat", "lon")


def daily_net_flow(frame: DataFrame, stations: list[str] | None = None) -> DataFrame:
    """Observed arrivals minus departures per frame row of the chosen stations."""
    rows = frame if stations is None else frame.where(F.col("station").isin(*stations))
    return rows.select("raw_station", "station", "day",
                       (F.col("arrivals") - F.col("departures")).alias("net"))


def station_traffic(frame: DataFrame) -> DataFrame:
    """Departures, arrivals and their total per station."""
    return frame.groupBy("station").agg(
        F.sum("departures").cast("bigint").alias("departures"),
        F.sum("arrivals").cast("bigint").alias("arrivals"),
    ).withColumn("total", F.col("departures") + F.col("arrivals"))


def busiest_stations(frame: DataFrame, n: int | None = 150) -> DataFrame:
    """The ``n`` stations with most departures plus arrivals (ties by id), ranked from 1."""
    totals = station_traffic(frame).select("station", "total")
    order = [F.col("total").desc(), F.col("station").asc()]
    if n is None:
        return ranked(totals, order).select(F.col("rank").cast("int"), "station", "total")
    # Top-n first (a bounded TakeOrderedAndProject), then number the n rows.
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "station", "total")
