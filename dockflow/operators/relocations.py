"""Moves of bikes between trips, seen where a trip starts elsewhere than the bike's last one ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def observed_relocations(trips: DataFrame) -> DataFrame:
    """Moves between consecutive trips of each bike, one row for the trip that starts elsewhere.

    ``trips`` are clean trips with a ``bike_id``.  Rows that agree in bike,
    times and stations are one trip, known by its first file and line.  Trips
    are ordered by start, end, file and line.  The previous trip is looked up
    within the bike's day; the first trip of a day follows the last one of the
    bike's day before, from a table of one row per bike and day.  So no task
    has to order all trips of a bike.
    """
    once = trips.groupBy("bike_id", "start_ts", "end_ts", "start_station", "end_station").agg(
        F.min(F.struct("source_file", "line_no")).alias("row"))
    once = materialize(once.select("*", "row.*", F.to_date("start_ts").alias("day")).drop("row"), "bike_trips")
    order = ["start_ts", "end_ts", "source_file", "line_no"]
    stop = F.struct(F.col("end_station").alias("station"), F.col("end_ts").alias("at"))
    last = once.groupBy("bike_id", "day").agg(F.max_by(stop, F.struct(*order)).alias("last"))
    before = last.select("bike_id", "day", F.lag("last").over(Window.partitionBy("bike_id").orderBy("day")).alias("day_before"))
    same_day = F.lag(stop).over(Window.partitionBy("bike_id", "day").orderBy(*order))
    moved = once.withColumn("same_day", same_day).join(before, ["bike_id", "day"]) \
        .withColumn("previous", F.coalesce("same_day", "day_before"))
    return moved.where(F.col("previous.station") != F.col("start_station")).select(
        "source_file", "line_no", "bike_id", F.col("previous.station").alias("from_station"), F.col("start_station").alias("to_station"),
        F.col("previous.at").alias("left_after"), F.col("start_ts").alias("back_by"))
