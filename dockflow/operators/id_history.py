"""One station under successive ids, recognised by its place and by when each id was in use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_KM, distance_km
from ..session import discard, materialize

# Ids further apart than this, in metres, are different stations.
MAX_METRES = 100.0


def near_pairs(stations: DataFrame, max_metres: float) -> DataFrame:
    """Pairs (km, a, b) of stations with ``a < b`` at most ``max_metres`` apart.

    The globe's surface is cut by a grid of cubes a little wider than that, so
    only neighbouring cubes are compared, near the poles and the date line too.
    """
    side = max_metres * 1.001 / 1000.0 + 1e-6
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = stations.select("station", "lat", "lon", *(F.floor(v * EARTH_KM / side).alias(c) for c, v in axes.items()))
    around = placed.select(F.col("station").alias("b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), "x", "y", "z")
    for c in axes:
        around = around.withColumn(c, F.explode(F.array(*(F.col(c) + i for i in (-1, 0, 1)))))
    km = distance_km(F.col("lat"), F.col("lon"), F.col("lat_b"), F.col("lon_b"))
    pairs = placed.withColumnRenamed("station", "a").join(around, list(axes)).where("a < b")
    return pairs.select(km.alias("km"), "a", "b").where(F.col("km") <= max_metres / 1000.0)


def _in_use_together(spans: str, others: str) -> Column:
    return F.exists(spans, lambda s: F.exists(others, lambda o: (s["first_day"] <= o["last_day"]) & (o["first_day"] <= s["last_day"])))


def _placed(pairs: DataFrame, places: DataFrame) -> DataFrame:
    """Pairs whose ids are still of two places that were never in use together, with these places."""
    spans = places.groupBy("place").agg(F.collect_list(F.struct("first_day", "last_day")).alias("spans"))
    members = places.select("station", "place").join(spans, "place")
    for end in ("a", "b"):
        pairs = pairs.join(members.select(F.col("station").alias(end), F.col("place").alias(f"place_{end}"), F.col("spans").alias(f"spans_{end}")), end)
    apart = (F.col("place_a") != F.col("place_b")) & ~_in_use_together("spans_a", "spans_b")
    return pairs.where(apart).select("km", "a", "b", "place_a", "place_b")


def station_id_history(stations: DataFrame, max_metres: float = MAX_METRES) -> DataFrame:
    """The latest id of the place that each id stands for, with the days on which the id was in use.

    ``stations`` has one row (station, lat, lon, first_day, last_day) for each
    id.  Pairs of near ids join their places, nearest first, unless both places
    had an id in use on the same day.  A pair that is the nearest one left for
    both of its places is joined at once, since no other pair can come before
    it; pairs kept apart stay so, because places only grow.  So each step joins
    many places all over the map, with the same result as going pair by pair.
    """
    ids = materialize(stations.select("station", "lat", "lon", "first_day", "last_day"), "station-ids")
    places = ids.select("station", F.col("station").alias("place"), "first_day", "last_day")
    left = materialize(_placed(near_pairs(ids, max_metres), places), "id-pairs")
    while not left.isEmpty():
        order = F.struct("km", "a", "b")
        ends = left.select(order.alias("pair"), F.explode(F.array("place_a", "place_b")).alias("place"), "place_a", "place_b")
        nearest = ends.groupBy("place").agg(F.min(F.struct("pair", "place_a", "place_b")).alias("first"))
        joined = nearest.groupBy("first").count().where("count = 2").select(F.col("first.place_b").alias("place"), F.col("first.place_a").alias("into"))
        places = materialize(places.join(joined, "place", "left").select("station", F.coalesce("into", "place").alias("place"), "first_day", "last_day"), "id-places")
        rest = materialize(_placed(left.select("km", "a", "b"), places), "id-pairs")
        discard(left)
        left = rest
    latest = places.groupBy("place").agg(F.max_by("station", "last_day").alias("current_id"))
    return places.join(latest, "place").select("station", "current_id", "first_day", "last_day")


def ids_in_use(panel: DataFrame) -> DataFrame:
    """Position and first and last day of every station of a panel that has a position."""
    return panel.groupBy("station").agg(F.first("lat").alias("lat"), F.first("lon").alias("lon"), F.min("day").alias("first_day"),
                                        F.max("day").alias("last_day")).where("lat is not null and lon is not null")
