"""Station-day panel: departures and arrivals per canonical station and day.

The panel is built in one pass: each clean trip becomes a departure event at
(start station, start day) and an arrival event at (end station, end day), and
one aggregation sums both.  That replaces two counts and a full outer join
with one scan and one shuffle, and the aggregation combines map-side, so a
station holding a large share of all trips sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import in_year, weekend_flag
from .quantiles import weighted_median

PANEL_COLUMNS = ["station", "day", "departures", "arrivals", "is_weekend", "lat", "lon"]


def trip_events(clean: DataFrame, *keys: str) -> DataFrame:
    """One departure and one arrival event per trip: keys, station, day, dep, arr."""
    events = F.explode(F.array(
        F.struct(F.col("start_station").alias("station"), F.col("start_day").alias("day"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station").alias("station"), F.col("end_day").alias("day"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    ))
    return clean.select(*keys, events.alias("e")).select(*keys, "e.*")


def _count_events(events: DataFrame, *keys: str) -> DataFrame:
    return events.groupBy(*keys, "station", "day").agg(
        F.sum("dep").cast("bigint").alias("departures"),
        F.sum("arr").cast("bigint").alias("arrivals"),
    )


def monthly_partial_counts(clean: DataFrame) -> DataFrame:
    """Departures and arrivals per source month, station and day.

    The month is the trip's file month, even when its days fall elsewhere;
    summed over months these equal the panel counts.
    """
    return _count_events(trip_events(clean, "month"), "month")


def daily_counts(clean: DataFrame) -> DataFrame:
    """Departures and arrivals per station and day, without coordinates."""
    return _count_events(trip_events(clean))


def coordinate_counts(clean: DataFrame, *keys: str) -> DataFrame:
    """Start-coordinate value counts per (keys,) station and axis.

    Pre-aggregating (station, axis, value) before the median keeps the work per
    station proportional to its distinct positions rather than its trips.
    """
    located = clean.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    values = F.explode(F.array(
        F.struct(F.lit("lat").alias("axis"), F.col("lat").alias("value")),
        F.struct(F.lit("lon").alias("axis"), F.col("lon").alias("value")),
    ))
    return (located.select(*keys, F.col("start_station").alias("station"), values.alias("v"))
            .select(*keys, "station", "v.*")
            .groupBy(*keys, "station", "axis", "value").agg(F.count("*").alias("freq")))


def station_coordinates_from_counts(counts: DataFrame) -> DataFrame:
    """Exact medians of each axis from (station, axis, value, freq) counts."""
    medians = weighted_median(counts, ["station", "axis"], "value", "freq")
    return medians.groupBy("station").agg(
        F.max(F.when(F.col("axis") == "lat", F.col("median"))).alias("lat"),
        F.max(F.when(F.col("axis") == "lon", F.col("median"))).alias("lon"),
    )


def station_coordinates(clean: DataFrame) -> DataFrame:
    """Median start latitude and longitude per start station with located trips.

    The value counts are written once as a table: the median reads them
    twice (its bound check, then the median), and this keeps that to one
    scan of the trips.
    """
    from ..session import materialize

    return station_coordinates_from_counts(materialize(coordinate_counts(clean), "coordinate_counts"))


def assemble_panel(counts: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Attach the weekend flag and station coordinates to station-day counts."""
    return (counts.join(coordinates, "station", "left")
            .select("station", "day", "departures", "arrivals",
                    weekend_flag(F.col("day")).alias("is_weekend"), "lat", "lon"))


def panel_aggregates(clean: DataFrame, *keys: str) -> DataFrame:
    """Station-day counts and coordinate value counts in one aggregation.

    Each trip emits a departure and an arrival event and, when located, a
    latitude and a longitude value event.  One shuffle sums them all; the
    two kinds are then read apart, so the trips are scanned once for the
    whole panel.  Extra ``keys`` (such as the source month) split the count
    events only; value events carry them as null.
    """
    def event(kind, station, day, axis, value, dep, arr):
        return F.struct(F.lit(kind).alias("kind"), F.col(station).alias("station"),
                        (F.col(day) if day else F.lit(None).cast("date")).alias("day"),
                        F.lit(axis).cast("string").alias("axis"),
                        (F.col(value) if value else F.lit(None).cast("double")).alias("value"),
                        F.lit(dep).alias("dep"), F.lit(arr).alias("arr"))

    events = F.explode(F.array(
        event(0, "start_station", "start_day", None, None, 1, 0),
        event(0, "end_station", "end_day", None, None, 0, 1),
        event(1, "start_station", None, "lat", "lat", 0, 0),
        event(1, "start_station", None, "lon", "lon", 0, 0),
    ))
    # Clean trips null lat and lon as a pair, so a value event of an unlocated
    # trip has a null value.  Filtering after the generator keeps the step in
    # generated code; a lambda filter on the array would be interpreted per row.
    rows = (clean.select(*keys, events.alias("e")).select(*keys, "e.*")
            .where((F.col("kind") == 0) | F.col("value").isNotNull()))
    if keys:
        rows = rows.withColumns({k: F.when(F.col("kind") == 0, F.col(k)) for k in keys})
    return (rows
            .groupBy("kind", *keys, "station", "day", "axis", "value")
            .agg(F.sum("dep").cast("bigint").alias("departures"),
                 F.sum("arr").cast("bigint").alias("arrivals"),
                 F.count("*").alias("freq")))


def station_day_panel(clean: DataFrame) -> DataFrame:
    """The full panel from clean trips (all days of all years), from one aggregation.

    The aggregate (one row per station-day and per distinct station position)
    is written once as a table, so its readers share one scan of the trips
    instead of each re-running it.
    """
    from ..session import materialize

    agg = materialize(panel_aggregates(clean), "panel_aggregates")
    counts = agg.where(F.col("kind") == 0).select("station", "day", "departures", "arrivals")
    coords = station_coordinates_from_counts(agg.where(F.col("kind") == 1).select("station", "axis", "value", "freq"))
    return assemble_panel(counts, coords)


def panel_summary(panel: DataFrame) -> DataFrame:
    """Stations, rows, date range, totals and whether the totals balance."""
    return panel.agg(
        F.count_distinct("station").alias("n_stations"),
        F.count("*").alias("n_rows"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.coalesce(F.sum("departures"), F.lit(0)).cast("bigint").alias("total_departures"),
        F.coalesce(F.sum("arrivals"), F.lit(0)).cast("bigint").alias("total_arrivals"),
    ).withColumn("balanced", F.col("total_departures") == F.col("total_arrivals"))


def analysis_frame(panel: DataFrame, year: int | None = 2023, min_days: int | None = 30,
                   station_col: str = "station") -> DataFrame:
    """Rows of one calendar year, for stations with at least ``min_days`` such rows.

    Rows are counted, not distinct days.  The count is a window per station;
    a panel has at most one row per station and day (two when an id repair
    left repeated days), so each window partition is bounded by the calendar.
    """
    from pyspark.sql import Window

    frame = panel.where(in_year(F.col("day"), year))
    if min_days is None:
        return frame
    rows = F.count(F.lit(1)).over(Window.partitionBy(station_col))
    return frame.withColumn("_rows", rows).where(F.col("_rows") >= min_days).drop("_rows")


def frame_summary(frame: DataFrame) -> DataFrame:
    """Stations and rows of an analysis frame."""
    return frame.agg(F.count_distinct("station").alias("n_stations"), F.count("*").alias("n_rows"))
