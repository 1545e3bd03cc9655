"""Station-day counts of both trip layouts, kept current from two streams of raw rows.

A trip is known by its ride id or, in the older layout, by bike, both times and
both stations.  A ride's first complete row in file order decides, so when an
earlier one arrives late, the old counts are taken back.  Rows of the older
layout that agree in all fields count the same, so for them the first to arrive
is as good as any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.ids import canonical_station_id, is_missing, null_if_missing
from ..functions.times import lenient_timestamp
from ..operators.joins import join_small
from .station_counts import CountsTable, complete_rides, keep_counts


def complete_legacy_trips(rows: DataFrame, usable_files: DataFrame) -> DataFrame:
    """Complete rows of usable files in the older layout, with the fields that tell trips apart."""
    start, end = lenient_timestamp(F.col("starttime")), lenient_timestamp(F.col("stoptime"))
    usable = usable_files.select(F.col("file_path").alias("source_file"))
    return join_small(rows, usable, "source_file", "left_semi").where(
        start.isNotNull() & end.isNotNull() & ~is_missing(F.col("start_station_id")) & ~is_missing(F.col("end_station_id"))
    ).select(null_if_missing(F.col("bikeid")).alias("bike"), start.alias("start"), end.alias("end"),
             canonical_station_id(F.col("start_station_id")).alias("start_station"), F.to_date(start).alias("start_day"),
             canonical_station_id(F.col("end_station_id")).alias("end_station"), F.to_date(end).alias("end_day"))


def keyed_trips(rides: DataFrame, legacy: DataFrame) -> DataFrame:
    """Complete rows of both layouts with one ``trip`` key.

    A field that a layout's trips are not told apart by is null in the key, and
    the older layout always has times, so keys of the two layouts never meet.
    """
    counted = ["start_station", "start_day", "end_station", "end_day"]
    fields = {"ride_id": "string", "bike": "string", "start": "timestamp_ntz", "end": "timestamp_ntz", "from": "string", "to": "string"}
    key = lambda **known: F.struct(*(known.get(f, F.lit(None)).cast(kind).alias(f) for f, kind in fields.items())).alias("trip")
    modern = rides.select(key(ride_id=F.col("ride_id")), "source_file", "line_no", *counted)
    older = legacy.select(key(bike=F.col("bike"), start=F.col("start"), end=F.col("end"), **{"from": F.col("start_station"), "to": F.col("end_station")}),
                          F.lit("").alias("source_file"), F.lit(0).cast("long").alias("line_no"), *counted)
    return modern.unionByName(older)


def start_panel_stream(trip_rows: DataFrame, legacy_rows: DataFrame, usable_files: DataFrame, folder: str,
                       available_now: bool = True) -> tuple[StreamingQuery, CountsTable]:
    """Start counting the raw rows of two streams into one table under ``folder``.

    Each trip counts once, however its rows are ordered, delayed, repeated or
    dealt into batches.  A restart on the same folder goes on where the last run
    ended.
    """
    trips = keyed_trips(complete_rides(trip_rows, usable_files), complete_legacy_trips(legacy_rows, usable_files))
    return keep_counts(trips, folder, available_now)
