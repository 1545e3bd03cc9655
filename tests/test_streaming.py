"""The counting stream against the batch computation, with late rows and a restart.

All trip rows here are made up for the test.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dockflow import jobs
from dockflow.functions.times import ISO_LAYOUT
from dockflow.streaming.station_counts import (complete_rides, start_station_day_counts,
                                               station_day_counts_batch)

SCHEMA = ("ride_id string, rideable_type string, started_at string, ended_at string, start_station_name string, "
          "start_station_id string, end_station_name string, end_station_id string, start_lat string, "
          "start_lng string, end_lat string, end_lng string, member_casual string, source_file string, line_no bigint")


def row(ride, s, e, a, b, f, n):
    return (ride, None, s, e, None, a, None, b, None, None, None, None, None, f, n)


PARTS = [
    # later file first: r1's best row (a.csv line 1) arrives only in the third part
    [row("r1", "2023-01-01 08:00:00", "2023-01-01 08:20:00", "10", "20", "b.csv", 5),
     row("r2", "2023-01-01 09:00:00", "2023-01-02 00:10:00", "20", "10.0", "b.csv", 6)],
    [row("r3", "1/3/2023 7:05", "1/3/2023 7:25", "4781.1", "4781.10", "b.csv", 7),
     row("r4", "NULL", "2023-01-03 07:25:00", "10", "20", "b.csv", 8),
     row("r5", "2023-01-03 08:00:00", "2023-01-03 08:10:00", "10", "nan", "b.csv", 9)],
    [row("r1", "2023-01-05 08:00:00", "2023-01-05 08:20:00", "30", "30", "a.csv", 1),
     row("r2", "garbage", "2023-01-05 08:20:00", "30", "30", "a.csv", 2),
     row("r6", "2023-01-06 08:00:00", "2023-01-06 08:20:00", "30", "30", "hidden.csv", 1)],
]


def _write_parts(spark, folder, parts):
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
        os.replace(next(p for p in (os.path.join(folder, f"part{i}", f) for f in os.listdir(os.path.join(folder, f"part{i}"))) if p.endswith(".parquet")),
                   os.path.join(folder, f"rows_{i}.parquet"))


def _collect(df):
    return sorted((r.station, str(r.day), r.departures, r.arrivals) for r in df.collect())


@pytest.fixture()
def usable(spark):
    return spark.createDataFrame([("a.csv",), ("b.csv",)], "file_path string")


def test_stream_matches_batch_with_late_rows_and_restart(spark, usable):
    land = tempfile.mkdtemp(prefix="stream-in-")
    work = tempfile.mkdtemp(prefix="stream-out-")
    _write_parts(spark, land, PARTS[:2])
    q, table = start_station_day_counts(spark, land, SCHEMA, usable, work, max_files_per_trigger=1,
                                        file_glob="rows_*.parquet")
    q.awaitTermination()
    # restart on the same checkpoint after the late part lands
    _write_parts(spark, land, PARTS)
    q, table = start_station_day_counts(spark, land, SCHEMA, usable, work, max_files_per_trigger=1,
                                        file_glob="rows_*.parquet")
    q.awaitTermination()
    all_rows = spark.createDataFrame([r for p in PARTS for r in p], SCHEMA)
    expected = station_day_counts_batch(complete_rides(all_rows, usable))
    got = _collect(table.read())
    assert got == _collect(expected)
    # r1 counts once, at its first row (a.csv line 1, station 30.00), not at b.csv
    assert ("10.00", "2023-01-01", 0, 0) not in got
    assert any(s == "30.00" and d == "2023-01-05" for s, d, _, _ in got)
    total = table.read().agg(F.sum("departures"), F.sum("arrivals")).first()
    assert total[0] == total[1] == 3  # r1, r2, r3 (r4, r5 incomplete, r6 unusable file)


def test_job_reads_a_table_of_part_files(spark, sf001):
    """The counts are the same whether the trip table is one file or a folder of parts."""
    folder = tempfile.mkdtemp(prefix="parts-")
    for name in ("trip_files", "trip_records"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    got = _collect(jobs.streaming_station_day_counts(spark, folder))
    assert got and got == _collect(jobs.streaming_station_day_counts(spark, sf001))


def test_trips_are_told_apart_without_python(spark, usable, tmp_path):
    """A Python call for each ride would set the pace of the whole stream."""
    _write_parts(spark, str(tmp_path), PARTS[:1])
    query, _ = start_station_day_counts(spark, str(tmp_path), SCHEMA, usable, str(tmp_path / "work"), file_glob="rows_*.parquet")
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "StateStoreSave" in plan and "Pandas" not in plan and "Python" not in plan


def test_times_are_parsed_once(spark, usable):
    """Parsing is the dearest step of the stream, so the filter of complete rows does not repeat it."""
    rides = complete_rides(spark.createDataFrame(PARTS[0], SCHEMA), usable)
    plan = rides._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(ISO_LAYOUT) == 2  # one for each of the two times
