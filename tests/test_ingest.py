"""Ingest semantics on small hand-built listings and trip rows (all made up for the tests)."""

import collections

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dockflow.operators import ingest as ing
from dockflow.operators import panel as pnl
from dockflow.plans import ingest_run
from dockflow.sources import manifest as man

MODERN = ("ride_id string, rideable_type string, started_at string, ended_at string, start_station_name string, "
          "start_station_id string, end_station_name string, end_station_id string, start_lat string, "
          "start_lng string, end_lat string, end_lng string, member_casual string, source_file string, line_no bigint")
LEGACY = ("tripduration string, starttime string, stoptime string, start_station_id string, start_station_name string, "
          "start_station_latitude string, start_station_longitude string, end_station_id string, end_station_name string, "
          "end_station_latitude string, end_station_longitude string, bikeid string, usertype string, birth_year string, "
          "gender string, source_file string, line_no bigint")
HDR = "ride_id,started_at,ended_at,start_station_id,end_station_id,start_lat,start_lng"
LHDR = '"starttime","stoptime","start station id","end station id","bikeid"'


def modern(ride, s, e, a, b, f, n, lat="40.7", lng="-74.0"):
    return (ride, None, s, e, None, a, None, b, lat, lng, None, None, None, f, n)


def legacy(s, e, a, b, bike, f, n):
    return ("60", s, e, a, None, "40.76", "-73.99", b, None, None, None, bike, None, None, None, f, n)


@pytest.fixture(scope="module")
def built(spark):
    files = spark.createDataFrame([
        ("m/202301-trips.csv", HDR, 10, None),
        ("m/202301-trips_1.csv", HDR, 10, None),
        ("m/202302-trips.csv", HDR, 10, None),
        ("m/202303-broken.csv", "ride_id,started_at", 10, None),
        ("m/.202304-hidden.csv", HDR, 10, None),
        ("m/README.txt", None, 10, None),
        ("l/201409-trips.csv", LHDR, 10, None),
        ("l/201409-trips_1.csv", LHDR, 10, None),
    ], "file_path string, header string, size_bytes bigint, listed_at timestamp")
    trips = spark.createDataFrame([
        # flagged month: the full file repeats the split file's trips in another order
        modern("r1", "2023-01-01 08:00:00", "2023-01-01 08:20:00", "6948.1", "HB101", "m/202301-trips.csv", 1),
        modern("r2", "2023-01-02 09:00:00", "2023-01-02 09:10:00", "HB101", "6948.10", "m/202301-trips.csv", 2),
        modern("r2", "2023-01-02 09:00:00", "2023-01-02 09:10:00", "HB101", "6948.10", "m/202301-trips_1.csv", 1),
        modern("r1", "2023-01-01 08:00:00", "2023-01-01 08:20:00", " 6948.10 ", "HB101", "m/202301-trips_1.csv", 2),
        # unflagged month: an exact repeated line survives; incomplete and bad rows
        modern("r7", "2023-02-04 07:00:00", "2023-02-04 07:15:00", "HB101", "6948.1", "m/202302-trips.csv", 1),
        modern("r7", "2023-02-04 07:00:00", "2023-02-04 07:15:00", "HB101", "6948.1", "m/202302-trips.csv", 2),
        modern("r8", "2023-02-04 08:00:00", "2023-02-04 08:15:00", "HB101", "NULL", "m/202302-trips.csv", 3),
        modern("r9", "2/4/2023 9:00", "2023-02-04 09:15:00", "HB101", "JC9", "m/202302-trips.csv", 4, lat="bad"),
        modern("r10", "2023-03-01 08:00:00", "2023-03-01 08:10:00", "HB101", "JC9", "m/202303-broken.csv", 1),
        modern("r11", "2023-04-01 07:00:00", "2023-04-01 07:15:00", "HB101", "JC9", "m/.202304-hidden.csv", 1),
    ], MODERN)
    old = spark.createDataFrame([
        legacy("9/1/2014 00:00:25", "9/1/2014 0:10", "72", "79", "100", "l/201409-trips.csv", 1),
        legacy("9/1/2014 00:00:25", "9/1/2014 0:10", "72", "79", "101", "l/201409-trips.csv", 2),
        legacy("9/1/2014 00:00:25", "9/1/2014 0:10", "72", "79", "100", "l/201409-trips_1.csv", 1),
    ], LEGACY)
    h = ing.harmonized_trips(files, trips, old)
    d = ing.deduplicated_trips(h)
    p = ing.parse_trip_times(d)
    return files, h, d, p, ing.clean_trips(p)


def test_manifest_flags_and_rejections(built):
    files = built[0]
    rejected = {r.file_path: r.missing for r in man.rejected_files(files).collect()}
    assert rejected == {"m/202303-broken.csv": "end_time,start_station_id,end_station_id"}
    flags = {r.month: r.flagged for r in man.overlapping_months(files).collect()}
    assert flags["202301"] and flags["201409"] and not flags["202302"]
    usable = {r.file_path for r in man.trip_file_manifest(files).where("usable").collect()}
    assert "m/.202304-hidden.csv" not in usable and "m/README.txt" not in usable
    assert "m/202303-broken.csv" not in usable


def test_first_copy_wins_in_flagged_months_only(built):
    d = built[2]
    kept = sorted((r.source_file, r.line_no) for r in d.collect())
    assert ("m/202301-trips.csv", 1) in kept and ("m/202301-trips.csv", 2) in kept
    assert not any(f == "m/202301-trips_1.csv" for f, _ in kept)
    # legacy key is the raw text of times, ids and bike: bike 101 is a different trip
    assert ("l/201409-trips.csv", 1) in kept and ("l/201409-trips.csv", 2) in kept
    assert ("l/201409-trips_1.csv", 1) not in kept
    # unflagged month keeps the repeated line
    assert ("m/202302-trips.csv", 1) in kept and ("m/202302-trips.csv", 2) in kept


def test_time_fallback_per_batch(built):
    p = {(r.source_file, r.line_no): r for r in built[3].collect()}
    # 1 of 4 start times is month-first in the February file: below the threshold, so it stays null
    assert p[("m/202302-trips.csv", 4)].start_ts is None
    # every legacy end time is month-first: the flagged month's batch falls back
    assert str(p[("l/201409-trips.csv", 1)].end_ts) == "2014-09-01 00:10:00"


def test_clean_trips_and_panel(built):
    clean = built[4]
    rows = {(r.source_file, r.line_no): r for r in clean.collect()}
    assert ("m/202302-trips.csv", 3) not in rows  # NULL end id
    assert rows[("m/202301-trips.csv", 1)].start_station == "6948.10"
    panel = pnl.station_day_panel(clean).toPandas()
    assert panel.departures.sum() == panel.arrivals.sum() == len(rows)
    # brute force: count starts and ends separately in pandas and join
    c = clean.toPandas()
    dep = c.groupby(["start_station", "start_day"]).size()
    arr = c.groupby(["end_station", "end_day"]).size()
    both = collections.Counter()
    for (s, d), n in dep.items():
        both[(s, d, "dep")] += n
    for (s, d), n in arr.items():
        both[(s, d, "arr")] += n
    for r in panel.itertuples():
        assert r.departures == both[(r.station, r.day, "dep")]
        assert r.arrivals == both[(r.station, r.day, "arr")]


def test_monthly_partials_sum_to_panel(built):
    clean = built[4]
    parts = pnl.monthly_partial_counts(clean).groupBy("station", "day").agg(
        F.sum("departures").alias("d"), F.sum("arrivals").alias("a"))
    panel = pnl.daily_counts(clean)
    diff = parts.join(panel, ["station", "day"], "full").where(
        (F.col("d") != F.col("departures")) | (F.col("a") != F.col("arrivals")) | F.col("d").isNull() | F.col("departures").isNull())
    assert diff.count() == 0


def test_coordinate_median(spark):
    clean = spark.createDataFrame(
        [("A", 1.0, 10.0), ("A", 3.0, 30.0), ("A", 2.0, 20.0), ("A", 4.0, 40.0), ("B", None, None), ("B", 5.0, 50.0)],
        "start_station string, lat double, lon double")
    got = {r.station: (r.lat, r.lon) for r in pnl.station_coordinates(clean).collect()}
    assert got == {"A": (2.5, 25.0), "B": (5.0, 50.0)}
    expect = pd.Series([1.0, 3.0, 2.0, 4.0]).median()
    assert got["A"][0] == expect


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_large_listing_path_builds_the_same_panel(spark, data_root, folder, monkeypatch):
    """Above the broadcast bound the listing stays distributed; the panel must not change."""
    import os

    from dockflow.sources import tables as tbl

    path = os.path.join(data_root, folder)
    args = (tbl.trip_files(spark, path), tbl.trip_records(spark, path), tbl.legacy_trip_records(spark, path))
    small = ingest_run.run_ingest(*args)
    assert small.small_listing
    monkeypatch.setattr(ingest_run, "BROADCAST_MAX_ROWS", 1)
    large = ingest_run.run_ingest(*args)
    assert not large.small_listing
    want = sorted(map(tuple, pnl.station_day_panel(small.clean).collect()), key=repr)
    got = sorted(map(tuple, pnl.station_day_panel(large.clean).collect()), key=repr)
    assert got == want


def test_ingest_report_counts_the_same_either_way(spark, sf001):
    from dockflow.sources import tables as tbl

    s = ingest_run.run_ingest(tbl.trip_files(spark, sf001), tbl.trip_records(spark, sf001),
                              tbl.legacy_trip_records(spark, sf001))
    one_pass = ing.ingest_report(s.files, s.harmonized, s.deduplicated, s.clean, s.firsts).collect()
    two_pass = ing.ingest_report(s.files, s.harmonized, s.deduplicated, s.clean).collect()
    assert sorted(map(tuple, one_pass), key=repr) == sorted(map(tuple, two_pass), key=repr)


def test_trips_without_ride_id_keep_their_own_key(spark):
    """Five different trips stay five in a month that is de-duplicated; a repeated one counts once."""
    files = spark.createDataFrame([("m/202301-t.csv", HDR, 10, None), ("m/202301-t_1.csv", HDR, 10, None)],
                                  "file_path string, header string, size_bytes bigint, listed_at timestamp")
    rows = [modern(ride, f"2023-01-0{i + 1} 08:00:00", f"2023-01-0{i + 1} 08:20:00", "1", "2", "m/202301-t.csv", i)
            for i, ride in enumerate([None, None, "", "NULL", None])]
    rows += [modern(None, *rows[0][2:4], "1", "2", "m/202301-t_1.csv", 1), modern("r", *rows[0][2:4], "1", "2", "m/202301-t_1.csv", 2)]
    stages = ingest_run.run_ingest(files, spark.createDataFrame(rows, MODERN), spark.createDataFrame([], LEGACY))
    assert sorted((r.source_file, r.line_no) for r in stages.deduplicated.collect()) == \
        [("m/202301-t.csv", i) for i in range(5)] + [("m/202301-t_1.csv", 2)]


def test_only_decimal_text_is_a_coordinate(spark):
    texts = ["40.7", " 40.7", "-7e1", ".5", "40.7f", "12D", "Infinity", "NaN", "0x1p3", "bad", "", None]
    rows = [("a.csv", i, "m", "1", "2", t, "1") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "source_file string, line_no int, month string, start_station_id string, end_station_id string, start_lat string, start_lng string")
    got = ing.clean_trips(df.withColumns({"start_ts": F.lit("2023-01-01").cast("timestamp_ntz"), "end_ts": F.lit("2023-01-01").cast("timestamp_ntz")}))
    assert [r.lat for r in got.orderBy("line_no").collect()] == [40.7, 40.7, -70.0, 0.5] + [None] * 8


@pytest.mark.parametrize("size", ["16m", "128MB", "134217728b", "1048576"])
def test_small_tables_are_spread_whatever_the_unit_of_the_split_size(spark, tmp_path, size):
    from dockflow.sources.tables import spread_small_input
    spark.range(100).coalesce(1).write.parquet(str(tmp_path / "table"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        spread = spread_small_input(spark.read.parquet(str(tmp_path / "table")))
        assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism and spread.count() == 100
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
