"""Incremental refresh equals a full build over the same file set, and is repeatable."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from dockflow.operators import panel as pnl
from dockflow.plans.ingest_run import run_ingest
from dockflow.plans.refresh import PanelStore, refresh_panel
from dockflow.sources import tables as tbl


def _rows(df):
    return sorted((r.station, str(r.day), r.departures, r.arrivals, r.is_weekend,
                   None if r.lat is None else round(r.lat, 9), None if r.lon is None else round(r.lon, 9))
                  for r in df.collect())


def test_refresh_matches_full_build(spark, sf001):
    files = tbl.trip_files(spark, sf001)
    trips, legacy = tbl.trip_records(spark, sf001), tbl.legacy_trip_records(spark, sf001)
    t0, t1 = files.agg(F.percentile_approx("listed_at", 0.5), F.max("listed_at")).first()
    store = PanelStore(spark, tempfile.mkdtemp(prefix="store-"))

    def full(t):
        subset = files.where(F.col("listed_at") <= F.lit(t))
        return pnl.station_day_panel(run_ingest(subset, trips, legacy).clean)

    assert _rows(refresh_panel(files, trips, legacy, store, t0)) == _rows(full(t0))
    after = _rows(refresh_panel(files, trips, legacy, store, t1))
    assert after == _rows(full(t1))
    assert _rows(refresh_panel(files, trips, legacy, store, t1)) == after
    assert store.current()[1] == t1.isoformat()


def test_refresh_keeps_months_whose_names_need_escaping(spark, sf001):
    """Files named without a date are months of their own; all trips here are made up for the test."""
    trips, legacy = tbl.trip_records(spark, sf001), tbl.legacy_trip_records(spark, sf001)
    names = ["a/extra[1].csv", "a/x=1#2.csv", "b/202301-tripdata.csv"]
    header = "ride_id,started_at,ended_at,start_station_id,end_station_id,start_lat,start_lng"
    files = spark.createDataFrame([(n, header, 10, dt.datetime(2023, 2, 1)) for n in names], tbl.trip_files(spark, sf001).schema)
    rows = [{"ride_id": f"r{i}", "started_at": "2023-01-02 10:00:00", "ended_at": "2023-01-02 10:09:00", "start_station_id": "7",
             "end_station_id": "8", "source_file": n, "line_no": 1} for i, n in enumerate(names)]
    made = spark.createDataFrame([tuple(r.get(c) for c in trips.columns) for r in rows], trips.schema)
    store = PanelStore(spark, tempfile.mkdtemp(prefix="store-"))
    panel = refresh_panel(files, made, legacy.limit(0), store, dt.datetime(2023, 3, 1))
    assert _rows(panel) == _rows(pnl.station_day_panel(run_ingest(files, made, legacy.limit(0)).clean))
    assert panel.agg(F.sum("departures")).first()[0] == 3
