"""The stream over both trip layouts against a plain count; all trip rows are made up for the test."""

import datetime
import os
import random

from dockflow.streaming.panel_stream import start_panel_stream
from dockflow.streaming.station_counts import trip_stream

MODERN = "ride_id string, started_at string, ended_at string, start_station_id string, end_station_id string, source_file string, line_no long"
LEGACY = "bikeid string, starttime string, stoptime string, start_station_id string, end_station_id string, source_file string, line_no long"
STATIONS = ["10", "10.0", "4781.1", "4781.10", "MK1", "NULL"]


def made_up_rows(rng, keys, layout):
    rows = []
    for line in range(150):
        day = rng.randint(1, 4)
        start = f"2019-05-{day:02} 08:0{rng.randint(0, 1)}:00" if rng.random() < 0.7 else f"5/{day}/2019 8:00"
        rows.append((rng.choice(keys), start, "bad" if rng.random() < 0.1 else f"2019-05-{day + 1:02} 00:10:00",
                     rng.choice(STATIONS), rng.choice(STATIONS), f"{layout}-{rng.choice('abc')}.csv", line))
    return rows


def moment(text):
    for layout in ("%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M"):
        try:
            return datetime.datetime.strptime(text, layout)
        except ValueError:
            pass
    return None


def plain_counts(modern, legacy):
    name = {"10": "10.00", "10.0": "10.00", "4781.1": "4781.10"}
    trips = {}
    for layout, rows in enumerate((modern, legacy)):
        for key, start, end, a, b, file, line in rows:
            start, end = moment(start), moment(end)
            if start and end and "NULL" not in (a, b) and not file.endswith("c.csv"):
                a, b = name.get(a, a), name.get(b, b)
                trip = (key,) if layout == 0 else (None if key == "NULL" else key, start, end, a, b)
                trips[layout, trip] = min(trips.get((layout, trip), ("~",)), (file, line, a, start.date(), b, end.date()))
    counts = {}
    for _, _, a, start, b, end in trips.values():
        counts.setdefault((a, start), [0, 0])[0] += 1
        counts.setdefault((b, end), [0, 0])[1] += 1
    return {k: tuple(v) for k, v in counts.items()}


def test_late_and_repeated_rows_after_a_restart(spark, tmp_path):
    rng = random.Random(9)
    modern, legacy = made_up_rows(rng, [f"r{i}" for i in range(40)], "new"), made_up_rows(rng, ["1", "2", None, "NULL"], "old")
    legacy += legacy[:40]
    usable = spark.createDataFrame([(f"{layout}-{part}.csv",) for layout in ("new", "old") for part in "ab"], "file_path string")
    for run in range(2):
        for name, rows, schema in (("modern", modern, MODERN), ("legacy", legacy, LEGACY)):
            half = rows[run::2]
            for part in range(2):
                written = tmp_path / f"{name}-{run}-{part}"
                spark.createDataFrame(half[part::2], schema).coalesce(1).write.parquet(str(written))
                (tmp_path / name).mkdir(exist_ok=True)
                os.replace(next(written.glob("*.parquet")), tmp_path / name / f"{run}-{part}.parquet")
        streams = [trip_stream(spark, str(tmp_path / name), schema, max_files_per_trigger=1) for name, schema in (("modern", MODERN), ("legacy", LEGACY))]
        query, table = start_panel_stream(*streams, usable, str(tmp_path / "work"))
        query.awaitTermination()
    got = {(r.station, r.day): (r.departures, r.arrivals) for r in table.read().collect()}
    assert got == plain_counts(modern, legacy)
    plan = query._jsq.explainInternal(False)
    assert "StateStoreSave" in plan and "Pandas" not in plan and "Python" not in plan
