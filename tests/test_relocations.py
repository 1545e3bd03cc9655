"""Bike moves against a walk through each bike's trips; the trips are made up for the test."""

import datetime as dt
import random

from dockflow.operators.relocations import observed_relocations


def test_equals_a_walk_through_each_bikes_trips(spark):
    rng = random.Random(7)
    begin = dt.datetime(2023, 1, 1)
    trips = []
    for i in range(300):
        start = begin + dt.timedelta(hours=rng.randrange(0, 240, 3))
        trips.append((f"f{i % 3}", i, rng.choice("xxy") + "1", rng.choice("AB"), rng.choice("AB"), start, start + dt.timedelta(hours=rng.choice([1, 1, 30]))))
    trips += [("f9", n, *t[2:]) for n, t in enumerate(trips[:40])]  # copies in a later file
    first = {}
    for file, line, *trip in trips:
        first[tuple(trip)] = min(first.get(tuple(trip), (file, line)), (file, line))
    want, last = [], {}
    for (bike, a, b, start, end), row in sorted(first.items(), key=lambda x: (x[0][3], x[0][4], x[1])):
        if bike in last and last[bike][0] != a:
            want.append((*row, bike, last[bike][0], a, last[bike][1], start))
        last[bike] = (b, end)
    df = spark.createDataFrame(trips, "source_file string, line_no long, bike_id string, start_station string, end_station string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    assert sorted(map(tuple, observed_relocations(df).collect())) == sorted(want)
    assert want
    assert observed_relocations(df.limit(0)).count() == 0
