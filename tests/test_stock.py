"""Midnight stock against a replay of each day's events; the trips are made up for the test."""

import datetime as dt
import random
from collections import defaultdict

from dockflow.operators.stock import midnight_stock_targets, overnight_stock_range


def test_equals_a_replay_of_every_day(spark):
    rng = random.Random(1)
    begin = dt.datetime(2023, 1, 1)
    trips = []
    for _ in range(400):
        start = begin + dt.timedelta(minutes=rng.randrange(0, 3 * 1440, 30))
        trips.append((rng.choice("AAB") + "1", rng.choice("ABC") + "1", start, start + dt.timedelta(minutes=rng.choice([-30, 0, 30, 600]))))
    clean = spark.createDataFrame(trips, "start_station string, end_station string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    capacity = spark.createDataFrame([("A1", 30), (" A1", 40), ("B1", None), (None, 5)], "station string, docks bigint")
    events = defaultdict(lambda: defaultdict(int))
    for a, b, start, end in trips:
        events[a, start.date()][start] -= 1
        events[b, end.date()][end] += 1
    want = set()
    for (station, day), changes in events.items():
        level, low, high = 0, 0, 0
        for at in sorted(changes):
            level += changes[at]
            low, high = min(low, level), max(high, level)
        docks = 40 if station == "A1" else None
        room = None if docks is None else docks - high
        want.add((station, day, level, -low, high, docks, room, None if room is None else -low <= room))
    got = overnight_stock_range(clean, capacity).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert sum(r.net for r in got) == 0


def test_midnight_targets_equal_trying_every_stock(spark):
    rng = random.Random(5)
    begin = dt.datetime(2023, 1, 5)  # a Thursday
    docks = {"A1": 3, "B1": 0, "C1": 6, "D1": None, "E1": -2, "F1": 40}
    trips = []
    for _ in range(900):
        start = begin + dt.timedelta(minutes=rng.randrange(0, 5 * 1440, 20))
        trips.append((rng.choice("AABCDEF") + "1", rng.choice("ABCCDEF") + "1", start, start + dt.timedelta(minutes=rng.choice([-20, 0, 20, 600]))))
    clean = spark.createDataFrame(trips, "start_station string, end_station string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    days = defaultdict(list)
    for a, b, start, end in trips:
        days[a, start.date()].append((start, 1))
        days[b, end.date()].append((end, 0))
    kinds = defaultdict(list)
    for (station, day), events in days.items():
        kinds[station, int(day.weekday() >= 5)].append([is_start for _, is_start in sorted(events)])
    want = set()
    for (station, weekend), found in kinds.items():
        room = docks[station]
        if room is None or room < 0:
            continue
        tried = []
        for stock in range(room + 1):
            failed = [0, 0]
            for events in found:
                level = stock
                for is_start in events:
                    if level == (0 if is_start else room):
                        failed[is_start] += 1
                    else:
                        level += -1 if is_start else 1
            tried.append((sum(failed), stock, failed[1], failed[0]))
        want.add((station, weekend, room, len(found), *min(tried)[1:]))
    got = midnight_stock_targets(clean, spark.createDataFrame(list(docks.items()), "station string, docks bigint")).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert midnight_stock_targets(clean.limit(0), spark.createDataFrame([], "station string, docks bigint")).count() == 0
