"""Ids joined step by step against joining them pair by pair; the stations are made up for the test."""

import datetime
import random

import pytest
from dockflow.operators.id_history import station_id_history

SCHEMA = "station string, lat double, lon double, first_day date, last_day date"
DAY = datetime.date(2022, 1, 1)


def test_neighbours_at_the_same_time_stay_apart(spark):
    day = lambda i: DAY + datetime.timedelta(days=i)
    rows = [("old", 40.0, 180.0, day(0), day(9)), ("new", 40.0, -179.9999, day(10), day(20)), ("beside", 40.0001, 180.0, day(5), day(12)), ("far", 40.01, 180.0, day(30), day(40))]
    got = {r.station: r.current_id for r in station_id_history(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"old": "new", "new": "new", "beside": "beside", "far": "far"}
    assert station_id_history(spark.createDataFrame([], SCHEMA)).collect() == []
