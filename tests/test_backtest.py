"""The backtest against a replay of every day with the law summed term by term; the counts are made up for the test."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from dockflow.operators.backtest import net_flow_backtest, net_flow_bounds


def count_probability(k, shape, rate):
    return math.exp(math.lgamma(k + shape) - math.lgamma(k + 1) - math.lgamma(shape) + shape * math.log(rate / (rate + 1)) - k * math.log(rate + 1))


def bounds(shape_arr, shape_dep, rate, most=60):
    arr, dep = ([count_probability(k, s, rate) for k in range(most)] for s in (shape_arr, shape_dep))
    law = defaultdict(float)
    for a, p in enumerate(arr):
        for d, q in enumerate(dep):
            law[a - d] += p * q
    found, total = [], 0.0
    for net in sorted(law):
        total += law[net]
        if len(found) < 1 and total >= 0.05 or len(found) == 1 and total >= 0.95:
            found.append(net)
        if len(found) == 1 and total >= 0.95:
            found.append(net)
    return tuple(found)


@pytest.mark.parametrize("shape_arr, shape_dep, rate", [(0.001, 0.001, 30.001), (90.001, 0.001, 31.001), (200.001, 320.001, 40.001), (5.001, 7.001, 1.001)])
def test_bounds_equal_the_summed_law(shape_arr, shape_dep, rate):
    assert net_flow_bounds(shape_arr, shape_dep, rate) == bounds(shape_arr, shape_dep, rate)


def test_busy_station_has_a_wide_interval():
    lo, hi = net_flow_bounds(40_000_000.001, 40_000_000.001, 400.001)
    assert lo == -hi and hi == pytest.approx(1.645 * math.sqrt(200_000 * (1 + 1 / 400)), rel=0.01)


def test_equals_a_replay_from_earlier_days(spark):
    rng = random.Random(2)
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(150)]
    rows = [(s, d, rng.randrange(6), rng.randrange(4 + 3 * (s == "A"))) for s in "ABC" for d in days if rng.random() < 0.7 and (s != "C" or d.month > 3)]
    rows = [r for r in rows if not (r[0] == "B" and r[1].month == 3)]  # a month without rows
    want = defaultdict(list)
    for station, day, arr, dep in rows:
        past = sorted((d, a, b) for s, d, a, b in rows if s == station and d < day.replace(day=1))
        if len(past) < 30:
            continue
        s_arr, s_dep, rate, net = sum(p[1] for p in past), sum(p[2] for p in past), len(past) + 0.001, arr - dep
        lo, hi = bounds(s_arr + 0.001, s_dep + 0.001, rate)
        want[day.replace(day=1)].append((abs(net - (s_arr - s_dep) / rate), abs(net - (past[-1][1] - past[-1][2])), abs(net), lo <= net <= hi))
    panel = spark.createDataFrame([*rows, ("A", None, 1, 1)], "station string, day date, arrivals long, departures long")
    got = {r.month: r for r in net_flow_backtest(panel).collect()}
    assert set(got) == set(want) and len(want) >= 3
    for month, tests in want.items():
        assert got[month].n_tests == len(tests)
        assert tuple(got[month])[2:] == pytest.approx([sum(t[i] for t in tests) / len(tests) for i in range(4)])
    early = net_flow_backtest(panel.where("day < '2023-05-01'")).collect()
    assert {r.month: r for r in early} == {m: r for m, r in got.items() if m < dt.date(2023, 5, 1)}
    assert net_flow_backtest(panel.limit(0)).count() == 0
