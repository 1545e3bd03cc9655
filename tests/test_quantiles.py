"""Exact weighted medians and percentiles: the distributed path equals the single-task aggregate and NumPy."""

import numpy as np
import pytest

from dockflow.operators.quantiles import distributed_weighted_median, weighted_median


def _table(rng):
    rows = []
    # One hot group holding most rows, with many distinct jittered values.
    for v in rng.normal(41.9, 0.01, 5000):
        rows.append(("hot", "lat", float(round(v, 5)), int(rng.integers(1, 4))))
    # Small groups: one row, two rows (even total), repeated values, a null value.
    rows += [("one", "lat", 1.5, 1), ("two", "lat", 1.0, 1), ("two", "lat", 4.0, 1),
             ("rep", "lon", 2.0, 2), ("rep", "lon", 2.0, 1), ("rep", "lon", -7.0, 3),
             ("nul", "lon", None, 5), ("nul", "lon", 3.25, 2), ("big", "lon", 9.0, 10 ** 6)]
    for g in range(40):
        for v in rng.integers(-50, 50, int(rng.integers(1, 30))):
            rows.append((f"g{g:02d}", "lon", float(v), int(rng.integers(1, 5))))
    return rows


def _numpy_medians(rows):
    groups = {}
    for station, axis, value, freq in rows:
        if value is not None:
            groups.setdefault((station, axis), []).extend([value] * min(freq, 10 ** 6))
    return {k: float(np.median(v)) for k, v in groups.items()}


def test_distributed_median_matches_numpy_and_percentile(spark):
    rows = _table(np.random.default_rng(3))
    df = spark.createDataFrame(rows, "station string, axis string, value double, freq long").repartition(5)
    want = _numpy_medians(rows)
    dist = {(r.station, r.axis): r.median
            for r in distributed_weighted_median(df, ["station", "axis"]).collect()}
    fast = {(r.station, r.axis): r.median
            for r in weighted_median(df, ["station", "axis"]).collect()}
    assert set(dist) == set(want) == set(fast)
    for k in want:
        assert abs(dist[k] - want[k]) <= 1e-12 * max(1.0, abs(want[k])), k
        assert abs(fast[k] - dist[k]) <= 1e-12 * max(1.0, abs(want[k])), k


def test_bound_selects_distributed_path(spark):
    rows = _table(np.random.default_rng(4))
    df = spark.createDataFrame(rows, "station string, axis string, value double, freq long")
    small_bound = {(r.station, r.axis): r.median
                   for r in weighted_median(df, ["station", "axis"], max_values_per_group=10).collect()}
    assert small_bound == {(r.station, r.axis): r.median
                           for r in distributed_weighted_median(df, ["station", "axis"]).collect()}


def test_release_tables_removes_only_materialized_tables(spark):
    import os

    from dockflow.session import materialize, release_tables, storage_root

    release_tables(spark)  # start from no recorded tables
    root = storage_root(spark).replace("file:", "", 1)
    keep = os.path.join(root, "keep-me")
    os.makedirs(keep, exist_ok=True)
    df = materialize(spark.range(10), "probe")
    assert df.count() == 10
    made = [p for p in os.listdir(os.path.join(root, "tables")) if p.startswith("probe-")]
    assert len(made) == 1
    assert release_tables(spark) == 1
    assert not [p for p in os.listdir(os.path.join(root, "tables")) if p.startswith("probe-")]
    assert os.path.isdir(keep)


@pytest.mark.parametrize("p", [0.0, 0.05, 0.37, 0.98, 1.0])
def test_distributed_percentile_matches_numpy(spark, p):
    from dockflow.operators.quantiles import distributed_weighted_percentile, weighted_percentile

    rows = _table(np.random.default_rng(9))
    df = spark.createDataFrame(rows, "station string, axis string, value double, freq long").repartition(3)
    groups = {}
    for station, axis, value, freq in rows:
        if value is not None:
            groups.setdefault((station, axis), []).extend([value] * min(freq, 10 ** 6))
    got = {(r.station, r.axis): r.percentile
           for r in distributed_weighted_percentile(df, ["station", "axis"], p).collect()}
    fast = {(r.station, r.axis): r.percentile for r in weighted_percentile(df, ["station", "axis"], p).collect()}
    assert set(got) == set(groups) == set(fast)
    for k, v in groups.items():
        want = float(np.percentile(v, 100 * p))
        assert abs(got[k] - want) <= 1e-9 * max(1.0, abs(want)), k
        assert abs(fast[k] - got[k]) <= 1e-9 * max(1.0, abs(want)), k
    # No keys: one percentile over every row.
    everything = [v for vs in groups.values() for v in vs]
    whole = distributed_weighted_percentile(df, [], p).collect()
    assert len(whole) == 1
    assert abs(whole[0].percentile - float(np.percentile(everything, 100 * p))) <= 1e-9 * max(1.0, abs(whole[0].percentile))
