import math

import pytest
from pyspark.sql import functions as F

from dockflow.functions.ids import canonical_station_id, is_missing, MISSING_TOKENS
from dockflow.functions.mathfn import log_gamma
from dockflow.functions.times import lenient_timestamp, iso_timestamp


def test_canonical_ids(spark):
    cases = [("4781.1", "4781.10"), ("4781.10", "4781.10"), ("007", "7.00"), ("1e3", "1000.00"),
             (" 72 ", "72.00"), ("\tRV00003 ", "RV00003"), ("MK00036", "MK00036"), ("hb101", "hb101"),
             ("12D", "12D"), (".5", "0.50"), ("", "")]
    df = spark.createDataFrame([(a,) for a, _ in cases], "raw string")
    got = df.select(canonical_station_id(F.col("raw")).alias("c"),
                    canonical_station_id(canonical_station_id(F.col("raw"))).alias("cc")).collect()
    assert [r.c for r in got] == [c for _, c in cases]
    assert all(r.c == r.cc for r in got)  # idempotent


def test_missing_tokens_are_exact(spark):
    rows = [(t,) for t in MISSING_TOKENS] + [(" NULL",), ("x",), (None,)]
    got = spark.createDataFrame(rows, "v string").select(is_missing(F.col("v")).alias("m")).collect()
    assert [r.m for r in got] == [True] * len(MISSING_TOKENS) + [False, False, True]


def test_time_layouts(spark):
    rows = [("2023-01-10 09:10:28.771",), ("2023-01-10T09:10:28",), ("1/5/2023 7:03",),
            ("12/31/2022 23:59:59.5",), ("0000-00-00 00:00:00",), ("NULL",), ("2023-02-30 10:00:00",)]
    got = spark.createDataFrame(rows, "s string").select(
        iso_timestamp(F.col("s")).alias("iso"), lenient_timestamp(F.col("s")).alias("len")).collect()
    assert got[0].iso is not None and got[0].iso.microsecond == 771000
    assert got[1].iso is not None
    assert got[2].iso is None and str(got[2].len) == "2023-01-05 07:03:00"
    assert str(got[3].len) == "2022-12-31 23:59:59.500000"
    assert all(r.iso is None and r.len is None for r in got[4:])


@pytest.mark.parametrize("x", [0.001, 0.5, 1.0, 2.5, 7.0, 150.3, 1e5 + 0.001])
def test_log_gamma(spark, x):
    got = spark.range(1).select(log_gamma(F.lit(x)).alias("v")).first().v
    assert got == pytest.approx(math.lgamma(x), rel=1e-11, abs=1e-11)


def _month_first_by_hand(text):
    """Python's own reading of ``M/d/yyyy H:mm[:ss[.f]]``, or None."""
    import datetime
    import re
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:[.]([0-9]+))?)?", text)
    if not m:
        return None
    mo, d, y, h, mi = (int(g) for g in m.groups()[:5])
    s = int(m.group(6) or 0)
    frac = m.group(7) or ""
    try:
        return datetime.datetime(y, mo, d, h, mi, s, int((frac + "000000")[:6]))
    except ValueError:
        return None


def test_month_first_parse_matches_python(spark):
    import random
    rng = random.Random(7)
    texts = []
    for _ in range(3000):
        mo, d, h, mi = rng.randint(0, 13), rng.randint(0, 32), rng.randint(0, 25), rng.randint(0, 61)
        pad = rng.random() < 0.3
        t = f"{mo:02d}/{d:02d}" if pad else f"{mo}/{d}"
        t += f"/{rng.randint(1999, 2025)} {h}:{mi:02d}"
        if rng.random() < 0.6:
            t += f":{rng.randint(0, 61):02d}"
            if rng.random() < 0.3:
                t += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 6)))
        texts.append(t)
    texts += ["3/5/2023 7:5", "3/5/23 7:05", "3/5/2023  7:05", "2/29/2024 0:00", "2/29/2023 0:00"]
    got = spark.createDataFrame([(t,) for t in texts], "s string").select(
        "s", lenient_timestamp(F.col("s")).alias("ts")).collect()
    for r in got:
        assert r.ts == _month_first_by_hand(r.s), r.s
