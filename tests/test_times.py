"""Time forms of alert time text, with literal expectations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from alertlake.functions import times

# (text, epoch ms, UTC wall clock, double)
CASES = [
    ("1526547295.987654", 1526547295987, "2018-05-17 08:54:55", 1526547295.987654),
    ("1526547295", 1526547295000, "2018-05-17 08:54:55", 1526547295.0),
    ("1526547295.999999999", 1526547296000, "2018-05-17 08:54:55", 1526547296.0),
    ("1.001", 1000, "1970-01-01 00:00:01", 1.001),
    ("-1.5", -1500, "1969-12-31 23:59:59", -1.5),
    ("1709251199.5", 1709251199500, "2024-02-29 23:59:59", 1709251199.5),
    ("  1730611800.123  ", 1730611800123, "2024-11-03 05:30:00", 1730611800.123),
    ("1.730246226e9", 1730246226000, "2024-10-29 23:57:06", 1730246226.0),
    ("1526547295.9999999999999999999999", 1526547296000, "2018-05-17 08:54:55", 1526547296.0),
    ("junk", None, None, None),
    ("", None, None, None),
    ("n/a", None, None, None),
    ("NaN", None, None, None),
    ("Infinity", None, None, None),
    ("1.5d", None, None, None),
    ("1e14", None, None, 1e14),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def forms(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    sec = times.epoch_second("t")
    out = df.select(
        "t",
        times.event_millis("t").alias("ms"),
        times.wall_clock_text(sec).alias("wall"),
        times.epoch_double("t").alias("d"),
        times.wall_clock_text(sec, "UTC+07:00").alias("z7"),
    ).collect()
    return {r["t"]: r for r in out}


@pytest.mark.parametrize("case", CASES, ids=[repr(c[0]) for c in CASES])
def test_forms(forms, case):
    text, ms, wall, d = case
    row = forms[text]
    assert row["ms"] == ms
    assert row["wall"] == wall
    assert row["d"] == d


def test_fixed_zone(forms):
    assert forms["1526547295.987654"]["z7"] == "2018-05-17 15:54:55"


def test_text_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("1730611800",), ("1730615400",)], "t string")
        sec = times.epoch_second("t")
        rows = df.select(times.wall_clock_text(sec).alias("w"),
                         times.wall_clock_text(sec, "America/New_York").alias("ny")).collect()
        assert [r["w"] for r in rows] == ["2024-11-03 05:30:00", "2024-11-03 06:30:00"]
        # Daylight saving ends: two instants show the same local text.
        assert [r["ny"] for r in rows] == ["2024-11-03 01:30:00", "2024-11-03 01:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_calendar_parts_are_true_dates(spark):
    df = spark.createDataFrame([(1730611800,)], "s bigint")
    row = df.select(*times.calendar_parts("s")).first()
    assert tuple(row) == (2024, 11, 3, 5, 30, 0)


def test_second_instant(spark):
    row = spark.createDataFrame([(1730611800,)], "s bigint").select(
        times.second_instant("s").alias("t")).first()
    assert row["t"] == dt.datetime(2024, 11, 3, 5, 30, 0)


def test_out_of_range_is_null_not_error(spark):
    df = spark.createDataFrame([("1e14",), ("-1e14",), ("253402300800",), ("253402300799",)],
                               "t string")
    rows = df.select(times.epoch_second("t").alias("s"), times.event_millis("t").alias("ms"),
                     F.col("t")).collect()
    assert [r["s"] for r in rows] == [None, None, None, 253402300799]
    assert [r["ms"] for r in rows] == [None, None, None, 253402300799000]
