"""The number and date readers agree with direct Python versions."""

import datetime
import re

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from storelens.functions.values import decimal_or_null, iso_day, review_time, truncated_long

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
                 r"([T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?")
TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})")


def py_decimal(s):
    return float(s) if s is not None and DECIMAL.fullmatch(s) else None


def py_day(s):
    m = ISO.fullmatch(s) if s is not None else None
    if not m:
        return None
    try:
        datetime.time(int(m[5] or 0), int(m[6] or 0), int(m[8] or 0))  # the time of day must exist
        return datetime.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def py_time(s):
    m = TIME.fullmatch(s) if s is not None else None
    if not m:
        return None
    try:
        return datetime.datetime(*(int(m[i]) for i in range(1, 7)))
    except ValueError:
        return None


digits = st.text(alphabet="0123456789", min_size=1, max_size=3)
numbers = st.one_of(
    st.builds(lambda a, b, s: f"{s}{a}.{b}", digits, digits, st.sampled_from(["", "+", "-"])),
    digits, st.builds(lambda a: f".{a}", digits), st.builds(lambda a: f"{a}.", digits),
    st.sampled_from(["five", "NaN", "inf", "1e3", " 4", "4 ", "", "4,5", "--1", "."]),
)
days = st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1990, 2030),
                 st.integers(0, 13), st.integers(0, 32))
suffixes = st.sampled_from(["", " 10:00:00", "T23:59:59", " 23:30:00-05:00", "T01:02:03Z", " 01:02",
                            "T01:02:03.123+0300", " 25:00:00", "x", " 10:00:00 ", "/2024"])
dates = st.one_of(st.builds(lambda d, s: d + s, days, suffixes),
                  st.sampled_from(["01/03/2024 10:00", "N/A", "2024-2-3", "20240203", ""]))

SETTINGS = dict(max_examples=80, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@settings(**SETTINGS)
@given(st.lists(numbers, min_size=1, max_size=25))
def test_decimal(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(decimal_or_null(F.col("v")).alias("d"), truncated_long(F.col("v")).alias("t")).collect()
    for v, row in zip(values, got):
        assert row["d"] == py_decimal(v)
        assert row["t"] == (None if py_decimal(v) is None else int(py_decimal(v)))


@settings(**SETTINGS)
@given(st.lists(dates, min_size=1, max_size=25))
def test_iso_day_and_review_time(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(iso_day(F.col("v")).alias("d"), review_time(F.col("v")).alias("t")).collect()
    for v, row in zip(values, got):
        assert row["d"] == py_day(v), v
        assert row["t"] == py_time(v), v
