"""Column functions agree with plain-Python versions on generated values."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.columns import (
    AGE_BAND_EDGES,
    AGE_BAND_LABELS,
    age_band,
    age_years,
    date_from_millis,
    event_time_from_millis,
    window_start,
)

EPOCH = dt.datetime(1970, 1, 1)
MS = st.integers(min_value=-2_000_000_000_000, max_value=4_000_000_000_000)


def _floor_seconds(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=ms // 1000)


def _band(age):
    if age is None or age < AGE_BAND_EDGES[0]:
        return AGE_BAND_LABELS[0]
    for upper, label in zip(AGE_BAND_EDGES[1:], AGE_BAND_LABELS[1:-1]):
        if age < upper:
            return label
    return AGE_BAND_LABELS[-1]


@settings(max_examples=4, deadline=None)
@given(st.lists(MS, min_size=1, max_size=300))
def test_event_time_and_dates_match_floor_division(spark, values):
    df = spark.createDataFrame([(str(v), v) for v in values], "t string, ms long")
    rows = df.select(
        event_time_from_millis("t").alias("et"), date_from_millis("ms").alias("d"), "ms"
    ).collect()
    for r in rows:
        assert r["et"] == _floor_seconds(r["ms"])
        assert r["d"] == (EPOCH + dt.timedelta(days=r["ms"] // 86_400_000)).date()


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=120)), min_size=1, max_size=200))
def test_age_bands_match_the_edge_list(spark, ages):
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r[0] for r in df.select(age_band("age")).collect()]
    assert got == [_band(a) for a in ages]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(1900, 1, 1), dt.date(2030, 12, 31)),
                          st.dates(dt.date(1990, 1, 1), dt.date(2040, 12, 31))), min_size=1, max_size=200))
def test_age_is_days_over_365_25_rounded_down(spark, pairs):
    df = spark.createDataFrame(pairs, "birth date, today date")
    got = [r[0] for r in df.select(age_years("birth", F.col("today"))).collect()]
    assert got == [math.floor((t - b).days / 365.25) for b, t in pairs]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=3_000_000_000), min_size=1, max_size=200))
def test_window_start_is_epoch_aligned(spark, seconds):
    df = spark.createDataFrame([(EPOCH + dt.timedelta(seconds=s),) for s in seconds], "ts timestamp_ntz")
    got = [r[0] for r in df.select(window_start(F.col("ts").cast("timestamp"), 300)).collect()]
    assert got == [EPOCH + dt.timedelta(seconds=s - s % 300) for s in seconds]
