from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from laurelmart.functions import times
from tests.support import NOON, create_df


def applied(spark, column_fn, inputs, data_type="string"):
    """Apply ``column_fn`` to the inputs and return a dict mapping each input to its result."""
    result_df = create_df(
        spark, f"x {data_type}", [(value,) for value in inputs]
    ).select("x", column_fn(F.col("x")).alias("y"))
    return {row["x"]: row["y"] for row in result_df.toArrow().to_pylist()}


def test_elapsed_seconds_rounds_half_to_even(spark):
    seconds_by_micros = {
        505_000: "0.50",
        505_001: "0.51",
        515_000: "0.52",
        -15_000: "-0.02",
        60 * 86_400 * 10**6: "5184000.00",
    }
    expected = {
        NOON + timedelta(microseconds=micros): Decimal(seconds)
        for micros, seconds in seconds_by_micros.items()
    }
    actual = applied(
        spark,
        lambda end: times.elapsed_seconds(times.timestamp_ntz_literal(NOON), end),
        expected,
        "timestamp_ntz",
    )
    assert actual == expected


def test_hour_start_and_time_bucket_ignore_dst(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 59, 59, 999999)
    assert applied(spark, times.hour_start, [dst_gap_time], "timestamp_ntz") == {
        dst_gap_time: datetime(2024, 3, 10, 2)
    }
    buckets = {
        datetime(1969, 12, 31, 23, 59, 59, 999999): -1,
        datetime(1970, 1, 1): 0,
        datetime(1970, 1, 1, 1): 1,
    }
    assert (
        applied(
            spark,
            lambda ts: times.time_bucket(ts, timedelta(hours=1)),
            buckets,
            "timestamp_ntz",
        )
        == buckets
    )
