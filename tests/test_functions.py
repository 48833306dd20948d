from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywatch.functions import formats, numbers, times
from tallywatch.session import overridden
from tests.support import at, make_df


def apply(spark, column_fn, values, data_type="double"):
    df = make_df(spark, [(value,) for value in values], {"x": data_type})
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def test_rounding_matches_numpy(spark):
    values = [
        0.125,
        0.225,
        1.015,
        2.675,
        -0.005,
        1e15 + 0.125,
        *np.arange(0, 1, 0.005).tolist(),
    ]
    rounded = apply(spark, lambda x: numbers.round_half_even(x, 2), values)
    assert rounded == np.round(values, 2).tolist()


def test_division_by_zero_returns_null(spark):
    for ratio_fn in (numbers.ctr, numbers.pct_change, numbers.abs_deviation):
        assert apply(spark, lambda x: ratio_fn(F.lit(3.0), x), [0.0, None]) == [
            None,
            None,
        ]


def test_formatting_keeps_at_least_one_decimal_and_normalizes_negative_zero(spark):
    values = [-1020.254, 4.5, 100.0, -0.001, None]
    assert apply(spark, lambda x: formats.format_thousands(x, 2, "%"), values) == [
        "-1,020.25%",
        "4.5%",
        "100.0%",
        "0.0%",
        "n/a",
    ]
    assert apply(spark, lambda x: formats.format_plain(x, 2), [1234.5]) == ["1234.5"]


def test_integer_and_fixed_point_formatting(spark):
    assert apply(spark, formats.format_thousands, [0, 2**53 + 1], "bigint") == [
        "0",
        "9,007,199,254,740,993",
    ]
    assert apply(spark, formats.format_fixed, [1234.0, 0.125]) == ["1234.00", "0.12"]
    percentages = apply(
        spark, lambda x: formats.format_fixed(x, percent=True), [29 / 11, None]
    )
    assert percentages == ["263.64%", "n/a"]


def test_long_dates_have_no_leading_zero(spark):
    assert apply(spark, formats.format_long_date, [date(2024, 3, 5)], "date") == [
        "5 March 2024"
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_functions_ignore_session_time_zone(spark, zone):
    """In New York, the first timestamp falls in the DST gap and the second in the DST overlap."""
    timestamps = [
        at("03-10 02:44:59.999999"),
        at("11-03 01:30"),
        datetime(1969, 12, 31, 23, 59),
    ]
    bucket_starts = [
        at("03-10 02:30"),
        at("11-03 01:30"),
        datetime(1969, 12, 31, 23, 45),
    ]

    def apply_to_timestamps(column_fn):
        return apply(spark, column_fn, timestamps, "timestamp_ntz")

    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            apply_to_timestamps(times.bucket_start)
            == bucket_starts
            == list(map(times.floor_moment, timestamps))
        )
        assert apply_to_timestamps(times.hour_minute) == ["02:44", "01:30", "23:59"]
        assert apply_to_timestamps(times.to_day) == [ts.date() for ts in timestamps]
        assert apply_to_timestamps(times.week_start)[0] == date(2024, 3, 4)
        elapsed_seconds = apply_to_timestamps(
            lambda x: times.seconds_between(times.timestamp_literal(at("03-10")), x)
        )
        assert elapsed_seconds == [
            (ts - at("03-10")).total_seconds() for ts in timestamps
        ]
        sequences = apply_to_timestamps(
            lambda x: times.bucket_sequence(
                times.timestamp_literal(at("03-10 01:45")), x
            )
        )
        assert sequences[0] == [
            at(f"03-10 {hm}") for hm in ("01:45", "02:00", "02:15", "02:30")
        ]
