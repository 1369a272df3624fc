"""Example-based tests for distances, round ids and strict type conversions."""

from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbline.functions.clock import ntz_to_micros, micros_to_ntz, round_id
from curbline.functions.geo import checked_distance_mm
from curbline.functions.text import format_value, parse_value, trimmed
from curbline.operators.box_tree import haversine_mm
from tests.comparing import assert_same_rows
from tests.conftest import session_settings
from tests.samples import table


def test_distances(spark):
    examples = [
        (40.72, -73.99, 40.72, -73.99, 0),
        (40.72, -73.99, 40.721, -73.99, 111_195),
        (40.730610, -73.935242, 40.72, -73.99, 4_762_822),
        (0.0, 179.999, 0.0, -179.999, 222_390),
        (89.999, 0.0, 89.999, 180.0, 222_390),
        (0.0, 0.0, 0.0, 180.0, 20_015_114_442),
        (90.1, 0.0, 0.0, 0.0, None),
        (0.0, 0.0, 0.0, float("nan"), None),
        (0.0, None, 0.0, 0.0, None),
    ]
    pairs_df = table(spark, examples, "a double, b double, c double, d double")
    assert_same_rows(pairs_df.select("*", checked_distance_mm(*"abcd")), examples)
    assert_same_rows(pairs_df.select("*", checked_distance_mm(*"cdab")), examples)


def test_antipodal_distance_is_half_circumference_at_every_latitude(spark):
    pairs = [(step / 4, 10.0, -step / 4, -170.0) for step in range(361)]
    pairs_df = table(spark, pairs, "a double, b double, c double, d double")
    assert_same_rows(
        pairs_df.select(checked_distance_mm(*"abcd")).distinct(), [(20_015_114_442,)]
    )
    assert set(haversine_mm(*np.array(pairs).T)) == {20_015_114_442}


def test_round_ids_are_epoch_aligned_and_floored(spark):
    examples = [(-2_000_001, -2), (-1, -1), (0, 0), (1_999_999, 0), (2_000_000, 1)]
    timestamps_df = table(spark, examples, "micros long").withColumn(
        "ts", F.timestamp_micros("micros")
    )
    assert_same_rows(timestamps_df.select("micros", round_id()), examples)


def test_ntz_conversions_ignore_session_time_zone(spark):
    dst_gap_ts = datetime(2023, 3, 12, 2, 30)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        ntz_df = table(spark, [(dst_gap_ts,)], "reading timestamp_ntz")
        round_trip_df = ntz_df.select(
            ntz_to_micros("reading"), micros_to_ntz(ntz_to_micros("reading"))
        )
        assert_same_rows(round_trip_df, [(1_678_588_200_000_000, dst_gap_ts)])


# The unparseable values are synthetic test data.
@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        ("int", {" +07\r\n": 7, "-1": -1}, ["", "1.0", "2147483648", "٣"]),
        (
            "double",
            {"-.5": -0.5, "4.": 4.0},
            [".", "1e3", "NaN", "1d", "9" * 400, "\u00a01"],
        ),
        (
            "decimal(10,2)",
            {"0.005": Decimal("0.01"), "-2.675": Decimal("-2.68")},
            ["99999999.995"],
        ),
        (
            "timestamp_ntz",
            {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)},
            [
                "2023-02-29 00:00:00",
                "2023-01-01 24:00:00",
                "2023-01-01",
                "2023-01-01T00:00:00",
            ],
        ),
    ],
)
def test_strict_parsing(spark, data_type, readable, unreadable):
    examples = list((readable | dict.fromkeys(unreadable)).items())
    text_df = table(spark, examples, "text string")
    assert_same_rows(
        text_df.select("text", parse_value(trimmed("text"), data_type)), examples
    )


def test_doubles_round_trip_without_scientific_notation(spark):
    numbers = [
        (n,)
        for n in (0.0, -1e-7, 1.2345e-5, 1e7, -123456789.125, 1e300, 5e-324, 0.1 + 0.2)
    ]
    formatted = format_value(F.col("number"), "double")
    round_trip_df = table(spark, numbers, "number double").select(
        parse_value(formatted, "double")
    )
    assert_same_rows(round_trip_df, numbers)
