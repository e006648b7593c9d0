import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from searoom.functions import clock, geo, text, validity
from searoom.functions.columns import first_match
from searoom.settings import Period
from tests.builders import distance_m, collect_records, report, table


def evaluate(spark, expression, values, schema):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row["result"]
        for row in collect_records(
            spark.createDataFrame(rows, schema).select(expression.alias("result"))
        )
    ]


def test_haversine_matches_chord_formula(spark):
    cases = [
        (55.223067, 14.24373, 55.223092, 14.243683),
        (0.0, 179.9999, 0.0, -179.9999),
        (89.9999, 0.0, 89.9999, 180.0),
        (10.0, 20.0, 10.0, 20.0),
        (30.0, 0.0, -30.0, 180.0),
    ]
    actual = evaluate(
        spark, geo.haversine_m(*"abcd"), cases, "a double, b double, c double, d double"
    )
    assert actual == pytest.approx(
        [distance_m(case[:2], case[2:]) for case in cases], rel=1e-7
    )
    assert round(actual[0], 2) == 4.08


def test_haversine_returns_null_for_null_coordinate(spark):
    assert evaluate(spark, geo.haversine_m("a", 0.0, 1.0, 1.0), [None], "a double") == [
        None
    ]


def test_bearing_and_signed_angle(spark):
    targets = [(1.0, 0.0), (0.0, 1.0), (-1.0, 0.0), (0.0, -1.0)]
    assert evaluate(
        spark, geo.bearing(0.0, 0.0, "a", "b"), targets, "a double, b double"
    ) == [0, 90, 180, 270]
    turns = [(350.0, 10.0), (10.0, 350.0), (179.0, -179.0)]
    assert evaluate(spark, geo.signed_angle("a", "b"), turns, "a double, b double") == [
        20,
        -20,
        2,
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_decimal_accepts_only_finite_decimals(spark, configured, ansi):
    valid_cases = {
        " 1.5 ": 1.5,
        "+2": 2.0,
        "-.5": -0.5,
        "5.": 5.0,
        "1E-2": 0.01,
        "091": 91.0,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "1,5",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        "1 2",
        "5°",
        "9" * 10**5 + "x",
    ]
    with configured({"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(
            spark, text.parse_decimal("t"), [*valid_cases, *invalid_inputs], "t string"
        )
    assert actual == [*valid_cases.values()] + [None] * len(invalid_inputs)


def test_parse_time_is_strict_and_assumes_utc(spark):
    invalid_inputs = [
        None,
        "",
        "31/11/2021 10:00:00",
        "1/12/2021 10:00:00",
        "01/12/2021 24:00:00",
        "01/12/2021 10:00:00 UTC",
    ]
    actual = evaluate(
        spark,
        text.parse_time("t"),
        ["02/01/2021 03:04:05", *invalid_inputs],
        "t string",
    )
    assert actual == [datetime(2021, 1, 2, 3, 4, 5, tzinfo=UTC)] + [None] * len(
        invalid_inputs
    )


def test_utc_date_and_formatting_handle_dst_gap_and_pre_epoch_timestamps(spark):
    times = [
        datetime(2021, 3, 14, 2, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    ]
    assert evaluate(spark, clock.format_utc_timestamp("t"), times, "t timestamp") == [
        "2021-03-14 02:30:00",
        "1969-12-31 23:59:59",
    ]
    assert evaluate(spark, clock.utc_date("t"), times, "t timestamp") == [
        date(2021, 3, 14),
        date(1969, 12, 31),
    ]


def test_period_includes_first_and_last_second(spark):
    iso_timestamps = [
        "2021-11-30 23:59:59Z",
        "2021-12-01 00:00:00Z",
        "2021-12-31 23:59:59Z",
        "2022-01-01 00:00:00Z",
    ]
    actual = evaluate(
        spark,
        validity.in_period(Period()),
        map(datetime.fromisoformat, iso_timestamps),
        "ts timestamp",
    )
    assert actual == [False, True, True, False]


def test_is_moving_includes_bounds_and_excludes_nulls_and_nan(spark):
    valid_cases = [
        {"sog": 0.5},
        {"sog": 60.0},
        {"latitude": -90.0},
        {"longitude": 180.0},
    ]
    invalid_cases = [
        {"sog": 0.49},
        {"sog": 60.01},
        {"sog": math.nan},
        {"latitude": math.nan},
        {"longitude": None},
        {"ts": None},
    ]
    rows = [report("good", 0, **overrides) for overrides in valid_cases] + [
        report("bad", 0, **overrides) for overrides in invalid_cases
    ]
    moving_df = table(spark, [*rows, report(None, 0)]).filter(validity.is_moving())
    assert collect_records(moving_df, "mmsi") == [("good",)] * len(valid_cases)


def test_first_match_skips_null_conditions(spark):
    expression = first_match([(col("n") > 1, "many"), (col("n") > 0, "one")], "none")
    assert evaluate(spark, expression, [2, 1, 0, None], "n int") == [
        "many",
        "one",
        "none",
        "none",
    ]
