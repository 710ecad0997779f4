"""Tests for column expressions, using Python's parsing and formatting as the reference."""

import csv
import math
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.functions import clock, geo, numbers, points, sketches, text
from tests.support import make_df_from_columns, plain_values

VALUE_COLUMN = "value"


def evaluate(spark, column_fn, values, arrow_type=None):
    df = make_df_from_columns(spark, value=pa.array(values, arrow_type))
    result = df.select(column_fn(F.col(VALUE_COLUMN))).toArrow().column(0)
    return plain_values(result)


def assert_evaluates_to(spark, column_fn, expected: dict, arrow_type=None):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, list(expected), arrow_type)))
        == expected
    )


def test_read_integer_accepts_only_signed_32_bit_ascii_integers(spark):
    valid = {
        "7": 7,
        "+7": 7,
        "-007": -7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = ["", "+", "7.0", "1e2", "2147483648", "7\n", "\t7", "\u0667", "7L", None]
    assert_evaluates_to(
        spark, numbers.read_integer, valid | dict.fromkeys([*invalid, " 7", "7 "])
    )
    padded = valid | {"  7 ": 7} | dict.fromkeys(invalid)
    assert_evaluates_to(
        spark, lambda value: numbers.read_integer(value, padded=True), padded
    )


def test_read_number_accepts_fraction_exponent_and_padding(spark):
    valid = {
        " 1.5 ": 1.5,
        "1.": 1.0,
        "-.5": -0.5,
        "+4.2E-4": 4.2e-4,
        "-Infinity": -math.inf,
    }
    invalid = [
        "",
        ".",
        "1e",
        "1d",
        "inf",
        "nan",
        "0x10",
        "1.5N",
        "\t1",
        "1 2",
        "1\n",
        None,
    ]
    assert_evaluates_to(spark, numbers.read_number, valid | dict.fromkeys(invalid))
    assert math.isnan(evaluate(spark, numbers.read_number, ["NaN"])[0])


def test_format_fixed_point_rounds_half_away_from_zero_without_exponent(spark):
    expected = {
        1.0000005: "1.000001",
        -1.0000005: "-1.000001",
        1e-7: "0.000000",
        0.0: "0.000000",
    }
    expected |= {1234567.5: "1234567.500000", 1e22: f"1{'0' * 22}.000000"}
    expected |= dict.fromkeys([None, math.inf, -math.inf, math.nan])
    assert_evaluates_to(
        spark, lambda value: numbers.format_fixed_point(value, 6), expected
    )


def format_shortest_double(number: float) -> str:
    if not math.isfinite(number):
        return repr(number).replace("nan", "NaN").replace("inf", "Infinity")
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return repr(number)
    mantissa, exponent = f"{Decimal(repr(number)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def test_shortest_text_uses_shortest_round_trip_representation(spark):
    rng = Random(1)
    values = [
        0.0,
        -0.0,
        12.5,
        0.001,
        0.00099,
        9999999.0,
        1e7,
        2e23,
        1e23,
        math.nan,
        -math.inf,
    ]
    values += [
        2.82879384806159e17,
        *(round(rng.uniform(-180, 180), 6) for _ in range(2000)),
    ]
    values += [
        float(f"{rng.randrange(10**12)}e{rng.randint(-30, 30)}") for _ in range(2000)
    ]
    assert evaluate(spark, numbers.shortest_text, values) == [
        format_shortest_double(value) for value in values
    ]


def test_record_parsing_matches_csv_module(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a, "', repeat=length)
    ]
    lines.append('1,"' + 'long ""field"", ' * 5000 + '",2')
    expected = [next(csv.reader([line])) for line in lines]
    assert evaluate(spark, text.split_record, lines) == expected
    assert evaluate(spark, text.unquote_record, [*lines, ""]) == [
        *map(",".join, expected),
        "",
    ]


def test_only_valid_utf8_is_decoded(spark):
    # Synthetic invalid UTF-8: a truncated sequence, an overlong encoding and a lone surrogate.
    invalid = [b"caf\xc3", b"\xc0\xaf", b"\xed\xa0\x80", None]
    valid = {b"": "", b" caf\xc3\xa9 ": " caf\u00e9 "}
    assert_evaluates_to(spark, text.decode_utf8, valid | dict.fromkeys(invalid))


def test_timestamps_are_parsed_as_utc_in_any_session_timezone(strained):
    send_times = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29 23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500000),
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01",
        "0000-01-01 00:00:00",
    ]
    assert_evaluates_to(
        strained, clock.read_send_time, send_times | dict.fromkeys(invalid)
    )

    device_times = {
        "2024-01-05T10:00:00.250+05:30": datetime(2024, 1, 5, 4, 30, 0, 250000)
    }
    assert_evaluates_to(
        strained, clock.read_device_time, device_times | {"2024-01-05T10:00:00Z": None}
    )
    lenient = device_times | {
        "2024-01-05T10:00:00Z": datetime(2024, 1, 5, 10),
        "2024-01-05T10:00:00": None,
    }
    assert_evaluates_to(
        strained,
        lambda value: clock.read_device_time(value, require_millis=False),
        lenient,
    )


def test_timestamps_are_formatted_and_truncated_as_utc_in_any_session_timezone(
    strained,
):
    # The first falls in the session time zone's DST gap; the second is before the Unix epoch.
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 5, 999999),
        datetime(1969, 12, 31, 23, 59, 51, 40),
    ]
    expected = {
        clock.send_time_text: [
            "2024-03-10 02:30:05.999999",
            "1969-12-31 23:59:51.000040",
        ],
        clock.iso_text: ["2024-03-10T02:30:05Z", "1969-12-31T23:59:51Z"],
        clock.utc_date: [date(2024, 3, 10), date(1969, 12, 31)],
        clock.utc_hour: [2, 23],
        clock.utc_weekday: [7, 3],
        lambda timestamp: clock.floor_time(timestamp, 10): [
            datetime(2024, 3, 10, 2, 30),
            datetime(1969, 12, 31, 23, 59, 50),
        ],
    }
    for column_fn, values in expected.items():
        assert (
            evaluate(strained, column_fn, timestamps, pa.timestamp("us", "UTC"))
            == values
        )


def test_haversine_distance_handles_antimeridian_and_antipodes(spark):
    def distance_to(longitude):
        return geo.haversine_distance_m(F.lit(0.0), F.lit(179.5), F.lit(0.0), longitude)

    meters_per_degree = geo.EARTH_RADIUS_M * math.pi / 180
    actual = evaluate(spark, distance_to, [179.5, -179.5, -0.5, None])
    assert actual == pytest.approx(
        [0, meters_per_degree, 180 * meters_per_degree, None]
    )


def test_tags_are_escaped_sorted_and_omitted_when_empty(spark):
    expected = {
        "a b,c=d": r"m,place=a\ b\,c\=d,user=1",
        "t\tr\rn\n": r"m,place=t\tr\rn\n,user=1",
        'o\\"x': 'm,place=o\\"x,user=1',
        "": "m,user=1",
        None: "m,user=1",
    }
    assert_evaluates_to(
        spark,
        lambda value: points.series_key("m", {"user": F.lit(1), "place": value}),
        expected,
    )


def test_trailing_backslash_in_guarded_tag_does_not_escape_separator(spark):
    def build_series_key(place):
        return points.series_key("m", {"place": place, "user": F.lit(1)}, guarded=True)

    assert_evaluates_to(
        spark,
        build_series_key,
        {"pier\\": r"m,place=pier\ ,user=1", r"a\b": r"m,place=a\b,user=1"},
    )


def test_line_protocol_requires_finite_field(spark):
    def build_line(_):
        timestamp = F.timestamp_seconds(F.lit(2))
        return points.to_line_protocol(
            F.lit("m"), [points.float_field(VALUE_COLUMN)], timestamp
        )

    assert_evaluates_to(
        spark, build_line, {1.5: "m value=1.5 2000000000", math.inf: None, None: None}
    )
    assert_evaluates_to(
        spark, lambda _: points.integer_field(VALUE_COLUMN), {3: "value=3i"}
    )


@pytest.mark.parametrize("relative_error", [0.05, 0.005])
def test_distinct_estimates_stay_within_requested_relative_error(spark, relative_error):
    df = spark.range(2_000_000).withColumn("group", F.col("id") % 40)
    estimates_df = df.groupBy("group").agg(
        sketches.estimate_distinct("id", relative_error)
    )
    errors = [estimate / 50_000 - 1 for _, estimate in estimates_df.collect()]
    assert (
        math.sqrt(sum(error**2 for error in errors) / len(errors))
        < 1.2 * relative_error
    )


def test_distinct_estimates_ignore_row_order_and_duplicates(spark):
    ordered_df = spark.range(0, 250_000, 1, 1).selectExpr(
        "id", "floor(sqrt(id)) AS group"
    )
    shuffled_df = ordered_df.union(ordered_df.filter("id % 3 = 0")).repartition(7, "id")
    ordered_estimates, shuffled_estimates = (
        sorted(df.groupBy("group").agg(sketches.estimate_distinct("id")).collect())
        for df in (ordered_df, shuffled_df)
    )
    assert ordered_estimates == shuffled_estimates


def test_distinct_estimates_count_empty_strings_but_not_nulls(spark):
    df = make_df_from_columns(spark, value=["", "", None, "a"])
    assert df.agg(sketches.estimate_distinct(VALUE_COLUMN)).first()[0] == 2
    with pytest.raises(ValueError, match="relative_error"):
        sketches.estimate_distinct(VALUE_COLUMN, 0)
