"""Edge-case tests for scalar column functions."""

from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from starmart.functions import dates, missing, numbers, text, zips
from starmart.schemas import BIGINT, INT
from tests.builders import NBSP, make_df


def evaluate(spark, function, values, data_type="string") -> list:
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_maps(spark, function, expected: dict, data_type="string") -> None:
    assert (
        dict(zip(expected, evaluate(spark, function, expected, data_type))) == expected
    )


def test_zip_from_int_restores_leading_zeros(spark):
    expected = {
        501: "00501",
        12345: "12345",
        123456: "123456",
        -12: "-0012",
        None: None,
    }
    assert_maps(spark, zips.zip_from_int, expected, "int")


def test_repair_zip_truncates_before_padding(spark):
    repairable = dict.fromkeys(
        [" 02134 ", "02134-1234", "2134", f"{NBSP}2134\t", "2134 "], "02134"
    )
    unrepairable = {"2134-1234": "2134-", "-9999": "-9999", "": "00000", None: None}
    assert_maps(spark, zips.repair_zip, repairable | unrepairable)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(f"0019+-:/ \t{NBSP}\N{EM SPACE}\N{SUN WITH FACE}", max_size=8),
        min_size=40,
    )
)
def test_zip_repair_matches_python_string_methods(spark, values):
    assert evaluate(spark, zips.zero_fill, values) == [
        value.zfill(5) for value in values
    ]
    assert evaluate(spark, zips.repair_zip, values) == [
        v.strip()[:5].zfill(5) for v in values
    ]


def test_has_length_counts_code_points_not_digits(spark):
    expected = {
        "abcde": True,
        "1234": False,
        "\N{SUN WITH FACE}" * 5: True,
        None: False,
    }
    assert_maps(spark, zips.has_length, expected)


def test_parse_measure_accepts_only_plain_decimals(either_mode_spark):
    invalid = [
        ".",
        "",
        "1,250",
        "1e3",
        "NaN",
        "1d",
        "+1",
        "1.",
        ".5",
        "1\n",
        "\t1",
        "٣",
        None,
    ]
    expected = {"12.5": 12.5, " -3 ": -3.0, "007": 7.0} | dict.fromkeys(invalid)
    assert_maps(either_mode_spark, numbers.parse_measure, expected)


def test_integer_parsing_returns_null_for_fractions_and_overflow(either_mode_spark):
    as_int = {" 12 ": 12, "12.0 ": 12, "12.5": None, "3000000000": None, "x": None}
    as_bigint = {"9007199254740993": 2**53 + 1, "9" * 20: None}
    assert_maps(either_mode_spark, lambda value: numbers.parse_as(value, INT), as_int)
    assert_maps(
        either_mode_spark, lambda value: numbers.parse_as(value, BIGINT), as_bigint
    )


def test_strict_parsing_rejects_invalid_values_but_allows_missing(either_mode_spark):
    def parse_strict(value):
        return numbers.parse_measure(value, strict=True)

    assert_maps(either_mode_spark, parse_strict, {"1": 1.0, ".": None, None: None})
    with pytest.raises(PySparkException, match="not a number: 'withheld'"):
        evaluate(either_mode_spark, parse_strict, ["withheld"])


def test_to_nullable_int_never_rounds(either_mode_spark):
    invalid = dict.fromkeys([12.5, float("nan"), float(2**63), 1e300, None])
    expected = {12.0: 12, -float(2**63): -(2**63)} | invalid
    assert_maps(either_mode_spark, numbers.to_nullable_int, expected, "double")
    with pytest.raises(PySparkException, match="not a whole number: 12.5"):
        evaluate(
            either_mode_spark,
            lambda n: numbers.to_nullable_int(n, True),
            [12.5],
            "double",
        )


def test_scaled_ratio_is_null_for_zero_or_null_denominator(either_mode_spark):
    expected = {4.0: 500.0, 0.0: None, None: None}
    assert_maps(
        either_mode_spark, lambda n: numbers.scaled_ratio(lit(2), n), expected, "double"
    )


def test_sentinel_to_zero_replaces_sentinel_and_preserves_null(spark):
    assert_maps(spark, missing.sentinel_to_zero, {-9999: 0, 1: 1, None: None}, "int")


def test_city_label_is_null_when_city_is_null(spark):
    expected = {"O'HARA": "O'HARA, AA", None: None}
    assert_maps(spark, lambda city: text.city_label(city, lit("AA")), expected)


def test_name_normalization_preserves_accents_and_digits(spark):
    assert_maps(
        spark, text.name_form, {"ÉNERGIE 4-U, Inc.\n": "énergie4uinc", "?²": ""}
    )


def test_utc_month_ignores_session_time_zone(scattered_spark):
    expected = {
        datetime(2019, 1, 1, tzinfo=UTC): date(2019, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC): date(1969, 12, 1),
    }
    assert_maps(scattered_spark, dates.utc_month, expected, "timestamp")
