"""Tests for field parsers, bed metrics, dates and spherical geometry. Malformed values are synthetic."""

import math
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from carelens.functions import cells, dates, measures, sphere
from carelens.runtime import create_small_df
from tests.made_up import FRIDAY, NAN, friday


def evaluate(spark, column, values, data_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"cell {data_type}")
    return [row[0] for row in df.select(column).collect()]


def assert_maps(spark, column, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, column, cases, data_type), strict=True))
        == cases
    )


def test_only_exact_null_tokens_become_null(spark):
    unchanged = {text: text for text in ("na", " NA", "NONE", " ", "007")}
    assert_maps(
        spark, cells.text("cell"), dict.fromkeys([*cells.NULL_TOKENS, None]) | unchanged
    )


def test_parses_numbers(spark):
    valid = {"12": 12, ".5": 0.5, "12.": 12, "+1.2E2": 120, "  -3 ": -3, "1e-999": 0}
    invalid = [
        "12d",
        "0x1p3",
        "1e999",
        "-1e999",
        "Infinity",
        "NaN",
        "1,5",
        "7\n",
        "\t7",
        ".",
        "1e",
    ]
    assert_maps(
        spark, cells.number("cell"), valid | dict.fromkeys([*invalid, "٣", None])
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0123456789+-.eE ", max_size=6), min_size=100, max_size=100))
def test_number_parsing_matches_python_float(spark, texts):
    def parse(text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    assert evaluate(spark, cells.number("cell"), texts) == [
        parse(text) for text in texts
    ]


def test_parses_integers(spark):
    valid = {"05957": 5957, " +4 ": 4, "-2147483648": -(2**31), "0" * 20 + "1": 1}
    invalid = dict.fromkeys(["3.0", "2147483648", "01207-0417", "4\n", "", None])
    assert_maps(spark, cells.parse_integer("cell"), valid | invalid)


def test_parses_dates(spark):
    valid = {
        "2022-10-21": FRIDAY,
        "2022/10/21": FRIDAY,
        "2024-02-29": date(2024, 2, 29),
    }
    invalid = ["2022", "2022-10", "2022-1-5", "2023-02-29", "2022-10/21"]
    invalid += ["2022-10-21 ", "0000-01-01"]
    assert_maps(spark, cells.date("cell"), valid | dict.fromkeys(invalid))


def test_only_exact_yes_parses_as_true(spark):
    cases = {"Yes": True, "yes": False, "Yes ": False, "No": False, None: False}
    assert_maps(spark, cells.parse_yes_flag("cell"), cases)


def test_parses_and_validates_ratings(spark):
    code = cells.parse_rating_code("cell")
    valid = {"0": 0, "5": 5, "-1": None, "Not Available": None}
    invalid = dict.fromkeys(["6", "-2", "three", "not available", "", None], False)
    assert_maps(spark, cells.rating(code), valid)
    assert_maps(
        spark, cells.is_valid_rating_code(code), dict.fromkeys(valid, True) | invalid
    )


def test_negative_metrics_become_null_and_zero_is_preserved(spark):
    cases = {-999999.0: None, -0.5: None, 0.0: 0, 3.0: 3, NAN: None}
    assert_maps(spark, measures.suppressed_to_null("cell"), cases, "double")


def test_bed_counts_round_half_to_even(spark):
    cases = {2.5: 2, 3.5: 4, -2.5: -2, 0.5: 0, 2.51: 3}
    assert_maps(spark, measures.round_beds(col("cell")), cases, "double")


def test_percentage_is_null_for_zero_denominator_or_non_finite_result(spark):
    percentage = measures.finite_or_null(measures.percent(lit(7.0), "cell"))
    assert_maps(
        spark, percentage, {14.0: 50, 0.0: None, 1e-310: None, NAN: None}, "double"
    )


def test_strain_threshold_is_compared_at_six_decimal_places(spark):
    cases = {
        90.0: True,
        89.9999996: True,
        89.9999994: False,
        250.0: True,
        0.0: False,
        None: None,
    }
    assert_maps(spark, measures.is_strained("cell"), cases, "double")


def test_dates_map_to_nearest_friday(spark):
    cases = {FRIDAY + timedelta(days): friday((days + 3) // 7) for days in range(-8, 9)}
    assert_maps(spark, dates.nearest_friday("cell"), cases, "date")


def test_window_spans_thirty_days_inclusive(spark):
    cases = {FRIDAY + timedelta(days): -29 <= days <= 0 for days in (-30, -29, 0, 1)}
    assert_maps(spark, dates.in_window("cell", lit(FRIDAY)), cases, "date")


def test_converts_chord_length_to_great_circle_distance(spark):
    chord = sphere.EARTH_RADIUS_KM * math.sqrt(2)
    arcs = evaluate(
        spark,
        sphere.chord_to_arc_km(col("cell")),
        [chord, sphere.max_chord_length(25)],
        "double",
    )
    assert arcs == pytest.approx(
        [sphere.EARTH_RADIUS_KM * math.pi / 2, 25.0000005], abs=1e-9
    )
