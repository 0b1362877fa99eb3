"""Unit tests for column expressions. The phone numbers and malformed strings are synthetic."""

import re
import unicodedata
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chargelake.entities.assets import map_district_to_lot, extract_station_id
from chargelake.entities.symptoms import classify_symptom
from chargelake.functions.geo import haversine_metres, is_valid_position
from chargelake.functions.parsing import parse_double, read_time
from chargelake.functions.text import clean_phone, fuzzy_match_word, normalize_place
from chargelake.functions.times import days_assigned, shift_month, to_utc_date
from chargelake.functions.values import majority_vote, row_null_count
from tests.support import assert_rows_equal, frame, collect_sorted_rows, parse_utc

VALUE_COLUMN = "value"


def assert_expression_results(
    spark, expression, expected: dict, data_type: str = "string"
) -> None:
    df = frame(spark, f"{VALUE_COLUMN} {data_type}", [(value,) for value in expected])
    assert_rows_equal(df.select(VALUE_COLUMN, expression), expected.items())


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_read_time_parses_only_two_string_formats(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    valid = {
        "2024-03-09": parse_utc("2024-03-09T00:00"),
        "2024-03-09T14:05:00.250+0000": parse_utc("2024-03-09T14:05:00.250"),
        "2024-03-09T00:30:00.000+0100": parse_utc("2024-03-08T23:30"),
        "2024-02-29T23:00:00.000-0530": parse_utc("2024-03-01T04:30"),
        "2024-03-09T20:00:00.000+1900": parse_utc("2024-03-09T01:00"),
        "2024-03-09T00:00:00.000-4830": parse_utc("2024-03-11T00:30"),
    }
    invalid = [
        "",
        "n/d",
        "2023-02-30",
        "2024",
        "2024-03-09 14:05",
        "2024-03-09\n",
        None,
    ]
    assert_expression_results(
        spark, read_time(VALUE_COLUMN), valid | dict.fromkeys(invalid)
    )


def test_read_time_treats_timestamp_and_date_columns_as_utc(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    noon = parse_utc("2024-03-09T12:00")
    df = frame(
        spark,
        "a timestamp, b timestamp_ntz, `c d.e` date",
        [(noon, datetime(2024, 3, 9, 12), date(2024, 3, 9))],
    )
    assert_rows_equal(
        df.select(*map(read_time, df.columns)),
        [(noon, noon, parse_utc("2024-03-09T00:00"))],
    )


def test_parse_double_accepts_only_plain_decimal_numbers(spark):
    valid = {"22": 22.0, " 7.4 ": 7.4, "-.5": -0.5, "5.": 5.0, "+1E2": 100.0}
    invalid = ["7,4", "22 kW", "1d", "NaN", "Infinity", "0x10", "\t3", ".", "", None]
    assert_expression_results(
        spark, parse_double(VALUE_COLUMN), valid | dict.fromkeys(invalid)
    )


def test_to_utc_date_floors_pre_epoch_timestamps(spark):
    assert_expression_results(
        spark,
        to_utc_date(VALUE_COLUMN),
        {parse_utc("1969-12-31T23:59:59.5"): date(1969, 12, 31)},
        "timestamp",
    )


def test_shift_month_crosses_year_boundaries():
    assert shift_month(date(2026, 1, 31), -2) == date(2025, 11, 1)
    assert shift_month(date(2026, 12, 1), 1) == date(2027, 1, 1)


def test_days_assigned_counts_calendar_days(spark):
    cases = [
        (parse_utc("2024-01-01T23:59"), parse_utc("2024-01-02T00:01"), 1),
        (parse_utc("2024-01-03T00:00"), parse_utc("2024-01-01T12:00"), -2),
        (parse_utc("2024-01-01T23:59"), None, 9),
        (None, parse_utc("2024-01-02T00:01"), 0),
    ]
    intervals = frame(
        spark, "since timestamp, until timestamp", [case[:2] for case in cases]
    )
    days = days_assigned(F.col("since"), F.col("until"), date(2024, 1, 10))
    assert_rows_equal(intervals.select("*", days), cases)


def test_maps_normalized_districts_to_lots(spark):
    lots = {
        " ÉVORA ": 6,
        "Araba/Álava": 105,
        "Coruña, A": 101,
        "Castelo\u00a0 Branco": 4,
    }
    unknown = dict.fromkeys(["NA", "Porto/", None])
    assert_expression_results(
        spark, map_district_to_lot(normalize_place(F.col(VALUE_COLUMN))), lots | unknown
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text("aÉçÑİﬁº½ǅＡ가\u0301/ \t\n\u00a0\u2003😀", max_size=8), min_size=30
    )
)
def test_normalize_place_applies_nfkd_decomposition(spark, names):
    def reference_normalize(name: str) -> str:
        decomposed = unicodedata.normalize("NFKD", name.rpartition("/")[2])
        return " ".join(re.sub("[\u0300-\u036f]", "", decomposed).lower().split())

    assert_expression_results(
        spark,
        normalize_place(F.col(VALUE_COLUMN)),
        {name: reference_normalize(name) for name in names},
    )


def test_classify_symptom_uses_first_matching_rule(spark):
    expected = {
        "Cabo preso e danificado": "cabo preso",
        "OUT-OF-ORDER": "fora de serviço",
        "out2of3order": "outro",
        "carregamento offline": "problema no carregamento",
        "NÃO REARMA": "disjuntor não rearma",
        "nao rearma": "outro",
        None: "outro",
    }
    assert_expression_results(spark, classify_symptom(F.col(VALUE_COLUMN)), expected)


def test_extract_station_id_prefers_portuguese_id_at_any_position(spark):
    expected = {
        "ES*BCDE12345*1 ABCD-XYZ-00001": "ABCD-XYZ-00001",
        "x ES*BCDE12345*12": "ES*BCDE12345*1",
        "xxÇQZÃ-B_C-123456": "ÇQZÃ-B_C-12345",
        "es*bcde12345": None,
        None: None,
    }
    assert_expression_results(spark, extract_station_id(F.col(VALUE_COLUMN)), expected)


def test_clean_phone_strips_only_formatting_characters(spark):
    expected = {
        "+000 (21) 000-0000": "+000210000000",
        "0.0\u00a00": "0.0\u00a00",
        " - ": "",
        "No ne": None,
    }
    assert_expression_results(spark, clean_phone(F.col(VALUE_COLUMN)), expected)


def test_fuzzy_match_picks_closest_word_and_breaks_ties_alphabetically(spark):
    expected = {
        "lugo": "lugo",
        "leoo": "leon",
        "luon": "leon",
        "l😀go": "lugo",
        "zzzz": None,
        None: None,
    }
    assert_expression_results(
        spark,
        fuzzy_match_word(F.col(VALUE_COLUMN), ["lugo", "luoo", "leon"], 2),
        expected,
    )


def test_majority_vote_prefers_majority_over_first_value(spark):
    cases = [
        ("b", "a", "a", "a"),
        ("a", "a", "b", "a"),
        ("b", "a", "c", "b"),
        (None, "a", "c", "a"),
        (None, None, "c", "c"),
        ("a", None, None, "a"),
        ("a", "", "", ""),
        (None, None, None, None),
    ]
    votes = frame(spark, "x string, y string, z string", [case[:3] for case in cases])
    assert_rows_equal(votes.select("*", majority_vote(*map(F.col, "xyz"))), cases)


def test_nan_counts_as_null_but_empty_values_do_not(spark):
    df = frame(
        spark,
        "a string, b double, c double, `d e` struct<x:int>",
        [("", float("nan"), None, {"x": None})],
    )
    assert collect_sorted_rows(df.select(row_null_count(df.schema))) == [(2,)]


def test_valid_position_is_non_null_in_range_and_not_origin(spark):
    cases = [
        (0.0, 0.0, False),
        (0.0, 1.0, True),
        (90.0, -180.0, True),
        (90.1, 0.0, False),
        (None, 1.0, False),
    ]
    points = frame(spark, "lat double, lon double", [case[:2] for case in cases])
    assert_rows_equal(
        points.select("*", is_valid_position(F.col("lat"), F.col("lon"))), cases
    )


def test_haversine_distance_handles_the_antimeridian(spark):
    distance = haversine_metres(*map(F.lit, (0.0, 179.5, 0.0, -179.5)))
    assert spark.range(1).select(distance).first()[0] == pytest.approx(
        111_194.93, abs=0.01
    )
