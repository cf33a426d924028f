"""Test the column functions on edge cases with known results."""

import re
from datetime import datetime
from math import inf, isfinite, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from groundstop.config import ScoreScale
from groundstop.functions import codes, numbers, scores, statistics, times
from groundstop.session import create_small_dataframe
from tests.support import assert_rows


def apply(spark, column_fn, types: str, inputs: list) -> list:
    """Evaluate a column function on each input. Pass tuples for multi-column functions."""
    schema = ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(types.split()))
    df = create_small_dataframe(
        spark, [v if isinstance(v, tuple) else (v,) for v in inputs], schema
    )
    return [
        value for (value,) in df.select(column_fn(*map(F.col, df.columns))).collect()
    ]


def assert_cases(spark, column_fn, types: str, cases: dict) -> None:
    assert dict(zip(cases, apply(spark, column_fn, types, list(cases)))) == cases


def number(text):
    return numbers.finite(numbers.try_parse_double(text))


def test_number_parsing_accepts_only_finite_ascii_decimals(spark):
    valid_cases = {
        "+0056": 56,
        " -12.5 ": -12.5,
        "1e2": 100,
        ".5": 0.5,
        "5.": 5,
        "1E-1": 0.1,
    }
    invalid_inputs = [
        "",
        " ",
        ".",
        "+",
        "nan",
        "inf",
        "Infinity",
        "1e999",
        "12d",
        "1f",
        "0x1p3",
        "1 2",
        None,
    ]
    invalid_inputs += [
        "\t1",
        "1\n",
        "1_0",
        "\N{MINUS SIGN}1",
        "\N{FULLWIDTH DIGIT FIVE}",
    ]
    assert_cases(
        spark, number, "string", {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("0123456789+-.eE, dx\t", max_size=12), min_size=40),
    st.integers(0, 3),
)
def test_packed_number_parsing_matches_python_reference(spark, cells, index):
    def reference_parse(cell):
        field = (cell.split(",") + [""] * index)[index]
        try:
            value = float(field)
        except ValueError:
            return None
        return value if isfinite(value) and not re.search("\t", field) else None

    actual = apply(
        spark,
        lambda cell: number(numbers.extract_packed_field(cell, index)),
        "string",
        cells,
    )
    assert actual == [reference_parse(cell) for cell in cells]


def test_whole_number(spark):
    cases = {
        530.0: 530,
        -5.0: -5,
        530.5: None,
        2.0**31: None,
        inf: None,
        nan: None,
        None: None,
    }
    assert_cases(spark, numbers.whole_number, "double", cases)


def test_parse_timestamp_requires_valid_datetime_in_exact_format(spark):
    invalid_inputs = [
        "2022-02-30T01:00:00",
        "2022-01-01T24:00:00",
        "2022-01-01T10:00:60",
        "2022-1-1T10:00:00",
    ]
    invalid_inputs += [
        "2022-01-01 10:00:00",
        "2022-01-01T10:00:00Z",
        "2022-01-01T10:00:00\n",
        "",
        None,
    ]
    invalid_inputs += ["0000-01-01T00:00:00", " 2022-01-01T10:00:00"]
    valid_cases = {"2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    assert_cases(
        spark,
        times.parse_timestamp,
        "string",
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_floor_hour_handles_dst_gap_and_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2022, 3, 13, 2, 30),
        datetime(1969, 12, 31, 23, 59),
        datetime.max,
    ]
    cases = {ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps}
    assert_cases(spark, times.floor_hour, "timestamp_ntz", cases)


def test_schedule_timestamp(spark):
    cases = {
        ("2022-01-05", 5): datetime(2022, 1, 5, 0, 5),
        ("2022-01-05", 2400): datetime(2022, 1, 5, 23, 59),
        ("1/5/2022 12:00:00 AM", 1415): datetime(2022, 1, 5, 14, 15),
        ("01/05/2022 3:10:00 PM", 0): datetime(2022, 1, 5),
        ("2022-03-13", 230): datetime(2022, 3, 13, 2, 30),
        **{
            ("2022-01-05", hhmm): None for hhmm in (975, 2360, 2401, -5, -(2**31), None)
        },
        **{
            (date_str, 1200): None
            for date_str in ("2023-02-29", "13/2/2022 12:00:00 AM", "1/5/2022", None)
        },
        **{
            (date_str, 1200): None
            for date_str in (" 2022-01-05", "2022-1-5", "1/5/2022 12:00:00 am")
        },
    }
    assert_cases(spark, times.schedule_timestamp, "string int", cases)


def test_ambiguous_and_nonexistent_local_times_use_pre_transition_offset(spark):
    cases = {
        (datetime(2022, 3, 13, 2), "America/Chicago"): datetime(2022, 3, 13, 8),
        (datetime(2022, 3, 13, 3), "America/Chicago"): datetime(2022, 3, 13, 8),
        (datetime(2022, 11, 6, 1), "America/Chicago"): datetime(2022, 11, 6, 6),
    }
    assert_cases(spark, times.to_utc, "timestamp_ntz string", cases)


def test_is_zone_name_accepts_only_valid_time_zone_names(spark):
    names = [
        "America/Chicago",
        "MST",
        "america/chicago",
        "+05:00",
        "PST",
        "Factory",
        "",
        None,
    ]
    actual = apply(spark, times.is_zone_name, "string", names)
    assert [name for name, is_zone in zip(names, actual) if is_zone] == names[:2]


def test_station_id_pads_without_truncating(spark):
    cases = {
        ("72259", "3927"): "7225903927",
        ("A1", "123456"): "A1123456",
        ("1", ""): "100000",
        (None, "1"): None,
        ("1", None): None,
    }
    assert_cases(spark, codes.station_id, "string string", cases)


@pytest.mark.parametrize(
    "rule, expected",
    [("strip_k", ["QZV", "QZ", "PQZK"]), ("drop_first", ["QZV", "KQZ", "QZK"])],
)
def test_airport_code_rules(spark, rule, expected):
    cases = dict(zip(["KQZV", "KKQZ", "PQZK"], expected))
    assert_cases(spark, lambda icao: codes.icao_to_iata(icao, rule), "string", cases)


def test_scores_are_clipped_and_band_lower_bounds_are_inclusive(spark):
    assert_cases(
        spark,
        scores.clipped_score,
        "double",
        {-3.0: 0, 1.0: 30, 5.0: 70, 9.0: 100, None: None},
    )
    bands = {
        29.9: "smooth",
        30.0: "moderate",
        69.9: "moderate",
        70.0: "severe",
        None: None,
    }
    assert_cases(spark, scores.severity_band, "double", bands)


def test_score_bounds_and_band_thresholds_are_configurable(spark):
    scale = ScoreScale(low=0, high=4, moderate_from=10, severe_from=50)

    def assign_band(raw_score):
        return scores.severity_band(scores.clipped_score(raw_score, scale), scale)

    assert_cases(
        spark, assign_band, "double", {0.3: "smooth", 0.5: "moderate", 2.0: "severe"}
    )


def test_minmax_score_is_not_clipped(spark):
    assert_cases(
        spark,
        lambda raw_score: scores.minmax_score(raw_score, -1, 3),
        "double",
        {-2.0: -25, 4.0: 125},
    )
    assert_cases(
        spark,
        lambda raw_score: scores.minmax_score(raw_score, 2, 2),
        "double",
        {3.0: 100},
    )
    assert_cases(
        spark,
        lambda raw_score: scores.minmax_score(raw_score, None, None),
        "double",
        {3.0: None},
    )


def test_regression_metrics(spark):
    df = create_small_dataframe(
        spark, [(1, 1), (2, 2), (3, 3), (4, 6)], "y double, p double"
    )
    label, prediction = F.col("y"), F.col("p")
    result_df = df.agg(
        statistics.rmse(label, prediction),
        statistics.r2(label, prediction),
        statistics.r2(label, label + 5),
    )
    assert_rows(result_df, [(1.0, 0.2, -19.0)])


def test_floating_point_error_is_treated_as_zero_variance(spark):
    df = create_small_dataframe(spark, [(0.1 + 0.2, 1), (0.3, 2)], "x double, y double")
    x, y = F.col("x"), F.col("y")
    result_df = df.agg(
        statistics.deviation(x), statistics.correlation(x, y), statistics.r2(x, y)
    )
    assert tuple(result_df.first()) == (0.0, None, None)
