"""Tests for decoding, forward fill and window features on small handwritten time series."""

import pytest
from pyspark.sql import functions as F

from groundstop.columns import FEATURES, FLAG_COLUMNS, STATION_HOUR_KEY
from groundstop.operators import series, weather, weather_quality
from groundstop.operators.decode import decode_observations
from groundstop.session import create_small_dataframe
from tests.support import (
    assert_rows,
    assert_same_table,
    at,
    make_report,
    make_reports_df,
    sorted_rows,
)

DECODED_CELLS = {
    ("tmp", "temp_c"): {
        "+0056,1": 5.6,
        "+1000,1": 100.0,
        "+1001,1": None,
        "-9999,1": -999.9,
    },
    ("dew", "dew_point_c"): {
        "-0123,1": -12.3,
        "+9999,9": None,
        "abc": None,
        "-1e999": None,
    },
    ("wnd", "wind_speed_ms"): {
        "270,1,N,0046,1": 4.6,
        "9,9,9,9999,9": None,
        "270,1": None,
    },
    ("vis", "visibility_m"): {
        "100000,1,9,9": 100000.0,
        "999999,9,9,9": None,
        " 87 ": 87.0,
    },
    ("cig", "ceiling_m"): {
        "22000,1": 22000.0,
        "99999,9": 30000.0,
        "nan": None,
        None: None,
    },
    ("aa1", "precip_depth_mm"): {
        "01,0025,9": 2.5,
        "01,9999,9": 999.9,
        "01,10001": 0.0,
        "01": 0.0,
    },
}


@pytest.mark.parametrize("cell, measure", DECODED_CELLS)
def test_decodes_measures(spark, cell, measure):
    cases = DECODED_CELLS[cell, measure]
    raw_df = make_reports_df(
        spark, [make_report("KAAA", 0, **{cell: text}) for text in cases]
    )
    assert_rows(
        decode_observations(raw_df, keep=(cell,)).select(cell, measure),
        list(cases.items()),
    )


def test_flag_ranges_are_inclusive(spark):
    codes_by_flag = {
        None: (9, 49.5, "inf", ""),
        "is_fog": (10, 49),
        "is_rain": (50, 69, 80, 84),
        "is_snow": (70, 79, 85, 89),
        "is_thunder": (90, 270),
    }
    cases = {
        f"{code},5": flag for flag, codes in codes_by_flag.items() for code in codes
    }
    raw_df = make_reports_df(
        spark, [make_report("KAAA", 0, aw1=cell) for cell in cases]
    )
    expected = [
        (cell, *(int(name == flag) for name in FLAG_COLUMNS))
        for cell, flag in cases.items()
    ]
    assert_rows(
        decode_observations(raw_df, keep=("aw1",)).select("aw1", *FLAG_COLUMNS),
        expected,
    )


def test_optional_columns_may_be_absent(spark):
    raw_df = make_reports_df(spark, [make_report("KAAA", 0, tmp="10,1")])
    required_only_df = raw_df.drop("dew", "cig", "aa1", "aw1")
    assert_same_table(
        decode_observations(required_only_df), decode_observations(raw_df)
    )


def test_lower_precip_cap_excludes_missing_value_sentinel(spark):
    raw_df = make_reports_df(spark, [make_report("KAAA", 0, aa1="01,9999,9,9")])
    assert sorted_rows(
        decode_observations(raw_df, precip_cap_mm=999), "precip_depth_mm"
    ) == [(0.0,)]


def test_hourly_means_include_duplicates_and_skip_invalid_timestamps(spark):
    duplicate = make_report("KAAA", 2.5, tmp="+0001,1", aw1="71,5", aa1="01,0030")
    invalid_date_report = {
        **make_report("KAAA", 2, tmp="500,1"),
        "obs_date": "2022-03-13T25:00:00",
    }
    raw_df = make_reports_df(
        spark,
        [
            duplicate,
            duplicate,
            make_report("KAAA", 2.9, tmp="-0002,1"),
            invalid_date_report,
        ],
    )
    hourly_df = weather.hourly_weather(decode_observations(raw_df))
    actual_df = hourly_df.select(
        "hour_ts", "n_reports", "temp_c", "is_snow", "precip_depth_mm"
    )
    assert sorted_rows(actual_df) == [(at(2), 3, 0.0, 2 / 3, 2.0)]


@pytest.fixture
def values(spark):
    """Return hourly series where airport A is missing hours 3 and 4 and B has only nulls."""
    points = {
        "A": {0: 1, 1: None, 2: 3, 5: None, 6: 8, 7: 2, 8: 7},
        "B": {0: None},
        "C": {0: None, 1: 4},
    }
    rows = [
        (icao, at(hour), v)
        for icao, hours in points.items()
        for hour, v in hours.items()
    ]
    return create_small_dataframe(
        spark, rows, "icao string, hour_ts timestamp_ntz, v double"
    ).repartition(3)


def get_ordered_values(df, column):
    return [row[-1] for row in sorted_rows(df, *STATION_HOUR_KEY, column)]


def test_forward_fill_within_airports(values):
    filled_df = series.forward_fill(values, *STATION_HOUR_KEY, ["v"])
    assert get_ordered_values(filled_df, "v") == [1, 1, 3, 3, 8, 2, 7, None, None, 4]
    assert_same_table(
        series.forward_fill(filled_df, *STATION_HOUR_KEY, ["v"]), filled_df
    )


def test_global_forward_fill_propagates_across_all_null_airport(values):
    carryover = series.get_carryover_values(values, *STATION_HOUR_KEY, ["v"])
    filled_df = series.forward_fill(values, *STATION_HOUR_KEY, ["v"], carryover)
    assert get_ordered_values(filled_df, "v") == [1, 1, 3, 3, 8, 2, 7, 7, 7, 4]


def test_age_of_filled_values_counts_elapsed_hours(values):
    filled_df = series.fill_with_age(values, *STATION_HOUR_KEY, ["v"])
    assert get_ordered_values(filled_df, "max_age_hours") == [
        0,
        1,
        0,
        3,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    assert get_ordered_values(filled_df, "n_filled") == [0, 1, 0, 1, 0, 0, 0, 0, 0, 0]


def test_lags_and_rolling_means_use_row_based_windows_per_airport(values):
    features_df = series.forward_fill(values, *STATION_HOUR_KEY, ["v"]).withColumns(
        series.lag_features(*STATION_HOUR_KEY, ["v"], [3])
        | series.rolling_means(*STATION_HOUR_KEY, ["v"], [6])
    )
    assert get_ordered_values(features_df, "v_lag3") == [
        None,
        None,
        None,
        1,
        1,
        3,
        3,
        None,
        None,
        None,
    ]
    assert get_ordered_values(features_df, "v_roll6") == [
        1,
        1,
        5 / 3,
        2,
        3.2,
        3,
        4,
        None,
        None,
        4,
    ]


def test_find_gaps(values):
    assert sorted_rows(series.find_gaps(values, *STATION_HOUR_KEY)) == [
        ("A", at(3), at(4), 2)
    ]


def test_missing_hour_ends_consecutive_run(values):
    runs_df = (
        values.withColumn("run", series.consecutive_run_id(*STATION_HOUR_KEY))
        .groupBy("icao", "run")
        .count()
    )
    assert sorted_rows(runs_df, "icao", "count") == [
        ("A", 3),
        ("A", 4),
        ("B", 1),
        ("C", 2),
    ]


def test_features_do_not_leak_future_data(spark):
    raw_df = make_reports_df(
        spark,
        [make_report("KAAA", h, wnd=f"0,0,0,{h * 7 % 50}") for h in range(0, 60, 2)],
    )
    hourly_df = weather.hourly_weather(decode_observations(raw_df))
    is_first_day = F.dayofmonth("hour_ts") == 13
    all_days_df = weather.with_features(weather.fill_weather(hourly_df))
    first_day_df = weather.with_features(
        weather.fill_weather(hourly_df.filter(is_first_day))
    )
    assert len(FEATURES) == 31
    assert_same_table(all_days_df.filter(is_first_day), first_day_df)


def test_duplicate_detection_distinguishes_null_from_empty_string(spark):
    raw_df = make_reports_df(
        spark,
        [
            make_report("KAAA", 0),
            make_report("KAAA", 0, 5),
            make_report("KAAA", 0, aw1=""),
        ],
    )
    assert sorted_rows(weather_quality.find_duplicate_reports(raw_df)) == [
        ("KAAA", at(0), 3, 2, at(0), at(5))
    ]
