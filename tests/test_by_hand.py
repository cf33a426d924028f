"""Test jobs on small synthetic inputs against hand-computed results."""

from datetime import datetime
from math import sqrt

import pytest

from groundstop.columns import LABEL
from groundstop.models import evaluation
from groundstop.operators.training import ModelInputs, TrainingSet
from groundstop.plans import (
    files,
    flights,
    history,
    impact,
    ingestion,
    scoring,
    weather,
)
from groundstop.session import create_small_dataframe
from groundstop.sources import schemas
from tests.raw_files import FLIGHT_COLUMNS
from tests.support import (
    assert_rows,
    at,
    make_flight,
    make_report,
    sorted_rows,
    make_tree_node,
    write_input,
)

CALM = "0,0,0,50"
AT_LIMIT = "0,0,0,150"
GALE = "0,0,0,200"
FOG, SNOW = "45", "71"


def make_table_input(
    table: schemas.TableSpec, *rows: tuple
) -> tuple[schemas.TableSpec, list[dict]]:
    return table, [dict(zip(table.types, row)) for row in rows]


@pytest.fixture
def folder(spark, tmp_path):
    """Write the shared input tables and return their directory.

    KAAA has no report for hour 3. Delays are evenly split between 0 and 20, so the
    disruption index is -1 or 1.
    """
    observations = [
        make_report("KAAA", 0, aw1=FOG),
        make_report("KAAA", 1, wnd=GALE, aw1=SNOW, tmp="10"),
        make_report("KAAA", 2, wnd=AT_LIMIT, tmp="30"),
        make_report("KAAA", 4, wnd=CALM, aw1=FOG),
        make_report("KKQZ", 0, wnd=GALE),
        make_report("PHNL", 0, wnd=CALM),
        make_report("PHNL", 1, tmp="250"),
    ]
    delays = [
        ("AAA", 0, 0.0),
        ("AAA", 130, 20.0),
        ("AAA", 259, 20.0),
        ("AAA", 300, 0.0),
    ]
    delays += [("KQZ", 10, 0.0), ("HNL", 10, 20.0)]
    time_zones = [("KAAA", "UTC"), ("KKQZ", "Central"), ("PHNL", "Pacific/Honolulu")]
    nodes = [
        make_tree_node(0, ("wind_speed_ms", 10.0), (1, 2, 1)),
        make_tree_node(1, value=0.0),
        make_tree_node(2, ("airport_AAA", 0.5), (3, 4, 3)),
        make_tree_node(3, value=2.0),
        make_tree_node(4, value=6.0),
    ]
    write_input(tmp_path, schemas.OBSERVATIONS, observations)
    write_input(tmp_path, schemas.FLIGHTS, [make_flight(*flight) for flight in delays])
    write_input(tmp_path, schemas.MODEL_NODES, nodes)
    return write_input(
        tmp_path, *make_table_input(schemas.TARGET_AIRPORTS, *time_zones)
    )


def test_join_coverage_reports_unmatched_airport_codes(spark, folder):
    assert sorted_rows(impact.join_coverage(spark, folder)) == [
        ("AAA", 4, 4, 3, 0.75),
        ("HNL", 0, 1, 0, 0.0),
        ("KQZ", 0, 1, 0, 0.0),
        ("PHNL", 2, 0, 0, None),
        ("QZ", 1, 0, 0, None),
    ]


def test_lead_and_lag_use_time_offsets(spark, folder):
    result_df = impact.weather_lead_lag(spark, folder)
    wind_df = result_df.filter("measure = 'wind_speed_ms' AND n_pairs > 0").drop(
        "measure"
    )
    # At an offset of +1 hour, wind speeds 20, 15 and 5 pair with index values -1, 1 and -1.
    expected = [
        (-2, 1, None),
        (-1, 2, 1.0),
        (0, 2, None),
        (1, 3, sqrt(1 / 28)),
        (2, 2, -1.0),
    ]
    assert_rows(wind_df, [*expected, (3, 1, None), (4, 1, None)])


def test_good_or_missing_hour_ends_bad_weather_spell(spark, folder):
    expected = [
        ("KAAA", at(0), at(1), 2, 2, 0.0, 1.0),
        ("KAAA", at(4), at(4), 1, 0, None, None),
        ("KKQZ", at(0), at(0), 1, 0, None, None),
    ]
    assert_rows(impact.weather_spell_impact(spark, folder), expected)


def test_worst_hours_break_ties_by_timestamp(spark, folder):
    worst_hours_df = impact.worst_hours_weather(spark, folder)
    assert sorted_rows(
        worst_hours_df, "delay_rank", "hour_ts", "avg_arr_delay", "wind_speed_ms_roll6"
    ) == [
        (1, at(1), 20.0, 20.0),
        (2, at(2), 20.0, 17.5),
        (3, at(0), 0.0, None),
    ]


def test_hour_is_counted_for_each_matching_condition(spark, folder):
    delayed_rows = [
        (name, 1, 20.0, 0.0, 0.0, 1.0) for name in ("snow", "high_wind", "none")
    ]
    assert_rows(
        impact.disruption_by_condition(spark, folder),
        [("fog", 1, 0.0, 0.0, 0.0, -1.0), *delayed_rows],
    )


def test_forward_fill_can_propagate_across_multiple_airports(spark, folder):
    audit_df = weather.cross_airport_fill_audit(spark, folder)
    assert sorted_rows(audit_df.filter("measure IN ('temp_c', 'wind_speed_ms')")) == [
        ("KAAA", "temp_c", 1, at(0), at(0), None, None),
        ("KAAA", "wind_speed_ms", 1, at(0), at(0), None, None),
        ("KKQZ", "temp_c", 1, at(0), at(0), "KAAA", 3.0),
        ("PHNL", "temp_c", 1, at(0), at(0), "KAAA", 3.0),
    ]


def test_time_based_windows_account_for_missing_hours(spark, folder):
    features_df = weather.clock_window_features(spark, folder).filter("icao = 'KAAA'")
    wind_columns = [f"wind_speed_ms_{suffix}" for suffix in ("lag1", "lag3", "roll6")]
    assert sorted_rows(features_df, "n_hours6", *wind_columns) == [
        (1, None, None, None),
        (2, None, None, 20.0),
        (3, 20.0, None, 17.5),
        (4, None, 20.0, 40 / 3),
    ]


def test_departures_use_latest_completed_hour_regardless_of_age(spark, folder):
    assert sorted_rows(
        scoring.score_departures(spark, folder).drop("scheduled_at")
    ) == [
        ("AAA", at(0), None, None, None, None),
        ("AAA", at(1.5), at(0), 90, 20.0, "smooth"),
        ("AAA", datetime(2022, 3, 13, 2, 59), at(1), 119, 80.0, "severe"),
        ("AAA", at(3), at(2), 60, 80.0, "severe"),
        ("HNL", datetime(2022, 3, 13, 10, 10), at(1), 550, 20.0, "smooth"),
        ("KQZ", None, None, None, None, None),
    ]


def test_explanations_attribute_contributions_along_decision_path(spark, folder):
    # The mean prediction is 2 over all seven hours and 14/3 over the three high-wind hours.
    explanations_df = scoring.explain_weather_scores(spark, folder).drop(
        "icao", "hour_ts"
    )
    contributions = (
        [(0.0, -2.0, 0.0)] * 4 + [(6.0, 8 / 3, 4 / 3)] * 2 + [(2.0, 8 / 3, -8 / 3)]
    )
    assert_rows(
        explanations_df,
        [(raw, 2.0, wind, *[0.0] * 4, airport) for raw, wind, airport in contributions],
    )


def test_flight_row_is_counted_under_first_failed_check(spark, folder, tmp_path):
    rows = [
        make_flight("ZZZ", 975, op_unique_carrier=None),
        make_flight("AAA", 900, op_unique_carrier="wn"),
        make_flight(None, 975),
        make_flight("AAA", 975, fl_date="2022-02-30"),
        make_flight("KQZ", 2401),
        make_flight("HNL", 2400, float("nan")),
        *[make_flight("AAA", 900, source_file="b.zip")] * 2,
    ]
    write_input(tmp_path, schemas.FLIGHTS, rows)
    assert sorted_rows(flights.flight_row_accounting(spark, folder)) == [
        ("a.zip", 6, 2, 1, 1, 1, 1, 1),
        ("b.zip", 2, 0, 0, 0, 0, 2, 0),
    ]


def test_duplicate_flights_conflict_when_only_one_has_delay(spark, folder, tmp_path):
    redelivery_fields = {"fl_date": "3/13/2022 12:00:00 AM", "received_at": at(99)}
    delays_by_flight = {
        1: (5.0, 5.0),
        2: (5.0, None),
        3: (float("nan"), None),
        4: (5.0,),
        None: (5.0, 5.0),
    }
    rows = [
        make_flight("AAA", 900, delay, op_carrier_fl_num=flight_number, **overrides)
        for flight_number, delays in delays_by_flight.items()
        for delay, overrides in zip(delays, ({}, redelivery_fields))
    ]
    write_input(tmp_path, schemas.NUMBERED_FLIGHTS, rows)
    assert sorted_rows(flights.repeated_flights(spark, folder)) == [
        ("WN", flight_number, "AAA", at(9), 2, flight_number == 2, at(24), at(99))
        for flight_number in (1, 2, 3)
    ]


def test_duplicate_deliveries_reference_earliest_file_of_same_type(spark, tmp_path):
    duplicate_files = [
        ("c.csv", at(1), b"same"),
        ("b.csv", at(1), b"same"),
        ("a.csv", at(2), b"same"),
    ]
    ignored_files = [
        ("d.csv.tmp", at(0), b"same"),
        ("e.csv", at(0), b""),
        ("f.csv", at(0), b""),
    ]
    write_input(
        tmp_path,
        *make_table_input(schemas.WEATHER_FILES, *duplicate_files, *ignored_files),
    )
    write_input(
        tmp_path,
        *make_table_input(
            schemas.FLIGHT_ARCHIVES, ("T_ONTIME_REPORTING_1.zip", at(0), b"same")
        ),
    )
    assert sorted_rows(files.duplicate_deliveries(spark, str(tmp_path))) == [
        ("weather", "a.csv", at(2), "b.csv", at(1), 4),
        ("weather", "c.csv", at(1), "b.csv", at(1), 4),
    ]


def test_ingestion_status_counts_each_station_once(spark, folder, tmp_path):
    stations = [(1, "7", "1", "KAAA"), (2, "7", "00001", "KAAA")]
    stations += [(3, "8", "2", "KAAA"), (4, None, "3", "PHNL")]
    write_input(tmp_path, *make_table_input(schemas.STATIONS, *stations))
    write_input(
        tmp_path,
        *make_table_input(
            schemas.REMOTE_FILES, ("2022/700001.csv",), ("2023/700001.csv",)
        ),
    )
    assert sorted_rows(
        ingestion.ingestion_status(spark, folder).filter("icao != 'KKQZ'")
    ) == [
        ("KAAA", 2022, 4, 2, 1, "landed"),
        ("KAAA", 2023, 0, 2, 1, "pending"),
        ("KAAA", 2024, 0, 2, 0, "no_file"),
        ("PHNL", 2022, 2, 0, 0, "landed"),
        ("PHNL", 2023, 0, 0, 0, "no_station"),
        ("PHNL", 2024, 0, 0, 0, "no_station"),
    ]


def test_hour_profile_averages_rows_not_group_means(spark, tmp_path):
    scores = [
        ("08", "AAA", 10.0),
        ("08", "AAA", 30.0),
        ("07", "AAA", 20.0),
        ("09", "AAA", 60.0),
    ]
    scores += [
        ("08", "aaa", 50.0),
        ("24", "AAA", 1.0),
        ("08", None, 1.0),
        ("08", "AAA", float("nan")),
    ]
    rows = [
        (line_no, f"2020-01-01 {hour}:00:00", code, 0.0, score)
        for line_no, (hour, code, score) in enumerate(scores)
    ]
    input_dir = write_input(tmp_path, *make_table_input(schemas.SCORE_HISTORY, *rows))
    assert sorted_rows(history.airport_hour_profile(spark, input_dir)) == [
        ("AAA", 7, 1, 20.0, 30.0, 20.0, 2),
        ("AAA", 8, 2, 20.0, 30.0, 30.0, 3),
        ("AAA", 9, 1, 60.0, 30.0, 60.0, 1),
        ("aaa", 8, 1, 50.0, 50.0, 30.0, 1),
    ]


def test_band_lower_bounds_are_inclusive(spark):
    rows = [(0.99, "smooth"), (1.0, "smooth"), (4.99, "severe"), (1.0, "severe")]
    confusion_df = evaluation.band_confusion_matrix(
        create_small_dataframe(spark, rows, f"{LABEL} double, band string")
    )
    assert sorted_rows(confusion_df.filter("predicted_band != 'moderate'")) == [
        ("moderate", "severe", 2, 2 / 3),
        ("moderate", "smooth", 1, 1 / 3),
        ("severe", "severe", 0, None),
        ("severe", "smooth", 0, None),
        ("smooth", "severe", 0, 0.0),
        ("smooth", "smooth", 1, 1.0),
    ]


def test_alert_thresholds_are_inclusive(spark):
    rows = [(0.99, 50.0), (1.0, 50.0), (6.0, 49.9), (-3.0, 0.0)]
    alerts_df = evaluation.alert_thresholds(
        create_small_dataframe(spark, rows, f"{LABEL} double, score double")
    )
    assert sorted_rows(alerts_df.filter("alert_from IN (0, 45, 50, 55)")) == [
        (0, 4, 2, 2, 0.5, 1.0),
        (45, 3, 2, 2, 2 / 3, 1.0),
        (50, 2, 2, 1, 0.5, 0.5),
        (55, 0, 2, 0, None, 0.0),
    ]


def test_feature_drift_is_measured_against_train_split(spark):
    rows = [(0.0, 1, "train"), (4.0, 1, "train"), (4.0, 1, "test"), (6.0, 0, "test")]
    schema = "temp_c double, month int, split string"
    training_set = TrainingSet(
        create_small_dataframe(spark, rows, schema),
        ModelInputs(["temp_c", "month"], []),
    )
    expected = [("month", 1.0, 0.5, None, 2, 1), ("temp_c", 2.0, 5.0, 1.5, 2, 1)]
    assert_rows(evaluation.feature_drift(training_set), expected)


def test_baselines_fall_back_to_train_mean(spark):
    train_rows = [("A", at(0), 0, 1.0, "train"), ("A", at(1), 1, 3.0, "train")]
    test_rows = [("A", at(24), 0, 5.0, "test"), ("B", at(2), 2, 1.0, "test")]
    schema = f"airport_code string, hour_ts timestamp_ntz, hour int, {LABEL} double, split string"
    training_set = TrainingSet(
        create_small_dataframe(spark, train_rows + test_rows, schema),
        ModelInputs(["hour"], ["A", "B"]),
    )
    squared_errors = {"train_mean": 9 + 1, "hour_mean": 16 + 1, "previous_row": 4 + 1}
    expected = [
        (name, 2, sqrt(total / 2), 1 - total / 8)
        for name, total in squared_errors.items()
    ]
    assert_rows(evaluation.baseline_metrics(training_set), expected)
