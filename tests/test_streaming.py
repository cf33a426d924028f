"""Tests that streaming output matches batch output regardless of micro-batch boundaries or restarts."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from groundstop.errors import GroundstopError
from groundstop.models.tree_tables import SavedModel
from groundstop.operators import weather
from groundstop.operators.decode import decode_observations
from groundstop.plans import streams
from groundstop.session import create_small_dataframe
from groundstop.sources.schemas import FLIGHTS
from groundstop.streaming.airports import LatestConditionsStream, NowcastStream
from groundstop.streaming.appends import WeatherFileStream
from groundstop.streaming.closed_hours import ClosedHoursStream
from groundstop.streaming.hourly import HourlyWeatherStream, WeatherFlightJoinStream
from groundstop.streaming.replay import replay
from tests.support import (
    assert_same_table,
    at,
    make_df,
    make_messy_reports,
    make_report,
    make_reports_df,
    sorted_rows,
    stopped_before_writing,
)


@pytest.fixture
def raw(spark):
    return make_reports_df(spark, make_messy_reports(random.Random(11)))


def test_replay_delivers_ordered_batches_with_skewed_arrival_times(spark, tmp_path):
    rows = [make_report("KAAA", 0, received=9)] * 50 + [
        make_report("KAAA", hour) for hour in (1, 2)
    ]
    replay(HourlyWeatherStream(spark, str(tmp_path)), make_reports_df(spark, rows))
    batch_paths = sorted((tmp_path / "inbox" / "0" / "delivered").iterdir())
    arrival_times = [
        sorted_rows(spark.read.parquet(str(path)), "received_at")
        for path in batch_paths
    ]
    assert all(earlier[-1] < later[0] for earlier, later in pairwise(arrival_times))
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]"))) == 3


def test_hourly_weather_recovers_from_mid_batch_failure(spark, raw, tmp_path):
    with stopped_before_writing("batches/1.json"):
        replay(HourlyWeatherStream(spark, str(tmp_path)), raw)
    restarted_job = HourlyWeatherStream(spark, str(tmp_path))
    replay(restarted_job, raw)
    assert_same_table(
        restarted_job.read(), weather.hourly_weather(decode_observations(raw))
    )


def test_live_stream_does_not_update_closed_hours(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job = ClosedHoursStream(spark, str(tmp_path / "job"))
    initial_df = make_reports_df(
        spark, [make_report("KAAA", 0, tmp="100"), make_report("KAAA", 5)]
    )
    initial_df.write.parquet(input_dir)
    query = job.start(
        spark.readStream.schema(initial_df.schema).parquet(input_dir), every="1 second"
    )
    try:
        query.processAllAvailable()
        late_df = make_reports_df(spark, [make_report("KAAA", 0.5, tmp="300")])
        late_df.write.parquet(input_dir, mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_rows(job.read(), "hour_ts", "n_reports", "temp_c") == [
        (at(0), 1, 10.0)
    ]
    assert sorted_rows(job.late_reports(), "temp_c") == [(30.0,)]


def test_hours_close_by_arrival_time(spark, tmp_path):
    rows = [
        make_report("KAAA", 0.5, tmp="100"),
        make_report("KBBB", 900, received=1, tmp="10"),
        make_report("KAAA", 0.7, received=2.99, tmp="200"),
        make_report("KAAA", 0.9, received=3, tmp="900"),
        make_report("KAAA", 4, tmp="50"),
    ]
    job = ClosedHoursStream(spark, str(tmp_path))
    with stopped_before_writing("open_hours/1/_progress.json"):
        replay(job, make_reports_df(spark, rows), n_batches=5)
    replay(job, make_reports_df(spark, rows), n_batches=5)

    columns = ("icao", "hour_ts", "n_reports", "temp_c")
    closed_hours = [("KAAA", at(0), 2, 15.0)]
    assert sorted_rows(job.read(), *columns) == closed_hours
    assert sorted_rows(job.late_reports(), "temp_c") == [(90.0,)]
    for _ in range(2):
        job.finish()
    open_hours = [("KAAA", at(4), 1, 5.0), ("KBBB", at(900), 1, 1.0)]
    assert sorted_rows(job.read(), *columns) == closed_hours + open_hours
    with pytest.raises(GroundstopError, match="has been finished"):
        replay(job, make_reports_df(spark, [*rows, make_report("KAAA", 9)]))


def test_latest_conditions_track_each_measure_independently(spark, tmp_path):
    rows = [
        make_report("KAAA", 2, received=10, tmp="20", vis="500"),
        make_report("KAAA", 2, received=11, tmp="30"),
        make_report("KAAA", 3, received=12, vis="100"),
        make_report("KAAA", 1, received=13, tmp="990", cig="300"),
    ]
    job = LatestConditionsStream(spark, str(tmp_path))
    replay(job, make_reports_df(spark, rows))
    # Delete the last checkpoint commit so Spark reprocesses a batch already written to the table.
    for path in (tmp_path / "checkpoint" / "commits").glob("*2*"):
        path.unlink()
    replay(job, make_reports_df(spark, rows))
    assert sorted_rows(job.read()) == [
        ("KAAA", 4, at(3), 3.0, None, None, 100.0, 300.0)
    ]


def test_nowcast_matches_batch_with_bounded_state_per_airport(
    spark, raw, small_dir, tmp_path
):
    model = SavedModel.load(spark, small_dir)
    job = NowcastStream(spark, str(tmp_path), model)
    replay(job, raw, n_batches=4)

    hourly_df = weather.hourly_weather(decode_observations(raw))
    features_df = weather.with_features(weather.fill_weather(hourly_df, "airport"))
    latest_df = hourly_df.groupBy("icao").agg(F.max("hour_ts").alias("hour_ts"))
    expected_df = model.score(
        weather.with_interactions(features_df.join(latest_df, latest_df.columns))
    )
    assert_same_table(job.read(), expected_df.select(job.read().columns))
    state_counts_df = (
        spark.read.parquet(f"{tmp_path}/recent_hours/data")
        .groupBy("icao", "copy")
        .count()
    )
    assert max(sorted_rows(state_counts_df, "count")) <= (17,)


def test_stream_join_handles_either_side_arriving_first(spark, tmp_path):
    def make_flight(dep_time, received_hour, delay):
        base_fields = {
            "op_unique_carrier": "WN",
            "origin": "AAA",
            "fl_date": "2022-03-13",
        }
        return {
            **base_fields,
            "crs_dep_time": dep_time,
            "arr_delay": delay,
            "received_at": at(received_hour),
        }

    reports = [
        make_report("KAAA", 1),
        make_report("KAAA", 5),
        make_report("KAAA", 2, received=5000),
    ]
    flights = [
        make_flight(200, 1, 4.0),
        make_flight(100, 30, 10.0),
        make_flight(130, 9000, 20.0),
    ]
    targets_df = create_small_dataframe(spark, [("KAAA",)], "icao string")
    job = WeatherFlightJoinStream(spark, str(tmp_path), targets_df)
    with stopped_before_writing("pairs/even_manifest.json"):
        replay(job, make_reports_df(spark, reports), make_df(spark, FLIGHTS, flights))
    replay(job, make_reports_df(spark, reports), make_df(spark, FLIGHTS, flights))
    actual = sorted_rows(
        job.read(), "hour_ts", "n_reports", "n_flights", "avg_arr_delay"
    )
    assert actual == [(at(1), 1, 2, 15.0), (at(2), 1, 1, 4.0)]


def test_file_stream_ingests_each_file_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    valid_csv = b"DATE,TMP,WND,VIS\n2022-03-13T02:10:00,55\n"
    # The empty and truncated files are synthetic test cases.
    file_batches = [
        {"KAAA_1.csv": valid_csv, "KAAA_2.csv": b"", "KAAA_3.csv.tmp": valid_csv},
        {"KBBB_1.csv": valid_csv, "KBBB_2.csv": valid_csv + b'"'},
        {"KCCC_1.csv": b""},
    ]
    for batch in file_batches:
        for name, content in batch.items():
            (landing_dir / name).write_bytes(content)
        job = WeatherFileStream(spark, str(tmp_path / "job"))
        job.watch(str(landing_dir)).awaitTermination()
    assert sorted_rows(job.read(), "file_name", "temp_c") == [
        ("KAAA_1.csv", 5.5),
        ("KBBB_1.csv", 5.5),
    ]
    assert sorted_rows(job.rejects(), "file_name", "reason") == [
        ("KAAA_2.csv", "empty"),
        ("KBBB_2.csv", "unreadable"),
        ("KCCC_1.csv", "empty"),
    ]


def test_stream_job_rerun_is_idempotent(spark, small_dir, tmp_path):
    first_result = streams.stream_score_scenarios(
        spark, small_dir, str(tmp_path)
    ).toArrow()
    assert_same_table(
        streams.stream_score_scenarios(spark, small_dir, str(tmp_path)), first_result
    )
