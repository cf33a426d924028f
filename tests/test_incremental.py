"""Incremental tables apply each batch exactly once, even after an interrupted run."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from groundstop.incremental.flights import MonthlyFlights
from groundstop.incremental.late_files import LateFileTable
from groundstop.operators import weather
from groundstop.operators.decode import decode_observations
from groundstop.operators.weather import WEATHER_ROLLUP
from groundstop.plans import streams
from groundstop.plans import weather as weather_jobs
from groundstop.plans.flights import filter_flights
from groundstop.session import create_small_dataframe
from groundstop.sources.schemas import FILTERED_FLIGHTS
from groundstop.sources.weather_files import scan_weather_files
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

NEXT_MONTH = 24 * 30


def to_rows(raw):
    return weather.with_report_hour(decode_observations(raw))


def get_parquet_mtimes(folder: Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


@pytest.mark.parametrize(
    "document", ["recorded.json", "batches/base.json", "manifest.json"]
)
def test_merge_is_idempotent_per_file_name(spark, tmp_path, document):
    table = LateFileTable(
        spark, str(tmp_path), WEATHER_ROLLUP, scan_weather_files, to_rows
    )

    def merge(*file_names):
        content = b"DATE,TMP,WND,VIS\n2022-03-13T00:10:00,400\n2022-03-13T01:10:00,10\n"
        rows = [(name, content) for name in file_names]
        table.merge(
            create_small_dataframe(spark, rows, "file_name string, file_bytes binary")
        )
        return sorted_rows(table.read(), "hour_ts", "n_reports", "temp_c", "outcome")

    table.start_from(
        make_reports_df(
            spark, [make_report("KAAA", 0, tmp="100"), make_report("KAAA", 2)]
        )
    )
    with stopped_before_writing(document):
        merge("KAAA_1.csv")
    expected = [
        (at(0), 3, 30.0, "updated"),
        (at(1), 2, 1.0, "inserted"),
        (at(2), 1, None, "kept"),
    ]
    assert merge("KAAA_1.csv", "KAAA_2.csv") == merge("KAAA_2.csv") == expected


@pytest.mark.parametrize("mode", ["append", "overwrite"])
@pytest.mark.parametrize(
    ("job", "in_one_go"),
    [
        (streams.stream_hourly_weather, weather_jobs.hourly_weather),
    ],
)
def test_rerun_processes_new_source_rows(spark, tmp_path, job, in_one_go, mode):
    rows = make_messy_reports(random.Random(3))
    table_path = f"{tmp_path}/observations.parquet"
    initial_rows = rows[::2]
    new_rows = rows[1::2] + rows[:10]
    make_reports_df(spark, initial_rows).write.parquet(table_path)
    job(spark, str(tmp_path), f"{tmp_path}/out")

    make_reports_df(
        spark, new_rows if mode == "append" else initial_rows + new_rows
    ).write.parquet(table_path, mode)
    expected = in_one_go(spark, str(tmp_path)).toArrow()
    for _ in range(2):
        assert_same_table(
            job(spark, str(tmp_path), f"{tmp_path}/out")[expected.column_names],
            expected,
        )


def test_archive_reload_replaces_only_its_own_rows(spark, tmp_path):
    def make_flights_df(*file_dates):
        rows = [
            {"source_file": name, "fl_date": day, "crs_dep_time": 900}
            for name, day in file_dates
        ]
        return make_df(spark, FILTERED_FLIGHTS, rows)

    table = MonthlyFlights(spark, str(tmp_path))
    unchanged = [("b", "2022-01-02"), ("b", "2022-01-02"), ("b", "2022-03-01")]
    table.start_from(
        make_flights_df(
            ("a", "2022-01-01"), ("a", "2022-02-01"), ("c", "bad"), *unchanged
        )
    )
    march_mtimes = get_parquet_mtimes(tmp_path / "data" / "shelf=2022-03")

    archives_df = create_small_dataframe(spark, [("a",), ("c",)], "source_file string")
    table.reload(make_flights_df(("a", "2022-04-01"), *unchanged), archives_df)
    assert sorted_rows(
        table.read().groupBy("flight_month", "source_file").agg(F.count("*"))
    ) == [
        ("2022-01", "b", 2),
        ("2022-03", "b", 1),
        ("2022-04", "a", 1),
    ]
    assert get_parquet_mtimes(tmp_path / "data" / "shelf=2022-03") == march_mtimes


def test_large_month_partition_is_split_into_bounded_files(spark, tmp_path):
    flight = {"source_file": "a", "fl_date": "2022-01-01", "crs_dep_time": 900}
    rows = [{**flight, "arr_delay": float(delay)} for delay in range(3000)]
    table = MonthlyFlights(spark, str(tmp_path), task_rows=500)
    table.start_from(make_df(spark, FILTERED_FLIGHTS, rows))
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(row_counts) == table.read().count() == 3000 and max(row_counts) < 1000
