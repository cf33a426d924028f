"""Tests for ingestion from a CSV catalogue to landed files, using synthetic station data."""

import io
from dataclasses import replace
from hashlib import sha256
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from groundstop.config import Settings
from groundstop.errors import GroundstopError
from groundstop.plans import ingestion, pipeline
from groundstop.session import create_small_dataframe
from groundstop.sources import downloads, landing
from groundstop.sources.folders import Folder
from groundstop.sources.schemas import OBSERVATIONS, REMOTE_RESPONSES
from tests.support import at, make_report, sorted_rows, write_input

CATALOGUE = """USAF,WBAN,STATION NAME,CTRY,ICAO
900000,1,"NO FILE, ""OLD""
TOWER",US,KAAA
012345,3927,FIRST,US,KAAA
012345,3927,FIRST,US,KAAA
000002,99999,SECOND,US,KAAA
000003,3,ELSEWHERE,US,KZZZ
000004,4,UNREACHABLE,US,KBBB
"""
REMOTE_FILES = (
    "remote_path\n2022/01234503927.csv\n2022/00000299999.csv\n2022/00000400004.csv\n"
)
SETTINGS = Settings(airports=("KAAA", "KBBB"), years=(2022,), from_files=True)


def settings_for_source(url: str) -> Settings:
    return replace(SETTINGS, source_url=url)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "stations.csv").write_text(CATALOGUE)
    (tmp_path / "remote_files.csv").write_text(REMOTE_FILES)
    return str(tmp_path)


def test_station_list_keeps_leading_zeros_and_catalogue_order(spark, folder, tmp_path):
    stations_df = ingestion.prepare_stations(spark, folder, folder, SETTINGS)
    assert sorted_rows(stations_df, "line_no", "station_id", "station_name")[:2] == [
        (1, "90000000001", 'NO FILE, "OLD"\nTOWER'),
        (2, "01234503927", "FIRST"),
    ]
    (export_path,) = (tmp_path / "station_list.csv").glob("*.csv")
    lines = export_path.read_text().splitlines()
    assert lines[0] == "line_no,usaf,wban,icao,station_name,station_id"
    assert "2,012345,03927,KAAA,FIRST,01234503927" in lines


def test_download_falls_back_to_next_station_and_is_not_repeated(
    spark, folder, tmp_path
):
    source_dir = tmp_path / "source"
    (source_dir / "2022").mkdir(parents=True)
    (source_dir / "2022" / "00000299999.csv").write_bytes(b"reports")
    plan_df = ingestion.plan_ingestion(spark, folder, SETTINGS)
    assert sorted_rows(plan_df, "icao", "station_id") == [
        ("KAAA", "01234503927"),
        ("KBBB", "00000400004"),
    ]

    log_df = ingestion.download_station_files(
        spark, folder, folder, settings_for_source(source_dir.as_uri())
    )
    assert sorted_rows(
        log_df, "target_file", "outcome", "n_attempts", "remote_path"
    ) == [
        ("KAAA_2022.csv", "downloaded", 2, "2022/00000299999.csv"),
        ("KBBB_2022.csv", "failed", 1, None),
    ]
    assert (tmp_path / "weather_files" / "KAAA_2022.csv").read_bytes() == b"reports"
    assert sorted_rows(ingestion.plan_ingestion(spark, folder, SETTINGS), "icao") == [
        ("KBBB",)
    ]


def test_download_tries_every_station_when_listing_is_missing(spark, folder, tmp_path):
    (tmp_path / "remote_files.csv").unlink()
    log_df = ingestion.download_station_files(
        spark, folder, folder, settings_for_source(folder)
    )
    assert all(
        "No such file" in error for (error,) in sorted_rows(log_df, "last_error")
    )
    assert sorted_rows(log_df, "target_file", "n_attempts") == [
        ("KAAA_2022.csv", 3),
        ("KBBB_2022.csv", 1),
    ]


def test_fetch_retries_only_transient_errors(monkeypatch):
    def make_http_error(code):
        return HTTPError("unused", code, "", None, None)

    responses = [
        make_http_error(503),
        URLError(TimeoutError()),
        b"reports",
        make_http_error(404),
        b"part",
        b"spare",
    ]

    def fake_urlopen(url, timeout):
        if isinstance(response := responses.pop(0), Exception):
            raise response
        return addinfourl(
            io.BytesIO(response), {}, url, 206 if response == b"part" else 200
        )

    monkeypatch.setattr(downloads, "urlopen", fake_urlopen)
    monkeypatch.setattr(downloads, "RETRY_PAUSES_SECONDS", (0, 0))
    assert downloads.fetch("unused") == b"reports"
    with pytest.raises(HTTPError):
        downloads.fetch("unused")
    with pytest.raises(OSError, match="HTTP 206"):
        downloads.fetch("unused")
    assert responses == [b"spare"]


def test_invalid_source_url_fails_fast(spark, folder, tmp_path):
    expected_errors = {
        "gopher://host/x": "the scheme must be",
        f"{folder}/absent": "no folder",
    }
    for url, message in expected_errors.items():
        with pytest.raises(GroundstopError, match=message):
            ingestion.download_station_files(
                spark, folder, folder, settings_for_source(url)
            )
    assert not (tmp_path / "weather_files").exists()


def test_backfill_cleans_downloads_with_existing_observations(spark, folder, tmp_path):
    header = b"DATE,TMP,WND,VIS\n"
    responses = {
        "2022/01234503927.csv": (206, header + b"2022-03-13T00:10:00,999\n"),
        "2022/00000299999.csv": (
            200,
            header + b"2022-03-13T00:10:00,300\n2022-03-13T01:00:00,70\nx\n",
        ),
        "2022/00000400004.csv": (200, b"<html>Down for maintenance</html>"),
    }
    response_rows = [
        dict(zip(REMOTE_RESPONSES.types, (path, *response)))
        for path, response in responses.items()
    ]
    write_input(tmp_path, REMOTE_RESPONSES, response_rows)
    existing_reports = [
        make_report("KAAA", 0, tmp="100", source_file="KAAA_2021.csv"),
        make_report("KZZZ", 0),
    ]
    write_input(tmp_path, OBSERVATIONS, existing_reports)

    out_dir = f"{folder}/out"
    settings = replace(SETTINGS, from_files=False)
    columns = ("icao", "hour_ts", "n_reports", "n_downloaded", "temp_c")
    expected = [
        ("KAAA", at(0), 2, 1, 20.0),
        ("KAAA", at(1), 1, 1, 7.0),
        ("KZZZ", at(0), 1, 0, 7.0),
    ]
    for outcome in ("downloaded", "skipped"):
        cleaned_df = ingestion.backfill_weather(spark, folder, out_dir, settings)
        log_df = spark.read.parquet(f"{out_dir}/download_log.parquet")
        assert sorted_rows(cleaned_df, *columns) == expected
        assert sorted_rows(log_df, "outcome") == [(outcome,)] * 2

    steps = ["prepare_stations", "download", "clean_weather"]
    pipeline.run_all_steps(spark, folder, f"{folder}/steps", settings, steps)
    stored_df = spark.read.parquet(f"{folder}/steps/clean_weather.parquet")
    assert sorted_rows(stored_df, *columns) == expected


def test_landed_files_are_never_overwritten(spark, tmp_path):
    def land(contents):
        files_df = create_small_dataframe(
            spark, contents.items(), "file_name string, file_bytes binary"
        )
        return landing.land_files(files_df, str(tmp_path))

    initial_files = {"KAAA_1.csv": b"first", "KAAA_a:b [1]*.csv": b""}
    new_files = {"KAAA_3.csv": b"new"}
    assert sorted_rows(land(initial_files), "outcome") == [("landed",)] * 2
    log_df = land({**initial_files, "KAAA_1.csv": b"changed", **new_files})
    assert {
        path.name: path.read_bytes() for path in tmp_path.iterdir()
    } == initial_files | new_files
    assert sorted_rows(landing.add_file_checksums(log_df, str(tmp_path))) == sorted(
        (
            name,
            "landed" if name in new_files else "skipped",
            len(content),
            sha256(content).hexdigest(),
        )
        for name, content in (initial_files | new_files).items()
    )


def test_failed_write_leaves_no_file_at_target_path(tmp_path):
    folder = Folder(f"file:{tmp_path}")
    with pytest.raises(TypeError):
        folder.add("KAAA_1.csv", None)
    assert not folder.has("KAAA_1.csv") and folder.listing() == []
