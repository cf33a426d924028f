"""Test reading raw weather files and flight archives. The corrupt files here are synthetic."""

import csv
import io
import zipfile
from fnmatch import fnmatchcase

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groundstop.config import Settings
from groundstop.errors import MissingInputError
from groundstop.operators import weather
from groundstop.operators.decode import decode_observations
from groundstop.plans import files, ingestion, ingestion_sql, streams
from groundstop.plans.inputs import JobInputs
from groundstop.session import checkpoint, create_small_dataframe, stage
from groundstop.sources import delimited
from groundstop.sources.delimited import read_csv_blocks
from groundstop.sources.schemas import FILTERED_FLIGHTS, OBSERVATIONS, build_schema
from tests import raw_files
from tests.raw_files import make_zip
from tests.support import assert_rows, assert_same_table, make_reports_df, sorted_rows

WEATHER_HEADER = b"DATE,TMP,WND,VIS\n"
FLIGHT_HEADER = ",".join(raw_files.FLIGHT_COLUMNS).encode() + b"\n"
FLIGHT_ROW = b"2022-01-05,WN,AAA,0630,-4.00,0.00,0.00\n"
CSV_PIECES = [b'"', b",", b"\n", b"\r\n", b"\r", b"a", b" ", b"\xef\xbb\xbf", b"\xff"]
SINGLE_AIRPORT_SETTINGS = Settings(airports=("KAAA",))


def make_input_folder(tmp_path, name: str, contents: dict[str, bytes]) -> str:
    (tmp_path / name).mkdir()
    for file_name, content in contents.items():
        (tmp_path / name / file_name).write_bytes(content)
    return str(tmp_path)


@settings(max_examples=2000, database=None, derandomize=True)
@given(st.lists(st.sampled_from(CSV_PIECES)))
def test_records_match_reference_parser(fragments):
    content = b"".join(fragments)
    try:
        actual = [
            record for block in read_csv_blocks(io.BytesIO(content)) for record in block
        ]
    except (csv.Error, UnicodeDecodeError):
        actual = None
    assert actual == raw_files.split_records(content)


def test_each_weather_file_is_parsed_with_its_own_header(spark, tmp_path):
    long_remark = b'"' + b"x" * 200_000 + b'\n""y"""'
    contents = {
        "KAAA_1.csv": b'\xef\xbb\xbf\r\nVIS,WND,TMP,DATE,TMP\r\n\r\nv,w," t,1",d,second\r\nshort',
        "KBBB_a b%20.csv": b"REM,DATE,TMP,WND,VIS,AA1\n"
        + long_remark
        + b',d,"",w,v,a\n',
        "KCCC_1.csv": WEATHER_HEADER,
        "KDDD_1.csv.tmp": WEATHER_HEADER + b"d,t,w,v\n",
        "KDDD_1.CSV": WEATHER_HEADER + b"d,t,w,v\n",
    }
    result_df = files.read_weather_files(
        spark, make_input_folder(tmp_path, "weather_files", contents)
    )
    assert sorted_rows(result_df) == [
        ("KAAA_1.csv", 1, "KAAA", "d", " t,1", None, "w", "v", None, None, None),
        ("KAAA_1.csv", 2, "KAAA", None, None, None, None, "short", None, None, None),
        ("KBBB_a b%20.csv", 1, "KBBB", "d", None, None, "w", "v", None, "a", None),
    ]


def test_bare_carriage_return_is_preserved_in_cell(spark, tmp_path):
    contents = {"KAAA_1.csv": WEATHER_HEADER + b'd,a\rb,"c\rd",v\r\ne,"t"\r,w,v\r'}
    result_df = files.read_weather_files(
        spark, make_input_folder(tmp_path, "weather_files", contents)
    )
    assert sorted_rows(result_df, "record_no", "obs_date", "tmp", "wnd", "vis") == [
        (1, "d", "a\rb", "c\rd", "v"),
        (2, "e", "t\r", "w", "v\r"),
    ]


@pytest.mark.parametrize("n_records", [499, 500, 501, 100_000])
def test_records_are_not_split_at_block_boundaries(n_records):
    content = b"\xef\xbb\xbf" + b'\xef\xbb\xbf,"a\r\nb"\r\n' * n_records
    actual = [
        record for block in read_csv_blocks(io.BytesIO(content)) for record in block
    ]
    assert actual == [["\N{BYTE ORDER MARK}", "a\r\nb"]] * n_records


def test_observations_csv_supports_multiline_values(spark, small_dir, tmp_path):
    observations_pdf = pq.read_table(f"{small_dir}/observations.parquet").to_pandas()
    observations_pdf.loc[::7, "rem"] = 'first line\nKXXX_1.csv,"second" line'
    observations_pdf.to_csv(tmp_path / "observations.csv", index=False)
    assert_same_table(
        JobInputs(spark, str(tmp_path)).decoded(), JobInputs(spark, small_dir).decoded()
    )


def test_other_carriers_and_airports_are_filtered_before_staging(
    spark, tmp_path, monkeypatch
):
    staged_dfs = []
    monkeypatch.setattr(
        delimited, "stage", lambda df, slot: staged_dfs.append(df) or stage(df)
    )
    csv_bytes = (
        FLIGHT_HEADER
        + FLIGHT_ROW
        + FLIGHT_ROW.replace(b"WN", b"4Q")
        + FLIGHT_ROW.replace(b"AAA", b"BBB")
    )
    input_dir = make_input_folder(
        tmp_path, "flight_archives", {"T_ONTIME_REPORTING_1.zip": make_zip(csv_bytes)}
    )
    files.load_flights(spark, input_dir, settings=SINGLE_AIRPORT_SETTINGS)
    assert sorted_rows(*staged_dfs, "op_unique_carrier", "origin") == [
        (None, None),
        ("WN", "AAA"),
    ]


def test_invalid_weather_files_are_reported_and_skipped(spark, tmp_path, caplog):
    valid_prefix = WEATHER_HEADER + b"d,t,w,v\n" * 25_000
    cases = {
        "KAAA_1.csv": (b"", "empty", None),
        "KAAA_2.csv": (b"\xef\xbb\xbf\r\n\n", "empty", None),
        "KAAA_3.csv": (valid_prefix + b"\xff", "unreadable", None),
        "KAAA_4.csv": (valid_prefix + b'd,"t\n', "unreadable", None),
        "KAAA_5.csv": (b"DATE\nd,surplus\n", "unreadable", None),
        "KAAA_6.csv": (b"date,TMP,WND, VIS\nd,t,w,v\n", "missing_column", "DATE,VIS"),
    }
    input_dir = make_input_folder(
        tmp_path, "weather_files", {name: c[0] for name, c in cases.items()}
    )
    assert_rows(
        files.weather_file_rejects(spark, input_dir),
        [(n, *c[1:]) for n, c in cases.items()],
    )
    assert files.read_weather_files(spark, input_dir).isEmpty()
    assert "{'empty': 2, 'missing_column': 1, 'unreadable': 3}" in caplog.text


def test_flight_columns_are_cast_to_schema_types(spark, tmp_path):
    records = (
        b"x,WN,AAA,530.0, 7 ,nan,12 min,surplus\n,WN,AAA,530.5\nx,wn,AAA\nx,WN,AAA \n"
    )
    contents = {
        "T_ONTIME_REPORTING_1.zip": make_zip(
            b"\xef\xbb\xbf" + FLIGHT_HEADER + FLIGHT_ROW * 2 + records
        ),
        "T-ONTIME-REPORTING-2.zip": make_zip(FLIGHT_HEADER + FLIGHT_ROW),
    }
    input_dir = make_input_folder(tmp_path, "flight_archives", contents)
    assert sorted_rows(
        files.load_flights(spark, input_dir, settings=SINGLE_AIRPORT_SETTINGS).drop(
            "source_file"
        )
    ) == [
        (None, "WN", "AAA", None, None, None, None),
        *[("2022-01-05", "WN", "AAA", 630, -4.0, 0.0, 0.0)] * 2,
        ("x", "WN", "AAA", 530, 7.0, None, None),
    ]


def test_invalid_archives_are_reported_and_skipped(spark, tmp_path):
    csv_bytes = FLIGHT_HEADER + FLIGHT_ROW * 1000
    uncompressed_zip = make_zip(csv_bytes, compression=zipfile.ZIP_STORED)
    two_member_zip = make_zip(csv_bytes, csv_bytes, compression=zipfile.ZIP_STORED)
    cases = [
        (b"", "empty", None),
        (make_zip(csv_bytes)[:-30], "bad_zip", None),
        (uncompressed_zip.replace(b"0630", b"0631", 1), "bad_zip", None),
        (uncompressed_zip.replace(b"0630", b"063\xff", 1), "bad_zip", None),
        (two_member_zip.replace(b"0630", b"0631", 1), "bad_zip", None),
        (make_zip(), "not_one_member", None),
        (make_zip(csv_bytes, csv_bytes), "not_one_member", None),
        (make_zip(b"\n"), "bad_csv", None),
        (make_zip(csv_bytes + b"\xff"), "bad_csv", None),
        (make_zip(b'ORIGIN\n"AAA'), "bad_csv", None),
        (
            make_zip(csv_bytes.replace(b"ED", b"Ed")),
            "missing_column",
            "CANCELLED,DIVERTED",
        ),
    ]
    cases_by_file = {
        f"T_ONTIME_REPORTING_{index}.zip": case for index, case in enumerate(cases)
    }
    input_dir = make_input_folder(
        tmp_path, "flight_archives", {name: c[0] for name, c in cases_by_file.items()}
    )
    expected = [(name, *case[1:]) for name, case in cases_by_file.items()]
    assert_rows(files.flight_archive_rejects(spark, input_dir), expected)
    assert files.load_flights(
        spark, input_dir, settings=SINGLE_AIRPORT_SETTINGS
    ).isEmpty()


def test_jobs_raise_when_no_files_match(spark, tmp_path):
    make_input_folder(tmp_path, "weather_files", {"KAAA_1.csv.tmp": WEATHER_HEADER})
    input_dir = make_input_folder(tmp_path, "flight_archives", {})
    with pytest.raises(MissingInputError, match="no weather files"):
        files.clean_weather_files(spark, input_dir)
    with pytest.raises(MissingInputError, match="no flight archives"):
        files.load_flights(spark, input_dir, settings=SINGLE_AIRPORT_SETTINGS)


def read_with_reference_parser(sql, table: str, pattern: str, parser) -> dict:
    file_rows = sorted_rows(sql(f"SELECT file_name, file_bytes FROM {table}"))
    return {
        name: parser(content)
        for name, content in file_rows
        if fnmatchcase(name, pattern)
    }


def get_rejections(parsed_files: dict) -> list[tuple]:
    return [
        (name, *rejection) for name, (rejection, _) in parsed_files.items() if rejection
    ]


def assert_merged(result_df, on_time_df, late_df, combined_df) -> None:
    on_time_keys, late_keys = (
        set(sorted_rows(df, *combined_df.columns[:2])) for df in (on_time_df, late_df)
    )
    merge_actions = {
        (True, False): "kept",
        (True, True): "updated",
        (False, True): "inserted",
    }
    expected = [
        (*row, merge_actions[row[:2] in on_time_keys, row[:2] in late_keys])
        for row in sorted_rows(combined_df)
    ]
    assert_rows(result_df, expected)


class TestSampleWeatherFiles:
    @pytest.fixture
    def read(self, sql):
        return read_with_reference_parser(
            sql, "weather_files", "*.csv", raw_files.read_weather_file
        )

    @pytest.fixture
    def records(self, spark, read):
        rows = [
            (name, record_no, name.split("_")[0], *cells)
            for name, (_, data_rows) in read.items()
            for record_no, cells in enumerate(data_rows, 1)
        ]
        string_columns = (
            "icao",
            "obs_date",
            "tmp",
            "dew",
            "wnd",
            "vis",
            "cig",
            "aa1",
            "aw1",
        )
        types = {
            "file_name": "string",
            "record_no": "bigint",
            **dict.fromkeys(string_columns, "string"),
        }
        return create_small_dataframe(spark, rows, build_schema(types))

    def test_rejects(self, spark, data_dir, read):
        assert_rows(files.weather_file_rejects(spark, data_dir), get_rejections(read))

    def test_records(self, spark, data_dir, records):
        assert_same_table(files.read_weather_files(spark, data_dir), records)

    def test_header_drift(self, spark, data_dir, sql, read):
        row_counts_by_header = {}
        rows_by_file = read_with_reference_parser(
            sql, "weather_files", "*.csv", raw_files.split_records
        )
        for name, rows in rows_by_file.items():
            if not read[name][0]:
                row_counts_by_header.setdefault(tuple(rows[0]), {})[name] = (
                    len(rows) - 1
                )
        expected = [
            (
                ",".join(header),
                len(row_counts),
                len({name[:4] for name in row_counts}),
                sum(row_counts.values()),
                ",".join(
                    name for name in ("DEW", "CIG", "AA1", "AW1") if name not in header
                ),
            )
            for header, row_counts in row_counts_by_header.items()
        ]
        assert_rows(files.weather_header_drift(spark, data_dir), expected)

    def test_cleaning(self, spark, data_dir, records):
        hourly_df = weather.hourly_weather(decode_observations(records)).drop(
            "n_reports"
        )
        filled_pdf = (
            hourly_df.toArrow().to_pandas().sort_values(["icao", "hour_ts"]).ffill()
        )
        expected = (
            filled_pdf.astype(object)
            .where(filled_pdf.notna(), None)
            .itertuples(index=False)
        )
        assert_rows(files.clean_weather_files(spark, data_dir), list(expected))

    def test_streaming(self, spark, data_dir, records):
        expected_df = decode_observations(records, keep=("file_name", "record_no"))
        assert_same_table(streams.stream_weather_files(spark, data_dir), expected_df)


def test_backfill_from_sample_source(spark, data_dir, sql):
    downloads_subquery = f"""(
        SELECT target_file AS file_name, file_bytes
        FROM ({ingestion_sql.DOWNLOAD_LOG}) JOIN remote_responses USING (remote_path)
    )"""
    rows = [
        dict(zip(OBSERVATIONS.types, (name, *cells)))
        for name, (_, data_rows) in read_with_reference_parser(
            sql, downloads_subquery, "*", raw_files.read_weather_file
        ).items()
        for cells in data_rows
    ]
    downloaded_df = decode_observations(make_reports_df(spark, rows))
    hourly_df = weather.hourly_weather(
        JobInputs(spark, data_dir).decoded().union(downloaded_df)
    )
    result_df = ingestion.backfill_weather(spark, data_dir)
    assert_same_table(
        result_df.drop("n_downloaded"), weather.fill_weather(checkpoint(hourly_df))
    )
    assert_rows(
        result_df.where("n_downloaded > 0").select("icao", "hour_ts", "n_downloaded"),
        sorted_rows(
            weather.hourly_weather(downloaded_df), "icao", "hour_ts", "n_reports"
        ),
    )


class TestSampleFlightArchives:
    @pytest.fixture
    def read(self, sql):
        pattern = "T_ONTIME_REPORTING_*.zip"
        return read_with_reference_parser(
            sql, "flight_archives", pattern, raw_files.read_flight_archive
        )

    @pytest.fixture
    def kept(self, spark, sql, read):
        origins = {
            icao[1:] for (icao,) in sorted_rows(sql("SELECT icao FROM target_airports"))
        }
        rows = [
            (name, *cells)
            for name, (_, data_rows) in read.items()
            for cells in data_rows
            if cells[1] == "WN" and cells[2] in origins
        ]
        return create_small_dataframe(spark, rows, build_schema(FILTERED_FLIGHTS.types))

    def test_rejects(self, spark, data_dir, read):
        assert_rows(files.flight_archive_rejects(spark, data_dir), get_rejections(read))

    def test_loading(self, spark, data_dir, kept):
        assert_same_table(files.load_flights(spark, data_dir), kept)
