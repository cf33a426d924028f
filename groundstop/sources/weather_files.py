"""Raw weather files: one CSV per airport, with the airport identified only by the file name."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from uuid import UUID

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.functions.codes import (
    extract_icao_from_file_name,
    concat_matching_names,
)
from groundstop.operators.decode import PACKED_FIELD_SPECS, OPTIONAL_PACKED_COLUMNS
from groundstop.sources.delimited import (
    RecordBlock,
    FileFormat,
    FileRejectedError,
    ScanResult,
    read_csv_blocks,
    inspect_files,
    scan_files,
)
from groundstop.sources.schemas import WEATHER_FILES


def _records(content: bytes) -> Iterator[RecordBlock]:
    n_columns = 0
    try:
        for block in read_csv_blocks(io.BytesIO(content)):
            n_columns = n_columns or len(block[0])
            if max(map(len, block)) > n_columns:
                raise FileRejectedError("unreadable")
            yield block
    except (UnicodeDecodeError, csv.Error) as error:
        raise FileRejectedError("unreadable") from error
    if not n_columns:
        raise FileRejectedError("empty")


WEATHER_FILE = FileFormat(
    label="weather files",
    pattern="*.csv",
    cells={"DATE": "obs_date", **{name.upper(): name for name in PACKED_FIELD_SPECS}},
    required=("DATE", "TMP", "WND", "VIS"),
    read=_records,
)


def landing_folder(parent: str) -> str:
    """Return the landing path for raw weather files under an input or output folder."""
    return f"{parent}/{WEATHER_FILES.name}"


def scan_weather_files(files: DataFrame, slot: UUID | None = None) -> ScanResult:
    """Extract raw reports from valid weather files, adding `icao` from the file name."""
    scan = scan_files(files, WEATHER_FILE, slot=slot)
    records_df = scan.records.select(
        "file_name",
        "record_no",
        extract_icao_from_file_name("file_name").alias("icao"),
        *WEATHER_FILE.cells.values(),
    )
    return ScanResult(records_df, scan.verdicts)


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Summarize valid files by header, listing the optional columns missing from each header."""
    is_missing = {
        name.upper(): ~F.array_contains("header", name.upper())
        for name in OPTIONAL_PACKED_COLUMNS
    }
    headers_df = (
        inspect_files(files, WEATHER_FILE)
        .filter(F.isnull("reason"))
        .select(
            F.array_join("header", ",").alias("header"),
            concat_matching_names(is_missing).alias("absent_optional"),
            extract_icao_from_file_name("file_name").alias("icao"),
            "n_records",
        )
    )
    return headers_df.groupBy("header").agg(
        F.count("*").alias("n_files"),
        F.count_distinct("icao").alias("n_airports"),
        F.sum("n_records").alias("n_records"),
        F.min("absent_optional").alias("absent_optional"),
    )
