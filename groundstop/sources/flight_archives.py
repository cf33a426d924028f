"""Read raw flight archives: ZIP files containing one CSV each."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.functions.numbers import finite, try_parse_double, whole_number
from groundstop.operators.flights import (
    FLIGHT_COLUMNS,
    OUTCOMES,
    REPORTED_COLUMNS,
    target_origins,
)
from groundstop.session import broadcast_if_small
from groundstop.sources.delimited import (
    RecordBlock,
    FileFormat,
    FileRejectedError,
    ScanResult,
    read_csv_blocks,
    scan_files,
)

_COLUMN_MAPPING = {name.upper(): name for name in REPORTED_COLUMNS}


def _read_member_records(archive: zipfile.ZipFile) -> Iterator[RecordBlock]:
    members = archive.infolist()
    if len(members) != 1:
        raise FileRejectedError("not_one_member")
    try:
        blocks = read_csv_blocks(archive.open(members[0]))
        first_block = next(blocks, None)
        if first_block is None:
            raise FileRejectedError("bad_csv")
        yield first_block
        yield from blocks
    except (UnicodeDecodeError, csv.Error) as error:
        raise FileRejectedError("bad_csv") from error


def _is_valid_zip(content: bytes) -> bool:
    try:
        return zipfile.ZipFile(io.BytesIO(content)).testzip() is None
    except MemoryError:
        raise
    except Exception:
        # Corrupt data raises codec-specific exceptions with no common base class.
        return False


def _read_records(content: bytes) -> Iterator[RecordBlock]:
    if not content:
        raise FileRejectedError("empty")
    try:
        yield from _read_member_records(zipfile.ZipFile(io.BytesIO(content)))
    except Exception as error:
        # ZIP corruption takes precedence over any CSV errors it causes.
        if _is_valid_zip(content):
            raise
        raise FileRejectedError("bad_zip") from error


FLIGHT_ARCHIVE = FileFormat(
    label="flight archives",
    pattern="T_ONTIME_REPORTING_*.zip",
    cells=_COLUMN_MAPPING,
    required=tuple(_COLUMN_MAPPING),
    read=_read_records,
)


def _parse_numeric_columns(df: DataFrame) -> DataFrame:
    parsed = {
        name: try_parse_double(F.col(name)) for name in ("crs_dep_time", *OUTCOMES)
    }
    departure_time = whole_number(F.col("crs_dep_time"))
    validated = {
        "crs_dep_time": departure_time,
        **{name: finite(name) for name in OUTCOMES},
    }
    return df.withColumns(parsed).withColumns(validated)


def scan_flight_archives(
    archives: DataFrame,
    target_airports: DataFrame | None = None,
    carrier: str | None = None,
) -> ScanResult:
    """Return typed flight records from valid archives, along with each archive's status.

    The optional `target_airports` (origin) and `carrier` filters are applied before staging.
    """

    def filter_and_parse(df: DataFrame) -> DataFrame:
        is_status_row = F.isnull("record_no")
        if carrier is not None:
            df = df.filter(is_status_row | (F.col("op_unique_carrier") == carrier))
        if target_airports is not None:
            origins = (
                target_origins(target_airports)
                .distinct()
                .withColumn("is_target", F.lit(True))
            )
            joined = df.join(broadcast_if_small(origins), "origin", "left")
            df = joined.filter(is_status_row | F.col("is_target")).drop("is_target")
        return _parse_numeric_columns(df)

    scan = scan_files(archives, FLIGHT_ARCHIVE, filter_and_parse)
    flights = scan.records.withColumnRenamed("file_name", "source_file").select(
        *FLIGHT_COLUMNS
    )
    return ScanResult(flights, scan.verdicts)
