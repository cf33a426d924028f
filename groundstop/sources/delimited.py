"""Read multiple CSV files, each with its own header.

Spark's CSV reader applies one header to all files, which misaligns columns when layouts
differ. It also cannot read ZIP archives or reject an entire file. Here, tasks parse files
into string fields in one streaming pass; all other processing is left to Spark.
"""

from __future__ import annotations

import codecs
import csv
import io
import logging
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, repeat
from operator import itemgetter
from typing import BinaryIO
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from groundstop.errors import MissingInputError
from groundstop.session import MAX_BROADCAST_ROWS, stage
from groundstop.sources.folders import repartition_files

log = logging.getLogger(__name__)

_BYTE_ORDER_MARK = codecs.BOM_UTF8.decode()
# csv.reader treats a bare CR as a line ending. Surrogates are safe sentinels: UTF-8 excludes them.
_BARE_CARRIAGE_RETURN = re.compile("\r(?!\n)")
_RETURN_MASK, _END_MARK = "\ud800", "\ud801"
_CHUNK_SIZE_CHARS = 1 << 18
_BLOCK_RECORDS = 500
_ROWS_PER_BATCH = 10_000
_MAX_CELL_CHARS = 2**31 - 1
_FILE_STATUS_FIELDS = {
    "header": pa.list_(pa.string()),
    "n_records": pa.int64(),
    "reason": pa.string(),
    "missing_columns": pa.string(),
}

RecordBlock = list[list[str]]


class FileRejectedError(Exception):
    """Raised when a file cannot be loaded. The argument is the rejection reason."""


@dataclass(frozen=True)
class FileFormat:
    """Specification of an input file format.

    Attributes:
        label: Display name used in log and error messages.
        pattern: Glob pattern matching fully written files.
        cells: Mapping from source header names to output column names.
        required: Required header names. Files missing any of them are rejected.
        read: Parses file bytes into record blocks, header first, or raises `FileRejectedError`.
    """

    label: str
    pattern: str
    cells: Mapping[str, str]
    required: tuple[str, ...]
    read: Callable[[bytes], Iterator[RecordBlock]]

    def require(self, files: DataFrame) -> DataFrame:
        """Return `files`, or raise `MissingInputError` if it is empty."""
        if files.isEmpty():
            raise MissingInputError(
                f"There are no {self.label} named like {self.pattern}."
            )
        return files


@dataclass(frozen=True)
class ScanResult:
    """Records from valid files, and each file's status in the `inspect_files` schema."""

    records: DataFrame
    verdicts: DataFrame


def read_csv_blocks(stream: BinaryIO) -> Iterator[RecordBlock]:
    """Yield non-empty blocks of UTF-8 CSV records, skipping blank lines. Lines end in LF or CRLF.

    Raises `csv.Error` if the input ends inside a quoted field.
    """
    csv.field_size_limit(_MAX_CELL_CHARS)
    has_bare_cr = False

    def read_chunks() -> Iterator[Iterable[str]]:
        nonlocal has_bare_cr
        text, bom = (
            io.TextIOWrapper(stream, encoding="utf-8", newline="\n"),
            _BYTE_ORDER_MARK,
        )
        while chunk := text.read(_CHUNK_SIZE_CHARS) + text.readline():
            chunk, n_masked = _BARE_CARRIAGE_RETURN.subn(
                _RETURN_MASK, chunk.removeprefix(bom)
            )
            has_bare_cr, bom = has_bare_cr or n_masked > 0, ""
            yield io.StringIO(chunk, newline="\n")
        yield [f"{_END_MARK},{_END_MARK}"]

    records = filter(None, csv.reader(chain.from_iterable(read_chunks())))
    while block := list(islice(records, _BLOCK_RECORDS)):
        # The EOF sentinels parse as a separate record unless a quoted field is unterminated.
        if block[-1][-1].endswith(_END_MARK) and block.pop() != [_END_MARK, _END_MARK]:
            raise csv.Error("the text ends inside a quoted cell")
        if has_bare_cr:
            block = [
                [field.replace(_RETURN_MASK, "\r") for field in record]
                for record in block
            ]
        if block:
            yield block


def _parse_file_columns(
    content: bytes, kind: FileFormat, wanted: list[str]
) -> Iterator[dict]:
    """Yield the selected columns of each record block, followed by the file's status row."""
    status = {"n_records": 0}
    try:
        blocks = kind.read(content)
        header, *first_block = next(blocks)
        status["header"] = header
        missing = [column for column in kind.required if column not in header]
        column_indices = {
            kind.cells[name]: header.index(name) for name in wanted if name in header
        }
        for block in filter(None, chain([first_block], blocks)):
            offset = status["n_records"]
            status["n_records"] += len(block)
            if column_indices and not missing:
                if min(map(len, block)) < len(header):
                    block = [record + [""] * len(header) for record in block]
                columns = {
                    name: map(itemgetter(index), block)
                    for name, index in column_indices.items()
                }
                yield {
                    "record_no": range(offset + 1, offset + 1 + len(block)),
                    **columns,
                }
        if missing:
            status.update(reason="missing_column", missing_columns=",".join(missing))
    except FileRejectedError as error:
        status["reason"] = str(error)
    yield {"record_no": [None], "verdict": [status]}


def _scan_batches(
    batches: Iterable[pa.RecordBatch],
    kind: FileFormat,
    wanted: list[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    buffer = {column: [] for column in schema.names}
    for name, content in (file for batch in batches for file in zip(*batch.columns)):
        for columns in _parse_file_columns(content.as_py(), kind, wanted):
            n_rows = len(columns["record_no"])
            columns["file_name"] = repeat(name.as_py(), n_rows)
            for column, values in buffer.items():
                values.extend(columns.get(column, repeat(None, n_rows)))
            if len(buffer["file_name"]) >= _ROWS_PER_BATCH:
                yield pa.record_batch(buffer, schema=schema)
                buffer = {column: [] for column in schema.names}
    yield pa.record_batch(buffer, schema=schema)


def _scan(files: DataFrame, kind: FileFormat, wanted: list[str]) -> DataFrame:
    schema = pa.schema(
        {
            "file_name": pa.string(),
            "record_no": pa.int64(),
            "verdict": pa.struct(_FILE_STATUS_FIELDS),
            **{kind.cells[name]: pa.string() for name in wanted},
        }
    )
    scan_partition = partial(_scan_batches, kind=kind, wanted=wanted, schema=schema)
    contents = repartition_files(files.select("file_name", "file_bytes"))
    return contents.mapInArrow(scan_partition, from_arrow_schema(schema))


def inspect_files(files: DataFrame, kind: FileFormat) -> DataFrame:
    """Return each file's `header`, `n_records` and rejection `reason`, if any."""
    return _scan(files, kind, []).select("file_name", "verdict.*")


def get_rejected_files(statuses: DataFrame) -> DataFrame:
    """Filter the output of `inspect_files` to rejected files."""
    return statuses.where(F.isnotnull("reason")).select(
        "file_name", "reason", "missing_columns"
    )


def scan_files(
    files: DataFrame,
    kind: FileFormat,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    slot: UUID | None = None,
) -> ScanResult:
    """Read the files once, log rejection counts, and drop all records from rejected files.

    Empty fields become null. `transform` may cast columns and filter records before they are
    staged under the ID `slot`. It must keep rows with a null `record_no`, which hold file statuses.
    """
    df = _scan(files, kind, list(kind.cells)).replace(
        "", None, list(kind.cells.values())
    )
    df = stage(transform(df) if transform else df, slot)
    statuses = df.where(F.isnull("record_no")).select("file_name", "verdict.*")
    records = df.where(F.isnotnull("record_no")).drop("verdict")

    rejected_files = get_rejected_files(statuses)
    if counts_by_reason := dict(
        sorted(rejected_files.groupBy("reason").count().collect())
    ):
        log.warning("Skipped broken %s, by reason: %s.", kind.label, counts_by_reason)
        rejected_names = rejected_files.select("file_name")
        can_broadcast = sum(counts_by_reason.values()) <= MAX_BROADCAST_ROWS
        records = records.join(
            F.broadcast(rejected_names) if can_broadcast else rejected_names,
            "file_name",
            "left_anti",
        )
    return ScanResult(records, statuses)
