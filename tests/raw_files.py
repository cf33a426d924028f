"""Raw file builders and a slow, independent reference parser for validating the production reader."""

import io
import re
import zipfile

WEATHER_COLUMNS = ("DATE", "TMP", "DEW", "WND", "VIS", "CIG", "AA1", "AW1")
FLIGHT_COLUMNS = (
    "FL_DATE",
    "OP_UNIQUE_CARRIER",
    "ORIGIN",
    "CRS_DEP_TIME",
    "ARR_DELAY",
    "CANCELLED",
    "DIVERTED",
)

_CSV_CELL_PATTERN = re.compile(r'(?:"((?:[^"]|"")*+)"|(?!"))([^,\n]*?)(,|\r\n|\n|\Z)')


def make_zip(*members: bytes, compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for index, member in enumerate(members):
            archive.writestr(f"{index}.csv", member)
    return buffer.getvalue()


def split_records(content: bytes) -> list[list[str]] | None:
    """Parse CSV bytes into records, or return None for invalid UTF-8 or an unterminated quote."""
    try:
        text = content.decode().removeprefix("\N{BYTE ORDER MARK}")
    except UnicodeDecodeError:
        return None
    records, cells, position = [], [], 0
    while position < len(text) or cells:
        match = _CSV_CELL_PATTERN.match(text, position)
        if not match:
            return None
        quoted, unquoted, delimiter = match.groups()
        cells.append((quoted or "").replace('""', '"') + unquoted)
        position = match.end()
        if delimiter != ",":
            if cells != [""] or quoted is not None:
                records.append(cells)
            cells = []
    return records


def _select_columns(
    records: list[list[str]], wanted: tuple, required: tuple
) -> tuple[tuple | None, list]:
    header, *data_rows = records
    if missing := [name for name in required if name not in header]:
        return ("missing_column", ",".join(missing)), []
    row_dicts = [dict(reversed(list(zip(header, record)))) for record in data_rows]
    return None, [[row.get(name) or None for name in wanted] for row in row_dicts]


def read_weather_file(content: bytes) -> tuple[tuple | None, list]:
    """Return a file's (rejection, records), where rejection is (reason, missing columns) or None."""
    records = split_records(content)
    if records == []:
        return ("empty", None), []
    if records is None or max(map(len, records)) > len(records[0]):
        return ("unreadable", None), []
    return _select_columns(records, WEATHER_COLUMNS, ("DATE", "TMP", "WND", "VIS"))


def _parse_number(text: str | None) -> float | None:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})? *"
    return float(text) if text and re.fullmatch(pattern, text) else None


def read_flight_archive(content: bytes) -> tuple[tuple | None, list]:
    """Return an archive's (rejection, typed records), where rejection is (reason, missing columns) or None."""
    if not content:
        return ("empty", None), []
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [archive.read(member) for member in archive.infolist()]
    except Exception:
        return ("bad_zip", None), []
    if len(members) != 1:
        return ("not_one_member", None), []
    if not (records := split_records(members[0])):
        return ("bad_csv", None), []
    rejection, rows = _select_columns(records, FLIGHT_COLUMNS, FLIGHT_COLUMNS)
    for row in rows:
        dep_time, *row[4:] = map(_parse_number, row[3:])
        row[3] = (
            int(dep_time)
            if dep_time is not None and dep_time % 1 == 0 and abs(dep_time) < 2**31
            else None
        )
    return rejection, rows
