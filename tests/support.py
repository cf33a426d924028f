"""Helpers for building small inputs and for comparing tables."""

from contextlib import contextmanager
from datetime import datetime, timedelta
from math import isclose
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from groundstop.session import create_small_dataframe
from groundstop.sources import storage
from groundstop.sources.schemas import OBSERVATIONS, TableSpec, build_schema

# DST starts on this day in the test session's time zone, so 02:00-02:59 does not exist.
START = datetime(2022, 3, 13)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_df(spark, table: TableSpec, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the table's schema, filling omitted columns with null."""
    values = [[row.get(name) for name in table.types] for row in rows]
    return create_small_dataframe(spark, values, build_schema(table.types))


def make_report(
    icao: str, hours: float, received: float | None = None, **cells
) -> dict:
    """Build a raw weather report, with observed and received times given in hours after `START`."""
    return {
        "source_file": f"{icao}_2022.csv",
        "obs_date": at(hours).isoformat(),
        "received_at": at(hours if received is None else received),
        **cells,
    }


def make_reports_df(spark, rows: list[dict]) -> DataFrame:
    return make_df(spark, OBSERVATIONS, rows)


def make_flight(
    origin: str | None, clock: int, arr_delay: float | None = 0.0, **overrides
) -> dict:
    """Build a flight row for the default carrier on the `START` date, received a day later."""
    defaults = {
        "source_file": "a.zip",
        "fl_date": "2022-03-13",
        "op_unique_carrier": "WN",
    }
    outcome = {
        "arr_delay": arr_delay,
        "cancelled": 0.0,
        "diverted": 0.0,
        "received_at": at(24),
    }
    return {**defaults, "origin": origin, "crs_dep_time": clock, **outcome, **overrides}


def write_input(input_dir: Path, table: TableSpec, rows: list[dict]) -> str:
    """Write a table as Parquet to the input directory and return the directory path."""
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(build_schema(table.types)))
    pq.write_table(arrow_table, input_dir / f"{table.name}.parquet")
    return str(input_dir)


def make_tree_node(
    node_id: int, split: tuple = ("", 0.0), children: tuple = (), value: float = 0.0
) -> dict:
    """Build a `model_nodes` row. Node IDs of tree `t` start at its root, `1000 * t`."""
    position = {
        "node_id": node_id,
        "tree_id": node_id // 1000,
        "is_root": node_id % 1000 == 0,
    }
    child_ids = dict(
        zip(("below_id", "other_id", "missing_id"), children or [node_id] * 3)
    )
    split_fields = dict(zip(("feature_name", "threshold"), split))
    return {
        **position,
        **child_ids,
        **split_fields,
        "is_leaf": not children,
        "leaf_value": value,
    }


def make_messy_reports(rng: Random) -> list[dict]:
    """Generate out-of-order reports for three airports, with gaps, duplicates and missing readings."""
    report_keys = [
        (icao, rng.randrange(160) / 2) for icao in ("KAAA", "KBBB", "KCCC") * 60
    ]
    rows = []
    for arrival_order, (icao, hours) in enumerate(report_keys):
        cells = {
            "wnd": (0.7 if hours > 9 else 0, f"0,0,0,{rng.randrange(300)}"),
            "vis": (0.1, f"{rng.randrange(16000)}"),
            "tmp": (
                0.5 if icao != "KBBB" and hours < 50 else 0,
                f"{rng.randrange(-99, 300)}",
            ),
            "aw1": (0.4, f"{rng.randrange(100)}"),
        }
        sampled_cells = {
            name: cell
            for name, (probability, cell) in cells.items()
            if rng.random() < probability
        }
        rows.append(
            make_report(icao, hours, received=100 + arrival_order, **sampled_cells)
        )
    # One airport's first report has every measure, so it is never forward-filled from another airport.
    return [
        make_report("KCCC", -1, tmp="1", dew="1", wnd="0,0,0,1", vis="1", cig="1"),
        *rows,
    ]


@contextmanager
def stopped_before_writing(document: str):
    """Inject a failure just before the given metadata file is written and expect the block to raise."""
    original_write_json = storage.write_json

    def write_or_fail(spark, path, content):
        if path.endswith(document):
            raise RuntimeError("stopped by the test")
        original_write_json(spark, path, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(storage, "write_json", write_or_fail)
        yield


@contextmanager
def session_options(spark, options: dict[str, str]):
    """Temporarily override Spark SQL config options."""
    original_options = {name: spark.conf.get(name) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_options.items():
            spark.conf.set(name, value)


def as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
    )


def sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    table = as_arrow(table.select(list(columns)) if columns else table)
    return sorted(zip(*table.to_pydict().values()), key=_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and right is not None:
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual_rows = sorted_rows(actual)
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"
    for left, right in zip(actual_rows, sorted(expected, key=_sort_key)):
        assert _values_match(left, right), f"{left} instead of {right}"


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual = as_arrow(actual)
    expected = as_arrow(expected)
    assert actual.schema.names == expected.schema.names, actual.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_rows(actual, sorted_rows(expected))
