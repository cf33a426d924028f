"""Tests for global row numbering and ordered train/test splits."""

import pytest
from pyspark.sql import functions as F

from groundstop.operators.ordering import number_rows, ordered_split
from groundstop.session import create_small_dataframe
from tests.support import at, sorted_rows, session_options

SCHEMA = "airport_code string, hour_ts timestamp_ntz"


def make_hourly_rows(counts: dict[str, int]) -> list[tuple]:
    return [(code, at(hour)) for code, count in counts.items() for hour in range(count)]


def test_rows_are_numbered_across_partitions(spark):
    unsorted_df = spark.range(0, 1000, numPartitions=5).select(
        (F.col("id") * 37 % 1000).alias("v")
    )
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(unsorted_df, [F.desc("v")], "place")
    assert sorted_rows(numbered_df) == [(v, 1000 - v) for v in range(1000)]


@pytest.mark.parametrize(
    "counts",
    [{}, {"A": 1}, {"A": 4, "B": 1}, {"A": 7, "B": 2}, {"A": 2, "B": 30, "C": 3}],
)
def test_split_by_position(spark, counts):
    rows = make_hourly_rows(counts)
    df = create_small_dataframe(spark, rows, SCHEMA).repartition(3)
    n_train = len(rows) * 4 // 5
    expected = [
        (*row, "train" if i < n_train else "test") for i, row in enumerate(rows)
    ]
    assert sorted_rows(ordered_split(df, df.columns, 0.8)) == expected


def test_split_by_time_assigns_each_hour_to_one_split(spark):
    df = create_small_dataframe(
        spark, make_hourly_rows({"A": 4, "B": 4, "C": 4, "D": 2}), SCHEMA
    )
    split_df = ordered_split(df, ["hour_ts"], 0.7).select("hour_ts", "split").distinct()
    assert [split for _, split in sorted_rows(split_df)] == [
        "train",
        "train",
        "test",
        "test",
    ]


def test_split_fraction_avoids_float_rounding_error(spark):
    assert int(100 * 0.29) == 28
    split_df = ordered_split(
        create_small_dataframe(spark, make_hourly_rows({"A": 100}), SCHEMA),
        ["hour_ts"],
        0.29,
    )
    assert split_df.filter("split = 'train'").count() == 29
