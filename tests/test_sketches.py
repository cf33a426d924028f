"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from groundstop.operators import sketches
from groundstop.plans import disruption, disruption_sql, flights, flights_sql
from tests.support import sorted_rows


def rank_error(sorted_values: list[float], estimate: float, quantile: float) -> float:
    min_rank = bisect_left(sorted_values, estimate - 1e-9) + 1
    max_rank = bisect_right(sorted_values, estimate + 1e-9)
    assert min_rank <= max_rank, "the estimate is not one of the values"
    return max(
        min_rank - quantile * len(sorted_values),
        quantile * len(sorted_values) - max_rank,
        0,
    )


def test_delay_quantiles(spark, data_dir, sql):
    query = f"""SELECT origin, list(arr_delay ORDER BY arr_delay)
                FROM ({flights_sql.FILTERED_FLIGHTS}) WHERE arr_delay IS NOT NULL GROUP BY origin"""
    exact = dict(sorted_rows(sql(query)))
    actual = sorted_rows(flights.approx_delay_quantiles(spark, data_dir))
    assert [row[0] for row in actual] == list(exact)
    for airport, n, *estimates in actual:
        assert n == len(exact[airport])
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert rank_error(exact[airport], estimate, quantile) <= 0.001 * n + 1


def test_index_bounds(spark, data_dir, sql):
    exact = sorted(sql(disruption_sql.DISRUPTION)["disruption_index"].to_pylist())
    actual = sorted_rows(disruption.approx_index_bounds(spark, data_dir))
    assert [row[0] for row in actual] == [1, 10, 500, 990, 999]
    for per_mille, n, value, score in actual:
        assert n == len(exact)
        assert rank_error(exact, value, per_mille / 1000) <= 0.0005 * n + 1
        assert score == min(max((value + 2) / 10 * 100, 0), 100)


def test_hour_coverage(spark, data_dir, sql):
    query = f"""SELECT op_unique_carrier, period, count(*), count(DISTINCT (origin, hour_ts))
                FROM (SELECT *, unnest([year(hour_ts)::TEXT, 'all']) AS period
                      FROM ({flights_sql.SCHEDULED_FLIGHTS}))
                WHERE op_unique_carrier || origin IS NOT NULL AND hour_ts IS NOT NULL
                GROUP BY ALL"""
    actual = sorted_rows(flights.approx_hour_coverage(spark, data_dir))
    for (*keys, estimate), (*exact_keys, exact) in zip(
        actual, sorted_rows(sql(query)), strict=True
    ):
        assert keys == exact_keys
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_high_cardinality_hour_coverage_ignores_duplicates_and_partitioning(spark):
    n = 100_000
    flights_df = spark.range(n).select(
        F.lit("WN").alias("op_unique_carrier"),
        F.col("id").cast("string").alias("origin"),
        F.lit("2022-01-01").alias("fl_date"),
        F.lit(900).alias("crs_dep_time"),
    )
    baseline = sorted_rows(sketches.hour_coverage(flights_df), "period", "approx_hours")
    actual_df = sketches.hour_coverage(flights_df.union(flights_df).repartition(7))
    assert sorted_rows(actual_df, "period", "approx_hours") == baseline
    assert all(abs(estimate - n) < 0.05 * n for _, estimate in baseline)
