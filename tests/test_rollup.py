"""Tests that reports can be rolled up into the stored totals with a single aggregation."""

from random import Random
from groundstop.operators.decode import decode_observations
from groundstop.operators.weather import WEATHER_ROLLUP, with_report_hour
from tests.support import (
    assert_same_table,
    make_messy_reports,
    make_report,
    make_reports_df,
)


def test_combined_row_totals_match_hourly_totals(spark):
    invalid_date_report = {**make_report("KAAA", 0, tmp="5"), "obs_date": "never"}
    raw_df = make_reports_df(
        spark, [*make_messy_reports(Random(4)), invalid_date_report]
    )
    reports_df = with_report_hour(decode_observations(raw_df))
    combined_df = WEATHER_ROLLUP.combine(WEATHER_ROLLUP.row_totals(reports_df))
    assert_same_table(combined_df, WEATHER_ROLLUP.totals(reports_df))
