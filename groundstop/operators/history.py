"""Reports on stored predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundstop.config import DEFAULTS, ScoreScale
from groundstop.functions.numbers import round_for_comparison, finite
from groundstop.functions.times import parse_timestamp
from groundstop.operators.ordering import number_rows
from groundstop.operators.scenarios import with_score
from groundstop.session import checkpoint

PREVIEW_ROWS = 1000


def parse_history(history_df: DataFrame) -> DataFrame:
    """Add `hour_ts` and `hour_of_day`, and replace non-finite predictions and scores with null."""
    parsed_df = history_df.withColumns(
        {
            "hour_ts": parse_timestamp(F.col("scored_hour"), separator=" "),
            "old_prediction": finite("old_prediction"),
            "old_score": finite("old_score"),
        }
    )
    return parsed_df.withColumn("hour_of_day", F.hour("hour_ts"))


def distinct_airports(history_df: DataFrame) -> DataFrame:
    """Return the distinct non-null airport codes."""
    return history_df.select("airport_code").dropna().distinct()


def score_totals(parsed_df: DataFrame) -> DataFrame:
    """Pre-aggregate score counts and sums per airport and hour of day, for computing means."""
    return parsed_df.groupBy("airport_code", "hour_of_day").agg(
        F.count("old_score").alias("n_scores"), F.sum("old_score").alias("total")
    )


def _mean_score() -> list[Column]:
    count = F.sum("n_scores")
    return [
        count.alias("n_scores"),
        F.try_divide(F.sum("total"), count).alias("avg_score"),
    ]


def score_by_airport(totals_df: DataFrame) -> DataFrame:
    """Compute the mean score per airport."""
    return (
        totals_df.dropna(subset="airport_code")
        .groupBy("airport_code")
        .agg(*_mean_score())
    )


def score_by_hour(totals_df: DataFrame) -> DataFrame:
    """Compute the mean score per hour of day (at most 24 rows)."""
    return (
        totals_df.dropna(subset="hour_of_day")
        .groupBy("hour_of_day")
        .agg(*_mean_score())
    )


def rank_airports(airport_scores_df: DataFrame) -> DataFrame:
    """Add `sort_order`, ranking airports by ascending mean disruption score."""
    sort_keys = [round_for_comparison("avg_score").asc_nulls_last(), "airport_code"]
    return number_rows(airport_scores_df, sort_keys, "sort_order")


def history_report(history_df: DataFrame) -> DataFrame:
    """Combine the airport ranking and mean scores by hour of day as two sections of one table."""
    totals_df = checkpoint(score_totals(parse_history(history_df)))
    airports_df = rank_airports(score_by_airport(totals_df)).withColumns(
        {"section": F.lit("airport"), "item": F.col("airport_code")}
    )
    hourly_df = (
        score_by_hour(totals_df)
        .withColumns(
            {"section": F.lit("hour"), "item": F.format_string("%02d", "hour_of_day")}
        )
        .withColumn("sort_order", F.row_number().over(Window.orderBy("hour_of_day")))
    )
    columns = [
        "section",
        "item",
        "n_scores",
        "avg_score",
        F.col("sort_order").cast("int"),
    ]
    return airports_df.select(columns).unionByName(hourly_df.select(columns))


def summarize_airports(history_df: DataFrame) -> DataFrame:
    """Return each airport's row count and time range, numbered in airport code order."""
    summary_df = (
        parse_history(history_df.dropna(subset="airport_code"))
        .groupBy("airport_code")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("hour_ts").alias("first_hour"),
            F.max("hour_ts").alias("last_hour"),
        )
    )
    return number_rows(summary_df, ["airport_code"], "sort_order").select(
        "airport_code",
        F.col("sort_order").cast("int"),
        "n_rows",
        "first_hour",
        "last_hour",
    )


def preview(history_df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `limit` rows in file order. Each task retains at most `limit` rows."""
    head_df = parse_history(history_df).orderBy("line_no").limit(limit)
    return head_df.select(
        "line_no",
        F.row_number().over(Window.orderBy("line_no")).alias("row_no"),
        "hour_ts",
        "airport_code",
        "old_prediction",
        "old_score",
        F.col("hour_of_day").alias("plot_hour"),
    )


def severity_bands(
    history_df: DataFrame, scale: ScoreScale = DEFAULTS.scale
) -> DataFrame:
    """Convert stored raw predictions to scores and bands on the fixed what-if scale."""
    scored_df = with_score(
        history_df.withColumn("raw_prediction", finite("old_prediction")), scale
    )
    was_clipped = ~F.col("raw_prediction").between(scale.low, scale.high)
    return scored_df.select(
        "line_no", "airport_code", "score", "band", was_clipped.alias("was_clipped")
    )


def airport_hour_profile(history_df: DataFrame) -> DataFrame:
    """Rank each airport's hours of day by mean score, and add the airport and hour marginal means."""
    totals_df = checkpoint(score_totals(parse_history(history_df))).dropna()
    hourly_df = score_by_hour(totals_df).select(
        "hour_of_day", F.col("avg_score").alias("hour_avg_score")
    )
    airport_window = Window.partitionBy("airport_code")
    mean = F.col("total") / F.col("n_scores")
    rank_window = airport_window.orderBy(
        round_for_comparison(mean).desc(), "hour_of_day"
    )
    return totals_df.join(F.broadcast(hourly_df), "hour_of_day").select(
        "airport_code",
        "hour_of_day",
        "n_scores",
        mean.alias("avg_score"),
        (
            F.sum("total").over(airport_window) / F.sum("n_scores").over(airport_window)
        ).alias("airport_avg_score"),
        "hour_avg_score",
        F.row_number().over(rank_window).alias("risk_rank"),
    )
