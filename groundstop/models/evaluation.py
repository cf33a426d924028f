"""Metrics for evaluating predictions against the observed disruption index."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundstop.columns import LABEL
from groundstop.config import DEFAULTS, ScoreScale
from groundstop.functions.scores import (
    BANDS,
    clipped_score,
    minmax_score,
    severity_band,
)
from groundstop.functions.statistics import deviation, r2, rmse
from groundstop.models.boosting import LabelSummary
from groundstop.operators.training import TrainingSet

log = logging.getLogger(__name__)

ALL_AIRPORTS = "*"
ALERT_SCORES = range(0, 101, 5)

# Floating-point error can push a rolling mean of identical values slightly outside their range.
_ROUNDING_TOLERANCE = 1e-9


def regression_metrics(prediction: Column | None = None) -> list[Column]:
    """Return `rmse` and `r2` aggregates for a prediction column (default: `raw_prediction`)."""
    label = F.col(LABEL)
    prediction = F.col("raw_prediction") if prediction is None else prediction
    return [rmse(label, prediction).alias("rmse"), r2(label, prediction).alias("r2")]


def error_summary(labels: LabelSummary) -> list[Column]:
    """Return aggregates: row count, label stddev, mean-baseline RMSE and `regression_metrics`."""
    return [
        F.count("*").alias("n_rows"),
        deviation(LABEL).alias("label_std"),
        rmse(F.col(LABEL), F.lit(labels.mean)).alias("baseline_rmse"),
        *regression_metrics(),
    ]


def report_test_quality(predictions_df: DataFrame, labels: LabelSummary) -> dict:
    """Log and return the training row count and the `error_summary` of held-out predictions."""
    metrics = {
        "n_train": labels.n_rows,
        **predictions_df.agg(*error_summary(labels)).first().asDict(),
    }
    log.info(
        "%(n_train)d train rows, %(n_rows)d test rows: RMSE %(rmse)s, R2 %(r2)s.",
        metrics,
    )
    return metrics


def with_final_score(predictions_df: DataFrame, labels: LabelSummary) -> DataFrame:
    """Add the prediction min-max scaled to 0-100 by the training label range, without clipping."""
    score = minmax_score(F.col("raw_prediction"), labels.low, labels.high)
    return predictions_df.withColumn("final_score_0_100", score)


def baseline_metrics(training: TrainingSet) -> DataFrame:
    """Compute test metrics for the training-mean, hour-of-day-mean and previous-row baselines."""
    hourly_stats = (
        training.train.groupBy("hour").agg(F.count("*"), F.sum(LABEL)).collect()
    )
    n_train = sum(count for _, count, _ in hourly_stats)
    train_mean = (
        sum(total for _, _, total in hourly_stats) / n_train if n_train else None
    )
    hour_means = {hour: total / count for hour, count, total in hourly_stats}
    lookup = F.lit([hour_means.get(hour, train_mean) for hour in range(24)]).cast(
        "array<double>"
    )

    previous_label = F.lag(LABEL).over(
        Window.partitionBy("airport_code").orderBy("hour_ts")
    )
    baselines = {
        "train_mean": F.lit(train_mean).cast("double"),
        "hour_mean": lookup[F.col("hour")],
        "previous_row": F.coalesce(previous_label, F.lit(train_mean)),
    }
    results = [
        F.struct(
            F.lit(name).alias("baseline"),
            F.count("*").alias("n_test"),
            *regression_metrics(F.col(name)),
        )
        for name in baselines
    ]
    test_df = training.rows.withColumns(baselines).filter(F.col("split") == "test")
    return test_df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def airport_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute bias, RMSE and R-squared per airport and overall."""
    return (
        predictions_df.rollup("airport_code")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(F.col("raw_prediction") - F.col(LABEL)).alias("bias"),
            *regression_metrics(),
        )
        .fillna({"airport_code": ALL_AIRPORTS})
    )


def band_confusion_matrix(
    scored_df: DataFrame, scale: ScoreScale = DEFAULTS.scale
) -> DataFrame:
    """Count the hours for each of the nine (actual, predicted) severity band pairs."""
    band_pairs = [(actual, predicted) for actual in BANDS for predicted in BANDS]
    cells = [
        F.struct(
            F.lit(actual).alias("actual_band"),
            F.lit(predicted).alias("predicted_band"),
            F.count_if(
                (F.col("actual") == actual) & (F.col("band") == predicted)
            ).alias("n_hours"),
            F.count_if(F.col("actual") == actual).alias("n_actual"),
        )
        for actual, predicted in band_pairs
    ]
    return (
        scored_df.withColumn(
            "actual", severity_band(clipped_score(F.col(LABEL), scale), scale)
        )
        .agg(F.array(*cells).alias("cells"))
        .select(F.inline("cells"))
        .withColumn("share_of_actual", F.try_divide("n_hours", "n_actual"))
        .drop("n_actual")
    )


def alert_thresholds(
    scored_df: DataFrame, scale: ScoreScale = DEFAULTS.scale
) -> DataFrame:
    """Compute precision and recall for disrupted hours at each threshold in `ALERT_SCORES`."""
    is_disrupted = clipped_score(F.col(LABEL), scale) >= scale.moderate_from
    outcomes = [
        F.struct(
            F.lit(threshold).alias("alert_from"),
            F.count_if(F.col("score") >= threshold).alias("n_alerts"),
            F.count_if(is_disrupted).alias("n_disrupted"),
            F.count_if(is_disrupted & (F.col("score") >= threshold)).alias("n_caught"),
        )
        for threshold in ALERT_SCORES
    ]
    return (
        scored_df.agg(F.array(*outcomes).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("precision", F.try_divide("n_caught", "n_alerts"))
        .withColumn("recall", F.try_divide("n_caught", "n_disrupted"))
    )


def feature_drift(training: TrainingSet) -> DataFrame:
    """Measure each feature's drift between the training and test sets.

    `mean_shift` is in training standard deviations and is null for a constant feature.
    `n_outside` counts the test rows outside the training range, where trees cannot extrapolate.
    """
    features = training.inputs.features
    stat_exprs = (F.array(F.avg(c), deviation(c), F.min(c), F.max(c)) for c in features)
    drift_exprs = []
    for name, stats in zip(features, training.train.agg(*stat_exprs).first()):
        mean, stddev, low, high = (F.lit(value).cast("double") for value in stats)
        is_outside = ~F.col(name).between(
            low - _ROUNDING_TOLERANCE, high + _ROUNDING_TOLERANCE
        )
        drift_exprs.append(
            F.struct(
                F.lit(name).alias("feature_name"),
                mean.alias("train_mean"),
                F.avg(name).alias("test_mean"),
                F.try_divide(F.avg(name) - mean, stddev).alias("mean_shift"),
                F.count("*").alias("n_test"),
                F.count_if(is_outside).alias("n_outside"),
            )
        )
    return training.test.agg(F.array(*drift_exprs).alias("drifts")).select(
        F.inline("drifts")
    )
