"""Build the training set by joining weather features with the disruption index."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.columns import (
    AIRPORT_HOUR_KEY,
    AIRPORT_PREFIX,
    FEATURES,
    LABEL,
    METRICS,
)
from groundstop.config import DEFAULTS, SplitRule
from groundstop.operators.ordering import ordered_split
from groundstop.session import collect_bounded, create_small_dataframe, stage

# The number of possible three-letter codes.
MAX_AIRPORTS = 26**3

_IS_COMPLETE = "_is_complete"
_SPLIT_ORDERS = {"position": AIRPORT_HOUR_KEY, "time": ("hour_ts",)}


@dataclass(frozen=True)
class ModelInputs:
    """Ordered model inputs: numeric features followed by one-hot airport indicators."""

    features: Sequence[str]
    airports: Sequence[str]

    @property
    def names(self) -> list[str]:
        return [*self.features, *(AIRPORT_PREFIX + code for code in self.airports)]


@dataclass(frozen=True)
class TrainingSet:
    """Complete, labelled rows with a `split` column, and their model input specification."""

    rows: DataFrame
    inputs: ModelInputs

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "test")


def join_weather_disruption(weather: DataFrame, disruption: DataFrame) -> DataFrame:
    """Inner join on airport-hour. The join key is unique on both sides, so there is no skew."""
    return weather.join(disruption, list(AIRPORT_HOUR_KEY))


def labelled_hours(
    joined_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Select the keys, features, metrics and label, and stage them for downstream passes.

    Complete rows are flagged here so that later passes read only the columns they need.
    """
    df = joined_df.select(*AIRPORT_HOUR_KEY, *features, *METRICS, LABEL)
    return stage(df.withColumn(_IS_COMPLETE, _is_complete(df)))


def select_features(columns: Sequence[str]) -> list[str]:
    """Return the feature columns, excluding keys, the label and the metrics it is derived from."""
    return [
        name
        for name in columns
        if name not in (*AIRPORT_HOUR_KEY, *METRICS, LABEL, _IS_COMPLETE)
    ]


def drop_incomplete_rows(labelled_df: DataFrame) -> DataFrame:
    """Drop rows with any null, which includes each airport's first three hours."""
    return labelled_df.filter(_is_complete(labelled_df)).drop(_IS_COMPLETE)


def _is_complete(df: DataFrame) -> Column:
    if _IS_COMPLETE in df.columns:
        return F.col(_IS_COMPLETE)
    # Avoid `dropna`: it creates one predicate over all columns, and the optimizer derives a
    # variant of it for every combination of their downstream aliases.
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in df.columns))


def collect_airport_codes(df: DataFrame) -> list[str]:
    """Collect the distinct airport codes as a sorted list."""
    codes = collect_bounded(
        df.select("airport_code").distinct(), MAX_AIRPORTS, "airports"
    )
    return sorted(code for (code,) in codes)


def build_model_inputs(labelled_df: DataFrame) -> ModelInputs:
    """Build the feature and airport lists, including airports with no complete rows."""
    return ModelInputs(
        select_features(labelled_df.columns), collect_airport_codes(labelled_df)
    )


def with_airport_index(df: DataFrame, inputs: ModelInputs) -> DataFrame:
    """Add `airport_index`, the airport's 0-based position in the one-hot encoding."""
    airport_lookup = create_small_dataframe(
        df.sparkSession,
        enumerate(inputs.airports),
        "airport_index int, airport_code string",
    )
    return df.join(F.broadcast(airport_lookup), "airport_code")


def training_set(
    labelled_df: DataFrame,
    split_by: SplitRule = DEFAULTS.split_by,
    train_fraction: float = DEFAULTS.train_fraction,
) -> TrainingSet:
    """Drop incomplete rows, encode the airport, and split in order, without shuffling."""
    if split_by not in _SPLIT_ORDERS:
        raise ValueError(f"Unknown split rule {split_by!r}.")
    inputs = build_model_inputs(labelled_df)
    df = ordered_split(
        drop_incomplete_rows(labelled_df), _SPLIT_ORDERS[split_by], train_fraction
    )
    columns = (*AIRPORT_HOUR_KEY, *inputs.features, "airport_index", LABEL, "split")
    return TrainingSet(with_airport_index(df, inputs).select(*columns), inputs)


def airport_vocabulary(labelled_df: DataFrame, dataset: TrainingSet) -> DataFrame:
    """Return each airport's feature name and index, with its joined, train and test row counts."""
    joined_df = labelled_df.select("airport_code", F.lit("joined").alias("split"))
    splits = ("joined", "train", "test")
    counts = (
        joined_df.unionByName(dataset.rows.select("airport_code", "split"))
        .groupBy("airport_code")
        .agg(
            *(F.count_if(F.col("split") == name).alias(f"n_{name}") for name in splits)
        )
    )
    return with_airport_index(counts, dataset.inputs).select(
        "airport_code",
        F.concat(F.lit(AIRPORT_PREFIX), "airport_code").alias("feature_name"),
        "airport_index",
        *(f"n_{name}" for name in splits),
        (F.col("n_train") == 0).alias("unseen_in_training"),
    )
