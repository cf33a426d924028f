"""The disruption model: gradient-boosted regression trees with input and label metadata."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import cached_property, partial

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.columns import LABEL
from groundstop.config import DEFAULTS, Boosting
from groundstop.errors import MissingInputError
from groundstop.models import histograms
from groundstop.models.base import Model
from groundstop.models.encoding import assemble_features
from groundstop.models.ensemble import as_mllib_model
from groundstop.models.prediction import TreeArrays
from groundstop.models.publishing import write_model_tables
from groundstop.operators.training import ModelInputs
from groundstop.session import run_concurrently, shared_folder
from groundstop.sources import storage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LabelSummary:
    """Count, mean and range of the training labels."""

    n_rows: int
    mean: float | None
    low: float | None
    high: float | None

    @classmethod
    def of(cls, df: DataFrame) -> LabelSummary:
        return cls(
            *df.agg(F.count(LABEL), F.avg(LABEL), F.min(LABEL), F.max(LABEL)).first()
        )


@dataclass(frozen=True)
class DisruptionModel(Model):
    """A fitted ensemble and its scoring metadata. `trees` is None if the training set was empty.

    `error_drops` holds each tree's reduction in training MSE, starting from the label variance.
    It is not persisted, so it is only available on a freshly fitted model.
    """

    inputs: ModelInputs
    labels: LabelSummary
    trees: GBTRegressionModel | None
    error_drops: Sequence[float] = ()

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Add the `features` vector column that the model expects."""
        return assemble_features(df, self.inputs)

    def predict(self, df: DataFrame, output_col: str = "raw_prediction") -> DataFrame:
        """Add the prediction column, which is null for rows with any null feature."""
        if self.trees is None:
            return df.withColumn(output_col, F.lit(None).cast("double"))
        not_null_checks = [
            f"`{feature}` IS NOT NULL" for feature in self.inputs.features
        ]
        is_complete = F.expr(" AND ".join(not_null_checks) or "true")
        prediction = F.when(is_complete, self._arrays.prediction("features"))
        return self.with_vectors(df).select(*df.columns, prediction.alias(output_col))

    @cached_property
    def _arrays(self) -> TreeArrays:
        return TreeArrays.of(SparkSession.active(), self.trees)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Overwrite the model in `folder`, both in MLlib format and as scoring tables.

        If the write is interrupted, the folder is treated as having no model.
        """
        storage.write_json(spark, f"{folder}/model.json", None)
        trees_path = None if self.trees is None else f"{folder}/trees"
        if trees_path:
            self.trees.write().overwrite().save(trees_path)
        write_model_tables(spark, folder, self.inputs.names, trees_path)
        metadata = {
            "inputs": asdict(self.inputs),
            "input_names": self.inputs.names,
            "labels": asdict(self.labels),
        }
        storage.write_json(spark, f"{folder}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DisruptionModel:
        metadata = read_model_metadata(spark, folder)
        labels = LabelSummary(**metadata["labels"])
        trees = GBTRegressionModel.load(f"{folder}/trees") if labels.n_rows else None
        return cls(ModelInputs(**metadata["inputs"]), labels, trees)


def read_model_metadata(spark: SparkSession, folder: str) -> dict:
    """Read the input and label metadata, raising if `folder` has no fully saved model."""
    metadata = storage.read_json(spark, f"{folder}/model.json")
    if metadata is None:
        raise MissingInputError(f"There is no trained model in {folder}.")
    return metadata


def fit_model(
    train_df: DataFrame, inputs: ModelInputs, boosting: Boosting = DEFAULTS.boosting
) -> DisruptionModel:
    """Fit boosted trees to the disruption index using squared error loss."""
    return fit_models(train_df, inputs, [boosting])[0]


def fit_models(
    train_df: DataFrame, inputs: ModelInputs, configs: Sequence[Boosting]
) -> list[DisruptionModel]:
    """Fit one model per config concurrently. Configs with the same seed share the binned data."""
    labels = LabelSummary.of(train_df)
    if labels.n_rows == 0:
        log.warning("There are no train rows; the model will predict null.")
        return [DisruptionModel(inputs, labels, None) for _ in configs]

    spark = train_df.sparkSession
    unit = histograms.compute_quantization_step(
        labels.n_rows, max(-labels.low, labels.high)
    )
    edges, blocks = {}, {}

    def fit(boosting: Boosting) -> DisruptionModel:
        log.info("Fitting %d trees on %d train rows.", boosting.rounds, labels.n_rows)
        trees = histograms.fit_boosted_trees(
            blocks[boosting.seed], inputs, boosting, unit
        )
        gbt_model = as_mllib_model(
            spark, trees, edges[boosting.seed], len(inputs.names), boosting
        )
        return DisruptionModel(
            inputs, labels, gbt_model, [tree.error_drop() for tree in trees]
        )

    shared_folder(spark)
    with ExitStack() as stack:
        for seed in {boosting.seed for boosting in configs}:
            edges[seed] = histograms.bin_edges(
                train_df, inputs.features, labels.n_rows, seed
            )
            binned = histograms.binned_blocks(
                train_df, inputs, edges[seed], labels.n_rows, unit
            )
            blocks[seed] = stack.enter_context(histograms.shared(binned))
        if len(configs) == 1:
            return [fit(*configs)]
        return run_concurrently(spark, [partial(fit, boosting) for boosting in configs])
