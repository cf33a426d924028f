"""Encode model inputs as MLlib feature vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame

from groundstop.operators.training import ModelInputs


def one_hot_encode_airports(df: DataFrame, airports: Sequence[str]) -> DataFrame:
    """Add a sparse one-hot airport vector, which is all zeros for an unknown or null airport."""
    indexer = StringIndexerModel.from_labels(
        list(airports), "airport_code", "_place", "keep"
    )
    indexed_df = indexer.transform(df)
    encoder = OneHotEncoder(inputCol="_place", outputCol="_indicators", dropLast=True)
    return encoder.fit(indexed_df).transform(indexed_df).drop("_place")


def assemble_features(df: DataFrame, inputs: ModelInputs) -> DataFrame:
    """Add the `features` vector, in the order of `inputs.names`."""
    assembler = VectorAssembler(
        inputCols=[*inputs.features, "_indicators"],
        outputCol="features",
        handleInvalid="keep",
    )
    return assembler.transform(one_hot_encode_airports(df, inputs.airports)).drop(
        "_indicators"
    )
