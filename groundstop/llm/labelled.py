"""Helpers for sampling labelled training data and loading saved classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.errors import MissingInputError
from groundstop.llm.corpus import materialize, deduplicate_by_id, select_texts
from groundstop.session import broadcast_if_small
from groundstop.sources import storage

MAX_TRAINING_ROWS = 20_000


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`; false for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by id hash, returning their `text` and `label`.

    `labels` has `doc_id` and a `label` of 0 or 1. Other values, documents with conflicting labels,
    and labels of documents that are not in `docs` are ignored.
    """
    valid_labels = materialize(
        labels.filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    # Downsample first to keep the final sort small regardless of the partition count.
    subset = valid_labels.filter(sample_key * valid_labels.count() < 2 * max_rows + 100)
    sampled = broadcast_if_small(
        materialize(subset.orderBy(sample_key, "doc_id").limit(max_rows))
    )
    return deduplicate_by_id(materialize(select_texts(docs).join(sampled, "doc_id")))


def read_classifier(spark: SparkSession, path: str) -> dict:
    """Read a saved classifier's fields from a single JSON file."""
    fields = storage.read_json(spark, path)
    if fields is None:
        raise MissingInputError(f"There is no saved classifier in {path}.")
    return fields
