"""Near-duplicate document detection using SuperMinHash, LSH, exact verification and union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.llm import arrays, similarity
from groundstop.llm.corpus import prepare_documents, materialize
from groundstop.llm.minhash import (
    SKETCH_SCHEMA,
    BandingConfig,
    compute_fingerprints,
    superminhash,
)
from groundstop.session import broadcast_if_small


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    max_miss: float = 1e-6,
    max_hashes: int = 160,
    block_sets: int = similarity.BLOCK_SETS,
) -> DataFrame:
    """Cluster documents into connected components by the Jaccard similarity of their shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. Text shorter than `shingle_words`
    forms a single shingle; null or blank text has none and never matches. Candidate pairs are
    verified on the full sets of 64-bit shingle hashes. The LSH false negative rate is at most
    `max_miss` for pairs at the threshold, and much lower for more similar pairs.

    Returns `n_shingles`, `component_id` (the smallest ID in the component) and `kept` per document.
    Rows with a null ID are dropped, and rows that share an ID are treated as one document.
    """
    banding = BandingConfig.tuned(threshold, max_miss, max_hashes)
    documents = prepare_documents(docs)

    def sketch_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            shingles, bounds = similarity.shingle_texts(
                arrays.as_bytes(batch["text"]), shingle_words
            )
            yield pa.record_batch(
                {
                    "id": batch["doc_id"],
                    "n_shingles": np.diff(bounds),
                    "fingerprint": compute_fingerprints(shingles, bounds),
                    "buckets": banding.buckets(
                        superminhash(shingles, bounds, banding.size)
                    ),
                }
            )

    def shingle_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            texts = arrays.as_bytes(batch["text"])
            yield similarity.build_shingle_batch(batch["doc_id"], texts, shingle_words)

    def get_shingle_sets(ids: DataFrame) -> DataFrame:
        candidates = documents.join(
            broadcast_if_small(ids.toDF("doc_id")), "doc_id", "left_semi"
        )
        return candidates.mapInArrow(shingle_documents, similarity.SHINGLE_SETS_SCHEMA)

    sketches = materialize(
        documents.mapInArrow(
            sketch_documents, f"id long, n_shingles long, {SKETCH_SCHEMA}"
        )
    )
    components = similarity.cluster_by_similarity(
        sketches.filter("n_shingles > 0"), get_shingle_sets, threshold, block_sets
    )
    return sketches.join(components, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )
