"""Paragraph deduplication: cluster paragraphs with MinHash and keep one per cluster."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.llm import arrays, similarity
from groundstop.llm.collisions import find_key_collisions
from groundstop.llm.corpus import prepare_documents, materialize, filter_duplicate_keys
from groundstop.llm.minhash import (
    SKETCH_SCHEMA,
    BandingConfig,
    compute_fingerprints,
    minhash,
)
from groundstop.llm.spans import remove_spans
from groundstop.llm.words import NON_BLANK, TokenizedTexts, build_shingle_sets

_SPAN_SCHEMA = "doc_id long, start long, end long"


def find_paragraph_clusters(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    min_words: int = 20,
    max_miss: float = 0.005,
    max_hashes: int = 64,
) -> DataFrame:
    """Find exact and near-duplicate paragraphs within and across documents.

    A paragraph is a line including its trailing newline. Paragraphs shorter than `min_words`, such
    as headings and stock phrases, are skipped. Paragraphs that share an LSH band match if the exact
    Jaccard similarity of their shingles is at least `threshold`. Banding is tuned for a false
    negative rate of at most `max_miss` at that threshold. Clusters are the connected components of
    the matching pairs.

    Returns `doc_id`, the UTF-8 byte range [`start`, `end`), and the position of the cluster's first
    paragraph (`first_doc_id`, `first_start`), which is the one marked `kept`.
    """
    documents = prepare_documents(docs)
    banding = BandingConfig.tuned(threshold, max_miss, max_hashes)
    sketch_fn = partial(
        _sketch_paragraphs,
        banding=banding,
        shingle_words=shingle_words,
        min_words=min_words,
    )
    sketches = documents.mapInArrow(sketch_fn, f"{_SPAN_SCHEMA}, {SKETCH_SCHEMA}")
    paragraphs = materialize(sketches.withColumn("id", F.monotonically_increasing_id()))
    spans = paragraphs.select("id", "doc_id", "start", "end")

    def get_shingle_sets(ids: DataFrame) -> DataFrame:
        span_list = F.collect_list(F.struct("id", "start", "end")).alias("wanted")
        candidates = documents.join(
            spans.join(ids, "id").groupBy("doc_id").agg(span_list), "doc_id"
        )
        return candidates.mapInArrow(
            partial(_shingle_paragraphs, shingle_words=shingle_words),
            similarity.SHINGLE_SETS_SCHEMA,
        )

    components = similarity.cluster_by_similarity(
        paragraphs, get_shingle_sets, threshold
    )
    clustered_spans = spans.join(components, "id", "left").withColumn(
        "cluster", F.coalesce("component", "id")
    )
    return _attach_first_occurrence(clustered_spans)


def find_excerpt_clusters(
    docs: DataFrame, passage_words: int = 50, excerpt_words: int = 30
) -> DataFrame:
    """Find exact duplicate passages regardless of paragraph boundaries.

    A passage copied into a long paragraph barely affects that paragraph's similarity to others. To
    catch these, winnowing selects overlapping, content-defined excerpts so that every window of
    `passage_words` words contains a complete excerpt. Identical excerpts form a cluster.

    Returns the same columns as `find_paragraph_clusters`.
    """
    if not 0 < excerpt_words <= passage_words:
        raise ValueError("An excerpt must fit in a passage.")
    hash_fn = partial(
        _hash_excerpts, passage_words=passage_words, excerpt_words=excerpt_words
    )
    span_cols = ["doc_id", "start", "end"]
    leader_cols = ["leader_doc_id", "leader_start"]
    collisions = find_key_collisions(
        prepare_documents(docs), hash_fn, ["key", "rest"], span_cols
    )
    members = materialize(collisions.select(*span_cols, *leader_cols))
    first_occurrences = members.groupBy("doc_id", "start").agg(*map(F.min, leader_cols))
    return members.join(
        first_occurrences.toDF(*leader_cols, "first_doc_id", "first_start"),
        leader_cols,
        "left",
    ).select(
        *span_cols,
        "first_doc_id",
        "first_start",
        F.expr("doc_id = leader_doc_id AND start = leader_start").alias("kept"),
    )


def remove_repeated_paragraphs(docs: DataFrame, **cluster_kwargs) -> DataFrame:
    """Remove duplicate paragraphs and excerpts, keeping the first occurrence in each cluster.

    Clusters come from `find_paragraph_clusters` and `find_excerpt_clusters`.

    Returns `n_bytes`, `n_removed` (in bytes), the removed `spans` and the remaining `text` per
    document. Null text is returned as an empty string. Rows with a null ID are dropped, and rows
    that share an ID are treated as one document.
    """
    documents = prepare_documents(docs)
    clusters = find_paragraph_clusters(documents, **cluster_kwargs).union(
        find_excerpt_clusters(documents)
    )
    duplicates = clusters.filter("NOT kept")
    return remove_spans(documents, duplicates).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "spans",
        F.col("kept").cast("string").alias("text"),
    )


def _attach_first_occurrence(members: DataFrame) -> DataFrame:
    position = F.struct("doc_id", "start")
    return filter_duplicate_keys(members, "cluster", first=F.min(position)).select(
        "doc_id",
        "start",
        "end",
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.start").alias("first_start"),
        (position == F.col("first")).alias("kept"),
    )


def _hash_excerpts(
    batches: Iterator[pa.RecordBatch], passage_words: int, excerpt_words: int
) -> Iterator[np.ndarray]:
    """Yield arrays of each excerpt's 128-bit hash (as two halves), document ID and byte range."""
    weights = (
        arrays.mix64(np.arange(1, 2 * excerpt_words + 1, dtype=np.uint64)).reshape(
            -1, 2
        )
        | 1
    )
    for batch in arrays.slice_text_batches(batches):
        words = TokenizedTexts(arrays.as_bytes(batch["text"]), NON_BLANK)
        hashes = words.hashes()
        endpoint_hashes = arrays.mix64(
            hashes * arrays.GOLDEN_RATIO_64 + np.roll(hashes, 1 - excerpt_words)
        )
        window_argmins = arrays.sliding_argmin(
            endpoint_hashes, passage_words - excerpt_words + 1
        )
        n_passages = np.maximum(np.diff(words.bounds) - passage_words + 1, 0)
        start_indices = window_argmins[
            arrays.concat_ranges(words.bounds[:-1], n_passages)
        ]
        start_indices = start_indices[arrays.run_starts(start_indices)]

        hash_prefix, hash_suffix = (
            (hashes[start_indices[:, None] + np.arange(excerpt_words)] @ weights)
            .view(np.int64)
            .T
        )
        rows = np.searchsorted(words.bounds, start_indices, "right") - 1
        start = words.starts[start_indices] - words.offsets[rows]
        end = words.ends[start_indices + excerpt_words - 1] - words.offsets[rows]
        yield np.column_stack(
            (hash_prefix, hash_suffix, batch["doc_id"].to_numpy()[rows], start, end)
        )


def _sketch_paragraphs(
    batches: Iterator[pa.RecordBatch],
    banding: BandingConfig,
    shingle_words: int,
    min_words: int,
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        words = TokenizedTexts(arrays.as_bytes(batch["text"]), NON_BLANK)
        line_starts = (
            np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n")) + 1
        )
        word_bounds = np.searchsorted(words.starts, line_starts)
        word_counts = np.diff(word_bounds)
        long_lines = np.flatnonzero(word_counts >= max(min_words, 1))
        shingles, bounds = build_shingle_sets(
            words.hashes(),
            word_bounds[long_lines],
            word_counts[long_lines],
            shingle_words,
        )
        rows = np.searchsorted(words.offsets, line_starts[long_lines], "right") - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": line_starts[long_lines] - words.offsets[rows],
                "end": np.minimum(
                    line_starts[long_lines + 1], words.offsets[rows + 1] - 1
                )
                - words.offsets[rows],
                "fingerprint": compute_fingerprints(shingles, bounds),
                "buckets": banding.buckets(minhash(shingles, bounds, banding.size)),
            }
        )


def _shingle_paragraphs(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        paragraphs = [
            text[span["start"] : span["end"]]
            for text, spans in zip(
                arrays.as_bytes(batch["text"]), batch["wanted"].to_pylist()
            )
            for span in spans
        ]
        yield similarity.build_shingle_batch(
            batch["wanted"].flatten().field("id"), paragraphs, shingle_words
        )
