"""Remove byte ranges from documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.llm import arrays

_CUT_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove `spans` (doc_id, start, end; zero-based UTF-8 byte offsets) from the documents.

    Returns each document's `n_bytes`, its sorted `spans` with overlapping or adjacent ones merged,
    the `kept` bytes and `n_removed`.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    result = documents.join(spans_by_doc, "doc_id", "left").mapInArrow(
        _remove_spans_from_batches, _CUT_RESULT_SCHEMA
    )
    return result.withColumn("n_removed", F.col("n_bytes") - F.length("kept"))


def merge_ranges(
    row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each row.

    `row_idx` must be sorted, and offsets must increase from one row to the next.
    """
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_range_start = arrays.run_starts(row_idx) | (starts > np.roll(ends, 1))
    return (
        row_idx[is_range_start],
        starts[is_range_start],
        ends[np.roll(is_range_start, -1)],
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        data, offsets = arrays.flatten_bytes(batch["text"])
        counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
        row_idx = np.repeat(np.arange(len(batch)), counts)
        starts, ends = (
            f.to_numpy() + offsets[row_idx] for f in batch["spans"].flatten().flatten()
        )
        row_idx, starts, ends = merge_ranges(row_idx, starts, ends)

        bounds = np.searchsorted(row_idx, np.arange(len(batch) + 1))
        gaps = pairwise(
            [(0, 0), *zip(starts.tolist(), ends.tolist()), (len(data), None)]
        )
        retained_bytes = np.concatenate(
            [data[end:start] for (_, end), (start, _) in gaps]
        )
        merged_spans = pa.StructArray.from_arrays(
            [starts - offsets[row_idx], ends - offsets[row_idx]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": arrays.list_array(merged_spans, bounds),
                "kept": arrays.binary_array(
                    retained_bytes,
                    offsets - arrays.counts_to_bounds(ends - starts)[bounds],
                ),
            }
        )
