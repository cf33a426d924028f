"""Exact substring deduplication: remove every long byte string that has occurred before."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundstop.llm import arrays
from groundstop.llm.corpus import prepare_documents, materialize
from groundstop.llm.spans import merge_ranges, remove_spans
from groundstop.llm.suffix_arrays import SamplingConfig
from groundstop.llm.suffix_index import SHARD_TEXT_BYTES, SuffixIndex
from groundstop.session import scratch_folder

CELL_SUFFIXES = 50_000

_SUFFIX_DTYPE = np.dtype(
    {
        "names": ["doc_id", "anchor", "min_lead", "max_lead", "crowded"],
        "formats": ["<i8", "<i4", "<i2", "<i2", "?"],
    }
)
_PAGES_SCHEMA = "cell int, suffixes binary, contexts binary, repeats binary"
_COMPARISON_SCHEMA = "doc_id long, start long, end long, undecided binary"
_CONTEXT_ROWS = 8192
_RUN_BYTES = 32 << 20
_SHARDS_PER_CORE = 4


def remove_repeated_substrings(
    docs: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    batches: int = 3,
    cell_suffixes: int = CELL_SUFFIXES,
) -> DataFrame:
    """Remove all bytes covered by a window (100 bytes by default) that duplicates an earlier one.

    Windows are ordered by document id, then by offset. They never cross document boundaries, may
    overlap, and are compared on the original input. The corpus is added to a temporary
    `SuffixIndex` in `batches` id ranges; the window length is the only setting affecting the result.

    Returns each document's `n_bytes`, `n_removed`, removed `spans` and `kept` bytes, which may split
    a multi-byte character. Null text is treated as empty. Rows with a null id are dropped, and rows
    with the same id are treated as one document.
    """
    spark = docs.sparkSession
    documents = prepare_documents(docs)
    fractions = [i / batches for i in range(batches)]
    n_bytes, min_id, quantiles = documents.agg(
        F.sum(F.octet_length("text")),
        F.min("doc_id"),
        F.percentile_approx("doc_id", fractions),
    ).first()
    first_ids = sorted({min_id, *quantiles[1:]}) if quantiles else []
    min_shards = _SHARDS_PER_CORE * spark.sparkContext.defaultParallelism
    n_shards = max((n_bytes or 0) // SHARD_TEXT_BYTES + 1, min_shards)
    with scratch_folder(spark) as folder:
        index = SuffixIndex(spark, folder, n_shards, sampling)
        for first_id, next_id in pairwise([*first_ids, None]):
            batch = documents.filter(F.col("doc_id") >= first_id)
            if next_id is not None:
                batch = batch.filter(F.col("doc_id") < next_id)
            index.add(f"from {first_id}", batch)
        matches = materialize(index.matches())
    return remove_spans(
        documents, find_repeated_spans(documents, matches, sampling, cell_suffixes)
    )


def remove_repeats_from_batch(
    index: SuffixIndex, batch_name: str, batch: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Add a batch to a persisted index and return its rows of `remove_repeated_substrings` output.

    Its ids must be greater than those of earlier batches. `corpus` holds the original texts of all
    batches, including this one; only ranges with a prefix match in this batch are compared.
    """
    documents = prepare_documents(batch)
    index.add(batch_name, documents)
    spans = find_repeated_spans(
        corpus, materialize(index.matches(batch_name)), index.sampling
    )
    return remove_spans(documents, spans)


def find_repeated_spans(
    docs: DataFrame,
    matches: DataFrame,
    sampling: SamplingConfig,
    cell_suffixes: int = CELL_SUFFIXES,
) -> DataFrame:
    """Extend an index's prefix matches byte by byte into repeated ranges (doc_id, start, end).

    A suffix's context is the byte range covered by its windows. A context that a task has already
    seen is a duplicate in full. The remaining suffixes are partitioned by prefix and compared in
    cells of up to about `cell_suffixes`. Skewed prefixes that exceed this size are salted across
    several cells, and each cell's first occurrences are then deduplicated by full window content.
    """
    n_cells = matches.count() // cell_suffixes + 1
    # Safe to collect to the driver: there are fewer skewed prefixes than cells.
    skewed_prefixes = (
        matches.groupBy("prefix_hash")
        .agg(F.ceil(F.count("*") / cell_suffixes).alias("parts"))
        .filter("parts > 1")
        .toArrow()
    )
    packed = F.expr(
        "shiftleft(bigint(anchor), 32) + shiftleft(bigint(min_lead), 16) + max_lead"
    )
    suffixes_by_doc = matches.groupBy("doc_id").agg(
        F.collect_list(packed).alias("suffixes")
    )
    candidate_spans = (
        prepare_documents(docs)
        .join(suffixes_by_doc, "doc_id")
        # Sort so that the earliest of identical contexts comes first, even on a task retry.
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(
                _partition_suffixes,
                sampling=sampling,
                n_cells=n_cells,
                crowded=skewed_prefixes,
            ),
            _PAGES_SCHEMA,
        )
        .groupBy("cell")
        .applyInArrow(
            lambda cell: _find_repeats_in_cell(cell, sampling), _COMPARISON_SCHEMA
        )
    )

    # Each distinct window content has at most one row per cell. With no intermediate
    # materialization, the documents are shuffled only once for both this step and span removal.
    is_confirmed = F.col("undecided").isNull()
    window_spec = Window.partitionBy("undecided", F.when(is_confirmed, F.col("doc_id")))
    ranked = candidate_spans.withColumn(
        "rank", F.row_number().over(window_spec.orderBy("doc_id", "start"))
    )
    return ranked.filter(is_confirmed | (F.col("rank") > 1)).select(
        "doc_id", "start", "end"
    )


def _context_sizes(suffixes: np.ndarray, sampling: SamplingConfig) -> np.ndarray:
    return (suffixes["max_lead"] - suffixes["min_lead"]).astype(
        np.int32
    ) + sampling.window_bytes


def _extract_contexts(
    batches: Iterator[pa.RecordBatch], sampling: SamplingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct suffixes in text order, with their contexts and prefix hashes."""
    positions = np.arange(sampling.max_lead + sampling.window_bytes, dtype=np.int32)
    for batch in arrays.slice_text_batches(batches):
        data, offsets = arrays.flatten_bytes(batch["text"])
        context_view = sliding_window_view(
            np.pad(data, (0, len(positions))), len(positions)
        )
        rows = np.repeat(
            np.arange(len(batch)), batch["suffixes"].value_lengths().to_numpy()
        )
        packed = batch["suffixes"].flatten().to_numpy() + (offsets[rows] << 32)
        packed.sort()
        unique_idx = np.flatnonzero(arrays.run_starts(packed))
        for chunk in np.split(
            unique_idx, range(_CONTEXT_ROWS, len(unique_idx), _CONTEXT_ROWS)
        ):
            row_idx = rows[chunk]
            anchors = packed[chunk] >> 32
            entries = np.empty(len(chunk), sampling.entry)
            prefixes = context_view[anchors, : sampling.prefix_bytes]
            entries["prefix"] = prefixes.view(sampling.entry["prefix"]).ravel()
            suffixes = np.zeros(len(chunk), _SUFFIX_DTYPE)
            suffixes["doc_id"] = batch["doc_id"].to_numpy()[row_idx]
            suffixes["anchor"] = anchors - offsets[row_idx]
            suffixes["min_lead"], suffixes["max_lead"] = np.divmod(
                packed[chunk] % 2**32, 2**16
            )
            sizes = _context_sizes(suffixes, sampling)
            context_bytes = context_view[anchors - suffixes["max_lead"]][
                positions < sizes[:, None]
            ]
            yield pa.record_batch(
                {
                    "suffix": arrays.binary_array(suffixes, np.arange(len(chunk) + 1)),
                    "context": arrays.binary_array(
                        context_bytes, arrays.counts_to_bounds(sizes)
                    ),
                    "prefix_hash": sampling.prefix_hashes(entries).view(np.int64),
                }
            )


def _partition_suffixes(
    batches: Iterator[pa.RecordBatch],
    sampling: SamplingConfig,
    n_cells: int,
    crowded: pa.Table,
) -> Iterator[pa.RecordBatch]:
    """Deduplicate contexts within bounded chunks and partition the results by cell.

    Yields pages holding the suffixes with a first-seen context and the byte ranges of duplicates.
    `crowded` lists the skewed prefixes and the number of cells to salt each one across.
    """
    chunk_size = _RUN_BYTES // (sampling.max_lead + sampling.window_bytes)
    for context_batches in arrays.batch_by_size(
        _extract_contexts(batches, sampling), chunk_size
    ):
        chunk = pa.Table.from_batches(context_batches)
        suffixes = arrays.flatten_bytes(chunk["suffix"])[0].view(_SUFFIX_DTYPE)
        codes = np.concatenate(
            [part.indices for part in chunk["context"].dictionary_encode().chunks]
        )
        is_new = np.zeros(len(chunk), bool)
        is_new[np.unique(codes, return_index=True)[1]] = True

        repeats = _merge_context_ranges(suffixes[~is_new], sampling)
        chunk, new_suffixes = chunk.filter(is_new), suffixes[is_new]
        n_parts = crowded["parts"].take(
            pc.index_in(chunk["prefix_hash"], crowded["prefix_hash"])
        )
        n_parts = n_parts.fill_null(1).to_numpy()
        new_suffixes["crowded"] = n_parts > 1
        salt = arrays.mix64(
            ((new_suffixes["doc_id"] << 32) + new_suffixes["anchor"]).view(np.uint64)
        ).view(np.int64)
        cell_ids = (
            chunk["prefix_hash"].to_numpy() % n_cells + salt % n_parts
        ) % n_cells
        yield arrays.pages_by_cell(
            suffixes=(new_suffixes, cell_ids),
            contexts=(chunk["context"], cell_ids),
            repeats=(repeats, np.arange(len(repeats)) % n_cells),
        )


def _merge_context_ranges(suffixes: np.ndarray, sampling: SamplingConfig) -> np.ndarray:
    """Merge the contexts of suffixes, given in text order, into (doc_id, start, end) ranges."""
    doc_ids, row_idx = np.unique(suffixes["doc_id"], return_inverse=True)
    starts = (row_idx << 32) + suffixes["anchor"] - suffixes["max_lead"]
    row_idx, starts, ends = merge_ranges(
        row_idx, starts, starts + _context_sizes(suffixes, sampling)
    )
    return np.column_stack(
        (doc_ids[row_idx], starts - (row_idx << 32), ends - (row_idx << 32))
    )


def _find_repeats_in_cell(cell: pa.Table, sampling: SamplingConfig) -> pa.Table:
    """Return a cell's repeated ranges and the skewed-prefix windows to check across cells."""
    suffixes, data, repeats = (
        arrays.flatten_bytes(cell[name])[0]
        for name in ("suffixes", "contexts", "repeats")
    )
    known_repeats = pa.table(
        list(repeats.view(np.int64).reshape(-1, 3).T), ["doc_id", "start", "end"]
    )
    known_repeats = known_repeats.append_column(
        "undecided", pa.nulls(len(known_repeats), pa.binary())
    )
    if not len(suffixes):
        return known_repeats

    suffixes = suffixes.view(_SUFFIX_DTYPE)
    order = np.lexsort((suffixes["anchor"], suffixes["doc_id"]))
    doc_id, anchor, min_lead, max_lead, is_skewed = (
        suffixes[name][order] for name in _SUFFIX_DTYPE.names
    )
    offsets = arrays.counts_to_bounds(_context_sizes(suffixes, sampling))
    anchor_offsets = offsets[order] + max_lead
    window_bytes = sampling.window_bytes
    is_repeated = sampling.repeated_windows(data, anchor_offsets, min_lead, max_lead)

    # Every window of a suffix contains its anchor, so the repeated ones form a contiguous range.
    repeat_idx = np.flatnonzero(is_repeated.any(axis=0))
    lead_mask = is_repeated[:, repeat_idx]
    repeated_ranges = {
        "doc_id": doc_id[repeat_idx],
        "start": anchor[repeat_idx]
        - (sampling.max_lead - lead_mask[::-1].argmax(axis=0)),
        "end": anchor[repeat_idx] - lead_mask.argmax(axis=0) + window_bytes,
        "undecided": pa.nulls(len(repeat_idx), pa.binary()),
    }

    counts = np.where(is_skewed, max_lead - min_lead + 1, 0)
    suffix_idx = np.repeat(np.arange(len(order)), counts)
    lead = arrays.concat_ranges(min_lead, counts)
    is_first_in_cell = ~is_repeated[lead, suffix_idx]
    suffix_idx = suffix_idx[is_first_in_cell]
    lead = lead[is_first_in_cell]
    content = np.lib.stride_tricks.sliding_window_view(data, window_bytes)[
        anchor_offsets[suffix_idx] - lead
    ]
    unresolved_windows = {
        "doc_id": doc_id[suffix_idx],
        "start": anchor[suffix_idx] - lead,
        "end": anchor[suffix_idx] - lead + window_bytes,
        "undecided": arrays.binary_array(
            content.ravel(), np.arange(len(lead) + 1) * window_bytes
        ),
    }
    return pa.concat_tables(
        [known_repeats, pa.table(repeated_ranges), pa.table(unresolved_windows)]
    )
