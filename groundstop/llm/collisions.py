"""Find records that share a hash when each document produces dozens of records.

Per-row overhead would dominate for such small records, so they are shuffled in binary pages.
Collisions within a task are resolved map-side and distributed evenly across shuffle buckets
(`cell`), so a hot key does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from groundstop.llm import arrays
from groundstop.llm.corpus import estimate_cell_count

_RUN_RECORDS = 1 << 18


def find_key_collisions(
    df: DataFrame,
    extract_records: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    keys: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Return records with duplicate `keys`, with their leader's values in `leader_<value>` columns.

    The first column of `df` must be unique. `extract_records` converts batches of `df` into int64
    matrices of distinct records: key columns (the first is a hash) followed by value columns.
    For each key, the record with the smallest values is its own leader, and every other record
    points to it either directly or through one intermediate leader.
    """
    output_columns = [*keys, *values, *(f"leader_{name}" for name in values)]
    n_buckets = estimate_cell_count(df)
    n_keys = len(keys)
    width = len(keys) + len(values)

    def partition_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in arrays.batch_by_size(extract_records(batches), _RUN_RECORDS):
            singletons, collisions, is_leader = _group_by_key(
                np.concatenate(chunks), n_keys
            )
            # Emit each leader twice so it collides in its bucket even without the rest of its group.
            leaders = collisions[is_leader, :width]
            resolved = collisions[~is_leader]
            unresolved = np.concatenate((singletons, leaders, leaders))
            balanced_buckets = (
                np.arange(len(resolved)) * n_buckets // max(len(resolved), 1)
            )
            yield arrays.pages_by_cell(
                sent=(unresolved, unresolved[:, 0] % n_buckets),
                settled=(resolved, balanced_buckets),
            )

    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        unresolved, resolved = (
            arrays.flatten_bytes(bucket[name])[0].view(np.int64)
            for name in ("sent", "settled")
        )
        collisions = _group_by_key(unresolved.reshape(-1, width), n_keys)[1]
        return pa.table(
            list(
                np.concatenate(
                    (collisions, resolved.reshape(-1, len(output_columns)))
                ).T
            ),
            output_columns,
        )

    # Sort for determinism, so a retried task resolves the same records map-side.
    sorted_df = df.sortWithinPartitions(df.columns[0])
    pages = sorted_df.mapInArrow(
        partition_records, "cell int, sent binary, settled binary"
    )
    return pages.groupBy("cell").applyInArrow(
        lambda bucket: resolve_bucket(bucket),
        ", ".join(f"{name} long" for name in output_columns),
    )


def _group_by_key(
    records: np.ndarray, n_keys: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return unique-key records, colliding records with their leader's values, and a leader mask."""
    order = np.argsort(records[:, 0])
    is_first = arrays.run_starts(records[order, 0])
    is_singleton = is_first & np.roll(is_first, -1)
    singletons = records.take(order[is_singleton], axis=0)
    candidates = records.take(order[~is_singleton], axis=0)

    candidates = candidates.take(np.lexsort(candidates.T[::-1]), axis=0)
    differs_from_prev = np.ones(candidates.shape, bool)
    differs_from_prev[1:] = candidates[1:] != candidates[:-1]
    is_first = differs_from_prev[:, :n_keys].any(axis=1)
    is_singleton = is_first & np.roll(is_first, -1)
    with_leaders = np.hstack(
        (candidates, candidates[is_first, n_keys:][np.cumsum(is_first) - 1])
    )
    is_distinct_collision = ~is_singleton & differs_from_prev.any(axis=1)
    return (
        np.concatenate((singletons, candidates[is_singleton])),
        with_leaders[is_distinct_collision],
        is_first[is_distinct_collision],
    )
