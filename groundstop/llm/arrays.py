"""NumPy views of Arrow batches, for tasks that work on many texts at once.

Lists of lists are held flat, with `bounds`: list `i` is `values[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sized
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
LOW_32_BITS_MASK = np.uint64(2**32 - 1)
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_ROW_BYTES = 64


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into whole rows with about `max_bytes` of `text`, to bound a task's arrays."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        n_slices = max(round(sizes.sum() / max_bytes), 1)
        starts = np.flatnonzero(
            run_starts(counts_to_bounds(sizes)[:-1] * n_slices // sizes.sum())
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
    # Workers outlive their tasks, and would otherwise keep the memory of the largest one.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def batch_by_size[T: Sized](parts: Iterable[T], size: int) -> Iterator[list[T]]:
    """Consecutive parts in lists of about `size` items in all, and never of none."""
    run, n_items = [], 0
    for part in parts:
        run.append(part)
        n_items += len(part)
        if n_items >= size:
            yield run
            run, n_items = [], 0
    if n_items:
        yield run


def pages_by_cell(
    **columns: tuple[np.ndarray | pa.Array, np.ndarray],
) -> pa.RecordBatch:
    """One row per `cell`. A column is given as records or binaries, and the cell of each."""
    cells = np.flatnonzero(
        np.bincount(np.concatenate([cell for _, cell in columns.values()]))
    )
    pages = {"cell": cells.astype(np.int32)}
    for name, (items, cell) in columns.items():
        order = pc.sort_indices(pa.array(cell)).to_numpy()
        bounds = np.append(np.searchsorted(cell[order], cells), len(cell))
        if isinstance(items, np.ndarray):
            width = int(np.prod(items.shape[1:]))
            pages[name] = binary_array(items[order].ravel(), bounds * width)
        else:
            data, offsets = flatten_bytes(items.take(order))
            pages[name] = binary_array(data, offsets[bounds])
    return pa.record_batch(pages)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of strings or binaries, and their bounds."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary per list, holding the memory of its values."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each flat value, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """`range(start, start + count)` for every pair, one after the other."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def list_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each list, 0 if it is empty. Unsigned sums wrap around."""
    running = np.cumsum(values)
    return np.diff(np.concatenate((np.zeros(1, running.dtype), running))[bounds])


def run_starts(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every `width` consecutive hashes, the place of the first with the least high half."""
    keys = hashes & ~LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & LOW_32_BITS_MASK).view(np.int64)


def sliding_uint64_view(data: np.ndarray | bytes) -> np.ndarray:
    """A view whose item `i` is the little-endian number in `data[i:i + 8]`."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a bijection of unsigned 64-bit numbers that looks random."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
