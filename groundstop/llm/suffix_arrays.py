"""Sparse suffix arrays: minimizer sampling of suffixes and extension of prefix matches.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is the position whose
next `prefix_bytes` have the smallest hash, so identical windows have their anchors at the same
offset (`lead`) from their starts. Only suffixes at anchors are indexed, about one in 35 by default,
but every repeated window still appears as two suffixes with the same prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from groundstop.llm import arrays

_STEP_WINDOWS = 1 << 16


@dataclass(frozen=True)
class SamplingConfig:
    """Suffix sampling settings: the window length and the prefix length stored as the sort key."""

    window_bytes: int = 100
    prefix_bytes: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.prefix_bytes <= self.window_bytes < 2**15:
            raise ValueError(
                "A prefix must fit in a window, and a window in 32,767 bytes."
            )

    @property
    def max_lead(self) -> int:
        return self.window_bytes - self.prefix_bytes

    @property
    def entry(self) -> np.dtype:
        """Dtype of a suffix anchoring windows that start `min_lead` to `max_lead` bytes earlier."""
        position_fields = [
            ("doc_id", "<i8"),
            ("anchor", "<i4"),
            ("min_lead", "<i2"),
            ("max_lead", "<i2"),
        ]
        return np.dtype([("prefix", f"S{self.prefix_bytes}"), *position_fields])

    def suffixes(
        self, doc_ids: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield suffix entries in text order, anchoring every document window exactly once."""
        n_windows = len(data) - self.window_bytes + 1
        data = np.concatenate((data, np.zeros(8, np.uint8)))
        start_limits = offsets[1:] - self.window_bytes + 1
        boundaries = np.concatenate((offsets, start_limits))
        for base in range(0, n_windows, _STEP_WINDOWS):
            count = min(_STEP_WINDOWS, n_windows - base)
            minimizers = self._least_prefixes(data[base:], count)
            is_run_start = arrays.run_starts(minimizers)
            is_run_start[
                boundaries[(boundaries >= base) & (boundaries < base + count)] - base
            ] = True
            first = np.flatnonzero(is_run_start) + base
            last = np.append(first[1:], base + count) - 1
            row_idx = np.searchsorted(offsets, first, "right") - 1
            in_bounds = first < start_limits[row_idx]
            first = first[in_bounds]
            last = last[in_bounds]
            row_idx = row_idx[in_bounds]
            anchor = minimizers[first - base] + base

            entries = np.empty(len(anchor), self.entry)
            entries["prefix"] = _rows_to_byte_strings(
                sliding_window_view(data, self.prefix_bytes)[anchor]
            )
            entries["doc_id"], entries["anchor"] = (
                doc_ids[row_idx],
                anchor - offsets[row_idx],
            )
            entries["min_lead"], entries["max_lead"] = anchor - last, anchor - first
            yield entries

    def prefix_hashes(self, entries: np.ndarray) -> np.ndarray:
        """Hash each prefix into a partition key, so equal prefixes go to the same task."""
        hashes = np.zeros(len(entries), np.uint64)
        for start, mask in self._blocks() if len(entries) else ():
            block = np.ndarray(len(entries), "<u8", entries, start, (entries.itemsize,))
            hashes = arrays.mix64(hashes + (block & mask))
        return hashes

    def repeated_windows(
        self,
        data: np.ndarray,
        anchors: np.ndarray,
        min_leads: np.ndarray,
        max_leads: np.ndarray,
    ) -> np.ndarray:
        """Return a (lead, suffix) mask of the windows that duplicate an earlier suffix's window.

        The suffixes and the reversed texts preceding them are each sorted on `window_bytes` bytes.
        Windows are equal if they share a longest common prefix (LCP) interval in both orders.
        """
        padding = np.zeros(self.window_bytes, np.uint8)
        windows = sliding_window_view(
            np.concatenate((padding, data, padding)), self.window_bytes
        )
        right_rank, right_lcp = _compute_ranks_and_lcp(
            windows[anchors + self.window_bytes]
        )
        left_rank, left_lcp = _compute_ranks_and_lcp(windows[:, ::-1][anchors])
        is_repeated = np.zeros((self.max_lead + 1, len(anchors)), bool)
        for lead in range(self.max_lead + 1):
            suffix_idx = np.flatnonzero((min_leads <= lead) & (lead <= max_leads))
            right_interval = np.cumsum(right_lcp < self.window_bytes - lead)[
                right_rank[suffix_idx]
            ]
            left_interval = np.cumsum(left_lcp < lead)[left_rank[suffix_idx]]
            is_repeated[lead, suffix_idx] = pd.Index(
                right_interval << 32 | left_interval
            ).duplicated()
        return is_repeated

    def _blocks(self) -> list[tuple[int, np.uint64]]:
        starts = range(0, self.prefix_bytes, 8)
        return [
            (start, arrays.BYTE_MASKS[min(self.prefix_bytes - start, 8)])
            for start in starts
        ]

    def _least_prefixes(self, data: np.ndarray, n_windows: int) -> np.ndarray:
        """Return the position of each window's minimizer, the leftmost minimum-hash prefix."""
        n_positions = n_windows + self.max_lead
        blocks = arrays.sliding_uint64_view(data)[
            : n_positions + self.prefix_bytes
        ].copy()
        hashes = np.zeros(n_positions, np.uint64)
        for start, mask in self._blocks():
            hashes ^= blocks[start : start + n_positions] & mask
            hashes *= arrays.GOLDEN_RATIO_64
        return arrays.sliding_argmin(hashes, self.max_lead + 1)


def sort_suffixes(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a suffix array deduplicated by prefix, and all suffixes that share a prefix.

    The sort merges presorted runs, so combining sorted arrays takes linear time.
    """
    entries = entries.take(np.argsort(entries["prefix"], kind="stable"))
    is_first = arrays.run_starts(entries["prefix"])
    return entries.compress(is_first), entries.compress(
        ~(is_first & np.roll(is_first, -1))
    )


def merge_scan(
    new_entries: np.ndarray, level: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Match new suffixes by prefix against a non-empty index level.

    Returns the unmatched new suffixes, and the matching suffixes from both arrays.
    """
    candidates = level.take(
        np.searchsorted(level["prefix"], new_entries["prefix"]), mode="clip"
    )
    is_match = candidates["prefix"] == new_entries["prefix"]
    return new_entries.compress(~is_match), [
        new_entries.compress(is_match),
        candidates.compress(is_match),
    ]


def _rows_to_byte_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def _compute_ranks_and_lcp(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's lexicographic rank and the LCP array (each sorted row vs. the previous)."""
    order = np.argsort(_rows_to_byte_strings(matrix), kind="stable")
    sorted_rows = matrix[order]
    mismatches = np.ones((len(matrix), matrix.shape[1] + 1), bool)
    np.not_equal(sorted_rows[1:], sorted_rows[:-1], out=mismatches[1:, :-1])
    return np.argsort(order), mismatches.argmax(axis=1).astype(np.int16)
