"""A Bloom filter over word windows, used to skip texts that cannot contain a match."""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np

from groundstop.llm import arrays
from groundstop.llm.words import TokenizedTexts

MAX_FILTER_BYTES = 64 << 20

_NUM_PROBES = 6


class WindowBloomFilter:
    """Stores any number of word windows in `n_bytes`, capped at `MAX_FILTER_BYTES`.

    There are no false negatives. With one filter byte per byte of item text, the false positive
    rate is a few per million windows; overfilling the filter only raises that rate.
    """

    def __init__(self, window_words: int, n_bytes: int) -> None:
        self._window_words = window_words
        self._bits = np.zeros(min(n_bytes, MAX_FILTER_BYTES), np.uint8)
        self._lengths: set[int] = set()

    def add(self, items: TokenizedTexts) -> None:
        """Insert all windows of `items`. An item shorter than the window size counts as one window."""
        n_words = np.diff(items.bounds)
        lengths = np.minimum(n_words, self._window_words)
        for length, keys in _hash_windows(items, set(lengths.tolist())):
            self._lengths.add(length)
            item_mask = lengths == length
            keys = keys[
                arrays.concat_ranges(
                    items.bounds[:-1][item_mask], n_words[item_mask] - length + 1
                )
            ]
            for _ in range(_NUM_PROBES):
                keys = arrays.mix64(keys)
                np.bitwise_or.at(self._bits, *self._bit_of(keys))

    def lets_through(self, texts: TokenizedTexts) -> np.ndarray:
        """Return whether each text may contain an inserted window."""
        is_candidate = np.zeros(len(texts.bounds) - 1, bool)
        for _, keys in _hash_windows(texts, self._lengths):
            starts = np.arange(len(keys))
            for _ in range(_NUM_PROBES):
                keys = arrays.mix64(keys)
                byte_idx, bit_mask = self._bit_of(keys)
                hit_idx = np.flatnonzero(self._bits[byte_idx] & bit_mask)
                starts, keys = starts[hit_idx], keys[hit_idx]
            is_candidate[np.searchsorted(texts.bounds, starts, "right") - 1] = True
        return is_candidate

    def _bit_of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ((keys >> 3) % len(self._bits)).view(np.int64), 1 << (keys & 7).astype(
            np.uint8
        )


def _hash_windows(
    words: TokenizedTexts, lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each positive length in `lengths` with the hashes of all sliding windows of that length."""
    hashes = words.hashes()
    keys = np.zeros(len(words) + 1, np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        keys = keys[:-1] * arrays.GOLDEN_RATIO_64 + hashes[length - 1 :]
        if length in lengths:
            yield length, keys
