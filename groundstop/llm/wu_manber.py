"""Wu-Manber multi-pattern matching over word sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc

from groundstop.llm import arrays
from groundstop.llm.words import TokenizedTexts

_LANE_WORDS = 128
_SLOTS_PER_BLOCK = 32
_CANDIDATE_BATCH_SIZE = 1 << 15


class WuManber:
    """Matches patterns of `length` words, taken from `source` at word indices `pattern_starts`.

    The last block of words in a cursor's window is looked up in a shift table, which gives how far
    the cursor can advance without missing a match. When the shift is zero, patterns with matching
    first and last blocks are compared directly. Skipped words are never hashed. The scan is
    vectorized by splitting the text into lanes whose cursors advance together.
    """

    def __init__(
        self, source: TokenizedTexts, pattern_starts: np.ndarray, length: int
    ) -> None:
        self._source = source
        self._firsts = pattern_starts
        self.length = length
        self._block_words = 1 if length < 4 else 2
        last_block_offset = length - self._block_words
        block_starts = np.unique(
            pattern_starts[:, None] + np.arange(last_block_offset + 1)
        )
        self._slot_bits = (_SLOTS_PER_BLOCK * len(block_starts)).bit_length()
        self._shifts = np.full(
            1 << self._slot_bits, last_block_offset + 1, np.min_scalar_type(length)
        )
        for offset in range(last_block_offset + 1):
            self._shifts[self._slots(self._blocks(source, pattern_starts + offset))] = (
                last_block_offset - offset
            )

        keys = self._bucket_keys(source, pattern_starts)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def search(self, texts: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of start word indices and pattern IDs for all matches within a single text."""
        starts = self._stops(texts)
        text_ends = texts.bounds[np.searchsorted(texts.bounds, starts, "right")]
        starts = starts[starts + self.length <= text_ends]
        keys = self._bucket_keys(texts, starts)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        batch_starts = np.flatnonzero(
            arrays.run_starts(np.cumsum(bucket_sizes) // _CANDIDATE_BATCH_SIZE)
        )
        for indices in np.split(np.arange(len(starts)), batch_starts[1:]):
            pattern_ids = self._by_key[
                arrays.concat_ranges(bucket_starts[indices], bucket_sizes[indices])
            ]
            yield self._confirm(
                texts, np.repeat(starts[indices], bucket_sizes[indices]), pattern_ids
            )

    def _stops(self, texts: TokenizedTexts) -> np.ndarray:
        """Return the start indices of windows whose last block has a shift of zero."""
        n_windows = len(texts) - self.length + 1
        cursors = np.arange(0, n_windows, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            block_hashes = self._blocks(
                texts, cursors + self.length - self._block_words
            )
            shifts = self._shifts[self._slots(block_hashes)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        return np.concatenate(candidates)

    def _confirm(
        self, texts: TokenizedTexts, starts: np.ndarray, pattern_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for offset in range(self.length if len(starts) else 0):
            expected_words = self._source.column(self._firsts[pattern_ids] + offset)
            is_match = pc.equal(texts.column(starts + offset), expected_words).to_numpy(
                False
            )
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def _blocks(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        hashes = words.hashes(starts)
        for offset in range(1, self._block_words):
            hashes = hashes * arrays.GOLDEN_RATIO_64 + words.hashes(starts + offset)
        return hashes

    def _slots(self, block_hashes: np.ndarray) -> np.ndarray:
        return block_hashes >> (64 - self._slot_bits)

    def _bucket_keys(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Pack the last block's hash (the bucket) and the first block's hash into one key."""
        suffix_hashes = self._blocks(words, starts + self.length - self._block_words)
        return suffix_hashes << 32 | self._blocks(words, starts) >> 32
