"""Word tokenization, hashing and shingling for batches of texts."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from groundstop.llm import arrays


def _build_byte_mask(pattern: bytes) -> bytes:
    return bytes(bool(re.match(pattern, bytes([byte]))) for byte in range(256))


# Lookup tables of the bytes allowed in a word. Both include all non-ASCII characters.
ALPHANUMERIC = _build_byte_mask(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
NON_BLANK = _build_byte_mask(rb"[^\x20\x09-\x0D]")


class TokenizedTexts:
    """A batch of UTF-8 texts split into words, with ASCII letters lowercased.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` spans words `bounds[t]` to `bounds[t + 1]` and
    starts at byte `offsets[t]`. Each text is preceded and followed by a newline.
    """

    def __init__(self, texts: Sequence[bytes], alphabet: bytes) -> None:
        self.data = b"\n".join([b"", *texts, b" " * 8]).lower()
        in_word = np.frombuffer(self.data.translate(alphabet), bool)
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.offsets = arrays.counts_to_bounds([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def spelled(self, start_idx: int, end_idx: int) -> list[bytes]:
        spans = zip(
            self.starts[start_idx:end_idx].tolist(),
            self.ends[start_idx:end_idx].tolist(),
        )
        return [self.data[start:stop] for start, stop in spans]

    def column(self, indices: np.ndarray) -> pa.Array:
        """Return the selected words as an Arrow binary array."""
        lengths = self.ends[indices] - self.starts[indices]
        data = np.frombuffer(self.data, np.uint8)[
            arrays.concat_ranges(self.starts[indices], lengths)
        ]
        return arrays.binary_array(data, arrays.counts_to_bounds(lengths))

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each selected word: the sum of its 8-byte block hashes."""
        starts = self.starts[indices]
        ends = self.ends[indices]
        hashes = self._block_hashes(starts, ends)
        long_idx = np.flatnonzero(ends - starts > 8)
        n_tail_blocks = (ends[long_idx] - starts[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_tail_blocks)
        tail_hashes = self._block_hashes(
            starts[word_idx] + 8 * arrays.concat_ranges(1, n_tail_blocks),
            ends[word_idx],
        )
        hashes[long_idx] += arrays.list_sums(
            tail_hashes, arrays.counts_to_bounds(n_tail_blocks)
        )
        return hashes

    def _block_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        remaining_bytes = ends - starts
        blocks = (
            arrays.sliding_uint64_view(self.data)[starts]
            & arrays.BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return arrays.mix64(
            blocks + remaining_bytes.view(np.uint64) * arrays.GOLDEN_RATIO_64
        )


def build_shingle_sets(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct `size`-word shingle hashes of each word span, and their bounds.

    Span `i` has `counts[i]` words starting at `starts[i]`. A span shorter than `size` produces one
    shingle, and an empty span produces none.
    """
    n_shingles = np.where(counts >= size, counts - size + 1, counts > 0)
    bounds = arrays.counts_to_bounds(n_shingles)
    weights = arrays.mix64(np.arange(1, size + 1, dtype=np.uint64)) | 1
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    window_hashes = sum(
        padded[i : i + len(hashes)] * weight for i, weight in enumerate(weights)
    )
    shingles = window_hashes[arrays.concat_ranges(starts, n_shingles)]

    short_idx = np.flatnonzero((counts > 0) & (counts < size))
    offsets = arrays.concat_ranges(0, counts[short_idx])
    weighted_hashes = (
        hashes[np.repeat(starts[short_idx], counts[short_idx]) + offsets]
        * weights[offsets]
    )
    shingles[bounds[short_idx]] = arrays.list_sums(
        weighted_hashes, arrays.counts_to_bounds(counts[short_idx])
    )

    shingles = arrays.mix64(shingles)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_distinct = arrays.run_starts(shingles)
    is_distinct[bounds[:-1][n_shingles > 0]] = True
    distinct_idx = np.flatnonzero(is_distinct)
    return shingles[distinct_idx], np.searchsorted(distinct_idx, bounds)
