"""MinHash signatures and locality-sensitive hashing (LSH) banding for shingle sets."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from groundstop.llm import arrays

SKETCH_SCHEMA = "fingerprint binary, buckets array<long>"

_EMPTY_SLOT = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class BandingConfig:
    """LSH layout of `bands` bands of `rows` values; sets that match on any band are compared."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, max_miss: float, max_size: int) -> BandingConfig:
        """Return the most selective banding with false negative rate <= `max_miss` at `threshold`."""
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        for rows in range(max_size, 0, -1):
            for bands in range(1, max_size // rows + 1):
                if cls(bands, rows).miss(threshold) <= max_miss:
                    return cls(bands, rows)
        raise ValueError(f"{max_size} hashes cannot keep the misses below {max_miss}.")

    @property
    def size(self) -> int:
        return self.bands * self.rows

    def miss(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no band."""
        return math.pow(1 - similarity**self.rows, self.bands)

    def buckets(self, signatures: np.ndarray) -> pa.Array:
        """Return one LSH bucket key per band for each signature."""
        keys = arrays.mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            keys = arrays.mix64(keys + signatures[:, row :: self.rows])
        bounds = np.arange(len(signatures) + 1) * self.bands
        return arrays.list_array(keys.ravel().view(np.int64), bounds)


def compute_fingerprints(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a 128-bit fingerprint per set; identical sets have identical fingerprints."""
    halves = [
        arrays.list_sums(terms, bounds) for terms in (shingles, arrays.mix64(shingles))
    ]
    return arrays.binary_array(
        np.column_stack(halves).ravel(), 2 * np.arange(len(bounds))
    )


def minhash(shingles: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Compute MinHash signatures of non-empty sets using `size` independent permutations."""
    signatures = np.empty((size, len(bounds) - 1), np.uint64)
    multipliers = (
        arrays.mix64(np.arange(1, size + 1, dtype=np.uint64) * arrays.GOLDEN_RATIO_64)
        | 1
    )
    for multiplier, min_hashes in zip(multipliers, signatures):
        np.minimum.reduceat(shingles * multiplier, bounds[:-1], out=min_hashes)
    return signatures.T


def superminhash(shingles: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Compute SuperMinHash signatures (Ertl, 2017) of up to 256 slots, vectorized over all sets.

    Each element generates its own permutation of the slots and a value `rank + uniform(0, 1)` for
    the slot at each rank; each slot keeps its minimum. Because an element ranks first in only one
    slot, the slots are negatively correlated, which lowers the variance. A set terminates early
    once all its slots are filled, since later ranks only produce larger values. Values are
    fixed-point numbers with 32 fractional bits.
    """
    if size > 256:
        raise ValueError("A signature has at most 256 slots.")
    signatures = np.full((len(bounds) - 1, size), _EMPTY_SLOT)
    set_indices = arrays.parent_indices(bounds)
    rng_states = shingles
    is_active = np.diff(bounds) > 0
    for rank in range(size):
        rng_states = rng_states + arrays.GOLDEN_RATIO_64
        random_bits = arrays.mix64(rng_states)
        slots = rank + ((random_bits >> 32) * (size - rank) >> 32).view(np.int64)
        if rank:
            swap_indices = permutation_offsets + slots
            slots = permutations[swap_indices]
            permutations[swap_indices] = permutations[permutation_offsets + rank]
        hash_values = random_bits & arrays.LOW_32_BITS_MASK | rank << 32
        np.minimum.at(signatures.ravel(), set_indices * size + slots, hash_values)

        is_active[is_active] = signatures[is_active].max(axis=1) == _EMPTY_SLOT
        active_indices = np.flatnonzero(is_active[set_indices])
        if not len(active_indices):
            break
        set_indices = set_indices[active_indices]
        rng_states = rng_states[active_indices]
        if rank:
            permutation_offsets = permutation_offsets[active_indices]
        else:
            # Allocate permutations lazily: large sets finish at the first rank and never need them.
            permutations = np.tile(np.arange(size, dtype=np.uint8), len(active_indices))
            permutation_offsets = np.arange(len(active_indices)) * size
            permutations[permutation_offsets + slots[active_indices]] = 0
    return signatures
