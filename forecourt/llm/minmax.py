"""Word shingles, min-max signatures and exact intersection sizes for one batch of texts.

Min-max hashing is from Ji et al., "Min-Max Hash for Jaccard Similarity" (2013). The maximum under a permutation
has the same collision probability as the minimum, so each permutation gives two signature values.
The two never come from the same shingle, so the estimate has lower variance than one from two permutations.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.words import (
    lengths_to_bounds,
    hash_words,
    splitmix64,
    segment_ids,
    concat_ranges,
    split_words,
)

# Number of shared shingles processed per batch when computing intersection sizes.
_COLUMN_BATCH_SIZE = 4096


class ShingleSets(NamedTuple):
    """Sets of 64-bit shingle hashes. Set ``i`` is ``values[bounds[i]:bounds[i + 1]]``, in ascending order."""

    values: np.ndarray
    bounds: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the distinct ``width``-word shingles of each ASCII-lowercased text. Shorter texts yield one shingle."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.bounds)
    # Zero-pad each text so that a short one still forms a full shingle.
    starts = lengths_to_bounds(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hash_words(words.vocabulary)[
        words.codes
    ]
    shingle_hashes = padded[: starts[-1]]
    for offset in range(1, width):
        shingle_hashes = (
            splitmix64(shingle_hashes) + padded[offset : starts[-1] + offset]
        )

    counts = np.maximum(lengths - width + 1, lengths > 0)
    values = shingle_hashes[concat_ranges(starts[:-1], counts)]
    bounds = lengths_to_bounds(counts)
    for start, stop in pairwise(bounds):
        values[start:stop].sort()
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = values[1:] == values[:-1]
    is_duplicate[bounds] = False
    return ShingleSets(
        values[~is_duplicate[:-1]],
        bounds - np.searchsorted(np.flatnonzero(is_duplicate), bounds),
    )


def min_max_signatures(sets: ShingleSets, permutations: int) -> np.ndarray:
    """Return each set's minimum under every permutation, followed by its maxima. Empty sets get all zeros."""
    non_empty = np.flatnonzero(np.diff(sets.bounds))
    keys = (sets.values >> 32).astype(np.uint32)
    starts = sets.bounds[non_empty]
    # Multiplying by an odd number permutes 32-bit values, and the keys are already uniform.
    multipliers = (
        splitmix64(np.arange(1, permutations + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    signatures = np.zeros((2, permutations, len(sets.bounds) - 1), np.uint32)
    permuted = np.empty_like(keys)
    for index, multiplier in enumerate(multipliers):
        np.multiply(keys, multiplier, out=permuted)
        signatures[0, index, non_empty] = np.minimum.reduceat(permuted, starts)
        signatures[1, index, non_empty] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * permutations, -1).T


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return a 64-bit LSH bucket key for each band of each signature. Different bands never share a key."""
    banded = signatures.reshape(len(signatures), bands, -1)
    keys = splitmix64(np.arange(1, bands + 1, dtype=np.uint64))
    for row in range(banded.shape[2]):
        keys = splitmix64(keys + banded[:, :, row])
    return keys.astype(np.int64)


def find_component_roots(sets: ShingleSets, threshold_pct: int) -> np.ndarray:
    """Return the lowest index in each set's component, linking sets with Jaccard similarity >= ``threshold_pct``."""
    sizes = np.diff(sets.bounds)
    intersections = _intersection_sizes(sets)
    adjacency = 100 * intersections >= threshold_pct * (
        sizes[:, None] + sizes - intersections
    )
    roots = np.arange(len(sizes))
    while True:
        next_roots = roots[np.where(adjacency, roots, roots[:, None]).min(axis=1)]
        if np.array_equal(next_roots, roots):
            return roots
        roots = next_roots


def _intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """Compute intersection sizes between different sets as an incidence matrix product over shared shingles."""
    n_sets = len(sets.bounds) - 1
    order = np.argsort(sets.values)
    values = sets.values[order]
    run_lengths = np.diff(
        np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))
    )
    set_ids = segment_ids(sets.bounds)[order[np.repeat(run_lengths > 1, run_lengths)]]
    bounds = lengths_to_bounds(run_lengths[run_lengths > 1])
    intersections = np.zeros((n_sets, n_sets), np.int64)
    for column in range(0, len(bounds) - 1, _COLUMN_BATCH_SIZE):
        batch_bounds = bounds[column : column + _COLUMN_BATCH_SIZE + 1]
        incidence = np.zeros((n_sets, len(batch_bounds) - 1), np.float32)
        incidence[
            set_ids[batch_bounds[0] : batch_bounds[-1]], segment_ids(batch_bounds)
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
