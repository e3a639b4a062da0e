"""Compute weighted shingle sets and DartMinHash signatures (Christiani, 2020) within a task."""

from dataclasses import dataclass
from itertools import pairwise
from math import e, factorial, log

import numpy as np
import pyarrow as pa

from quotewright.llm.words import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    expand_runs,
    mix64,
    hash_spans,
    split_words,
)

# Maps 16 random bits to the number of darts in a unit-area cell, distributed as Poisson(1).
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / (e * factorial(count)) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
_NO_DART = np.iinfo(np.uint64).max
_UNITS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class WeightedSets:
    """A batch of non-empty sets of hashed elements with positive weights, stored as flat arrays."""

    elements: np.ndarray
    weights: np.ndarray
    owners: np.ndarray

    @property
    def totals(self) -> np.ndarray:
        """The total weight of each set."""
        return np.bincount(self.owners, self.weights).astype(self.weights.dtype)

    def units(self) -> "WeightedSets":
        """Split each element into unit-weight elements plus a fractional remainder.

        For integer weights, the units' unweighted Jaccard similarity equals the weighted one.
        """
        element_idx, unit_idx = expand_runs(np.ceil(self.weights).astype(np.int64))
        return WeightedSets(
            _derive_hashes(self.elements[element_idx], unit_idx),
            np.minimum(self.weights[element_idx] - unit_idx, 1),
            self.owners[element_idx],
        )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Build each text's set of lowercased word shingles, weighted by frequency within the text.

    A text with fewer than ``shingle_size`` words, including an empty one, yields a single shingle.
    """
    words = split_words(texts)
    counts = np.maximum(words.counts - shingle_size + 1, 1)
    set_ids, positions = expand_runs(counts)
    starts = words.bounds[set_ids] + positions
    stops = np.minimum(starts + shingle_size, words.bounds[set_ids + 1])
    shingles = hash_spans(words.hashes(fold_case=True), starts, stops)
    for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:stop].sort()
    run_starts = np.flatnonzero((positions == 0) | (shingles != np.roll(shingles, 1)))
    return WeightedSets(
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
        set_ids[run_starts],
    )


def compute_dart_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Compute ``size`` hashes per set, with weighted Jaccard similarity as collision probability.

    Each element defines a region as wide as its weight and unbounded along the rank axis. The region
    is divided into unit-area cells whose hashes determine their darts' count, position and rank, so
    darts are consistent across sets. Each dart maps to one signature slot, which keeps the
    lowest-ranked dart that hits the set. One iteration covers roughly the rank range needed to fill
    every slot, so the cost is ``weight + size * log(size)`` rather than ``weight * size``.
    """
    units = sets.units()
    rank_spans = np.ceil(size * (log(size) + 1) / sets.totals).astype(np.int64)
    signatures = np.full((len(rank_spans), size), _NO_DART)
    pending = np.arange(len(units.owners))
    iteration = 0
    while len(pending):
        steps = rank_spans[units.owners[pending]]
        unit_idx, cell_ranks = expand_runs(steps)
        unit_idx, cell_ranks = (
            pending[unit_idx],
            cell_ranks + (iteration * steps)[unit_idx],
        )
        cell_hashes = _derive_hashes(units.elements[unit_idx], cell_ranks)
        cell_idx, dart_idx = expand_runs(_POISSON_LOOKUP[cell_hashes >> 48])
        # Dart layout: 16 bits for the position within its unit, 16 for the slot, 32 for the rank.
        darts = _derive_hashes(cell_hashes[cell_idx], dart_idx)
        is_hit = (darts & 0xFFFF) < units.weights[unit_idx[cell_idx]] * 2**16
        darts, cell_idx = darts[is_hit], cell_idx[is_hit]
        slots = ((darts >> 16 & 0xFFFF) * size >> 16).astype(np.int64)
        ranks = cell_ranks[cell_idx].astype(np.uint64) << 32 | darts >> 32
        np.minimum.at(
            signatures.ravel(), units.owners[unit_idx[cell_idx]] * size + slots, ranks
        )
        unfilled = (signatures == _NO_DART).any(axis=1)
        pending = pending[unfilled[units.owners[pending]]]
        iteration = iteration + 1
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH key per set and band. Keys match only when the entire band matches."""
    slot_hashes = _derive_hashes(signatures, np.arange(signatures.shape[1]))
    return (
        slot_hashes.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)
    )


def pair_similarities(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of aligned sets. Requires integer weights."""
    left_units = left.units()
    right_units = right.units()
    keys = [
        _derive_hashes(units.elements, units.owners)
        for units in (left_units, right_units)
    ]
    common_idx = np.intersect1d(*keys, assume_unique=True, return_indices=True)[1]
    overlaps = np.bincount(left_units.owners[common_idx], minlength=len(left.totals))
    return overlaps / (left.totals + right.totals - overlaps)


def similarity_matrix(sets: WeightedSets) -> np.ndarray:
    """Compute the exact weighted Jaccard matrix for a few hundred sets with integer weights."""
    units, totals = sets.units(), sets.totals
    _, unit_ids, set_counts = np.unique(
        units.elements, return_inverse=True, return_counts=True
    )
    is_shared = set_counts > 1
    set_ids = units.owners[is_shared[unit_ids]]
    columns = (is_shared.cumsum() - 1)[unit_ids[is_shared[unit_ids]]]
    block_ids, columns = np.divmod(columns, _UNITS_PER_PRODUCT)
    overlaps = np.zeros((len(totals), len(totals)))
    for block_id in np.unique(block_ids):
        in_block = block_ids == block_id
        incidence = np.zeros((len(totals), columns[in_block].max() + 1), np.float32)
        incidence[set_ids[in_block], columns[in_block]] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, totals)
    return overlaps / (totals[:, None] + totals - overlaps)


def _derive_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    return mix64(hashes + (salts + 1).astype(np.uint64) * GOLDEN_RATIO_64)
