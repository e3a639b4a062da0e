"""Plan sequence packing from a histogram of piece lengths.

The number of distinct lengths is bounded by the sequence capacity, and each step either exhausts a
length or at least halves its count, so runtime and plan size do not scale with the corpus.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """Piece counts by length (``pieces``) and the number of ``sequences`` packed that way."""

    pieces: Counter[int]
    sequences: int


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return packing patterns that cover exactly the given number of pieces of each length.

    Each sequence starts with the longest piece, and its remaining capacity is matched against sums
    of one, two or three available lengths. Pieces with no exact fit fall back to best-fit packing.
    """
    inventory = _PieceInventory(length_counts, capacity)
    patterns = []
    residuals = {}
    while longest := inventory.longest(capacity):
        if pieces := inventory.exact_fill(longest):
            sequences = min(
                int(inventory.counts[length]) // count
                for length, count in pieces.items()
            )
            patterns.append(PackingPattern(pieces, sequences))
            for length, count in pieces.items():
                inventory.add(length, -count * sequences)
        else:
            residuals[longest] = int(inventory.counts[longest])
            inventory.add(longest, -residuals[longest])
    return patterns + pack_best_fit_decreasing(residuals, capacity)


def pack_best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces in descending length order, each into the fullest sequence it fits in."""
    bins = [(capacity, PackingPattern(Counter(), sum(length_counts.values())))]
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            gap, (pieces, sequences) = bins.pop(
                bisect_left(bins, length, key=_remaining_capacity)
            )
            per_sequence = min(gap // length, remaining)
            filled = min(sequences, remaining // per_sequence)
            remaining -= per_sequence * filled
            updated_pattern = PackingPattern(
                pieces + Counter({length: per_sequence}), filled
            )
            insort(
                bins,
                (gap - per_sequence * length, updated_pattern),
                key=_remaining_capacity,
            )
            if filled < sequences:
                insort(
                    bins,
                    (gap, PackingPattern(pieces, sequences - filled)),
                    key=_remaining_capacity,
                )
    return [pattern for _, pattern in bins if pattern.pieces]


def _remaining_capacity(entry: tuple[int, PackingPattern]) -> int:
    return entry[0]


class _PieceInventory:
    """Unpacked pieces, indexed by length and by pairwise length sum.

    Triples are found by fixing one length and looking up the remainder in the pair-sum index.
    """

    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.pair_sums = np.zeros(2 * capacity + 1, np.int32)
        for length, count in length_counts.items():
            self.add(length, count)

    def add(self, length: int, delta: int) -> None:
        old_count = int(self.counts[length])
        new_count, self.counts[length] = old_count + delta, 0
        if presence_delta := (new_count > 0) - (old_count > 0):
            pair_deltas = np.int32(presence_delta) * (self.counts > 0)
            self.pair_sums[length : length + len(pair_deltas)] += pair_deltas
        self.pair_sums[2 * length] += (new_count > 1) - (old_count > 1)
        self.counts[length] = new_count

    def longest(self, limit: int) -> int:
        """Return the longest available length up to ``limit``, or 0 if there is none."""
        length = limit - int(np.argmax(self.counts[limit::-1] > 0))
        return length if self.counts[length] else 0

    def exact_fill(self, first_length: int) -> Counter[int] | None:
        """Return pieces, including ``first_length``, that fill a sequence exactly, or None.

        Greedily adds the longest piece that fits until the remaining capacity has a complement.
        """
        reserved = Counter()
        gap = self.capacity
        length = first_length
        complement = None
        while length and complement is None:
            count = min(int(self.counts[length]), max(gap // length - 3, 1))
            self.add(length, -count)
            reserved[length] += count
            gap -= count * length
            complement = self._complement(gap)
            length = self.longest(gap)
        for length, count in reserved.items():
            self.add(length, count)
        return None if complement is None else reserved + Counter(complement)

    def _complement(self, gap: int) -> tuple[int, ...] | None:
        if gap == 0:
            return ()
        return (gap,) if self.counts[gap] else self._pair(gap) or self._triple(gap)

    def _pair(self, gap: int) -> tuple[int, int] | None:
        """Return the most balanced pair summing to ``gap``, saving short pieces for small gaps."""
        if not self.pair_sums[gap]:
            return None
        shorter = np.arange(gap // 2, 0, -1)
        available = (self.counts[shorter] > (2 * shorter == gap)) & (
            self.counts[gap - shorter] > 0
        )
        length = int(shorter[available.argmax()])
        return gap - length, length

    def _triple(self, gap: int) -> tuple[int, int, int] | None:
        lengths = np.flatnonzero(
            (self.counts[:gap] > 0) & (self.pair_sums[gap:0:-1] > 0)
        )
        for length in map(
            int, lengths[np.argsort(abs(3 * lengths - gap), kind="stable")]
        ):
            self.add(length, -1)
            pair = self._pair(gap - length)
            self.add(length, 1)
            if pair:
                return length, *pair
        return None
