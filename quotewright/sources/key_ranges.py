"""Compute balanced range partitions on a database table's string key without fetching its rows.

Equal-width ranges between the minimum and maximum key are sensitive to skew: one outlier job number
would put all the others in a single range. Instead, the database builds a histogram over such
ranges, and each oversized interval is split again between its own minimum and maximum key.

Only the database compares keys. Split points approximate its collation, which affects how quickly
the ranges become balanced but never whether each row falls in exactly one range.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate, chain
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quotewright.session import map_concurrently

# Approximate buckets per histogram query, maximum refinement passes, and target granularity (each
# interval holds at most a quarter of a range's rows). All three affect only partition balance.
_PIECES = 64
_DIVISIONS = 6
_INTERVALS_PER_RANGE = 4

_STEP_CHARACTERS = 4


class KeyInterval(NamedTuple):
    """A half-open key interval ``[start, stop)`` with its row count and min and max keys."""

    start: str | None = None
    stop: str | None = None
    rows: int = 0
    low: str = ""
    high: str = ""


class KeyCounter(NamedTuple):
    """Counts ``source`` rows matching ``condition`` by ``key`` interval. All three are SQL."""

    spark: SparkSession
    read: Callable[[str], DataFrame]
    literal: Callable[[str], str]
    source: str
    key: str
    condition: str

    def bounds(self, num_ranges: int) -> list[str]:
        """Return ascending bounds for ``num_ranges`` ranges, or fewer for low-cardinality keys."""
        intervals = self._divided(KeyInterval())
        total_rows = sum(interval.rows for interval in intervals)
        max_rows = total_rows / num_ranges / _INTERVALS_PER_RANGE
        for _ in range(_DIVISIONS):
            oversized = [
                iv for iv in intervals if iv.rows > max_rows and iv.low != iv.high
            ]
            splits = dict(
                zip(oversized, map_concurrently(self.spark, self._divided, oversized))
            )
            intervals = list(
                chain.from_iterable(splits.get(iv, [iv]) for iv in intervals)
            )
        # Assign each interval to the range that contains its median row.
        running_totals = accumulate(interval.rows for interval in intervals)
        upper_bounds = {
            (2 * running_total - interval.rows)
            * num_ranges
            // (2 * total_rows): interval.stop
            for interval, running_total in zip(intervals, running_totals, strict=True)
        }
        return list(upper_bounds.values())[:-1]

    def _divided(self, interval: KeyInterval) -> list[KeyInterval]:
        """Split an interval into non-empty subintervals, in database collation order."""
        splits = interpolate_keys(interval.low, interval.high)
        cases = (
            f"WHEN {self.key} < {self.literal(key)} THEN {i}"
            for i, key in enumerate(splits)
        )
        bucket_expr = (
            f"CASE {' '.join(cases)} ELSE {len(splits)} END" if splits else "0"
        )
        conditions = [self.condition, f"{self.key} IS NOT NULL"] + [
            f"{self.key} {operator} {self.literal(bound)}"
            for operator, bound in ((">=", interval.start), ("<", interval.stop))
            if bound is not None
        ]
        query = f"""(
            SELECT piece, COUNT(*) AS row_total, MIN(row_key) AS low, MAX(row_key) AS high
            FROM (
                SELECT {bucket_expr} AS piece, {self.key} AS row_key
                FROM {self.source} WHERE {" AND ".join(conditions)}
            ) placed GROUP BY piece
        ) pieces"""
        histogram = sorted(self.read(query).collect())
        edges = [
            interval.start,
            *(splits[int(row[0])] for row in histogram[:-1]),
            interval.stop,
        ]
        return [
            KeyInterval(edges[i], edges[i + 1], int(row_count), low, high)
            for i, (_, row_count, low, high) in enumerate(histogram)
        ]


def interpolate_keys(low: str, high: str) -> list[str]:
    """Return evenly spaced split points for both case-sensitive and case-insensitive collations."""
    if low == high:
        return []
    return sorted(
        {
            high,
            *_evenly_spaced_keys(low, high),
            *_evenly_spaced_keys(low.upper(), high.upper()),
        }
    )


def _evenly_spaced_keys(low: str, high: str) -> Iterator[str]:
    """Interpolate keys by encoding the first characters after the common prefix as integers."""
    prefix = commonprefix([low, high])
    tails = [key[len(prefix) :][:_STEP_CHARACTERS] for key in (low, high)]
    alphabet = (
        digits
        if "".join(tails).isdigit()
        else digits + ascii_uppercase + ascii_lowercase
    )
    weights = [
        len(alphabet) ** power for power in reversed(range(max(map(len, tails))))
    ]
    start, end = (
        sum(
            max(bisect_right(alphabet, ch) - 1, 0) * weight
            for ch, weight in zip(tail, weights)
        )
        for tail in tails
    )
    for step in range(1, _PIECES + 1):
        value = start + (end - start) * step // _PIECES
        yield prefix + "".join(
            alphabet[value // weight % len(alphabet)] for weight in weights
        )
