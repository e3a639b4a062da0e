"""Posting lists for one document shard, and MaxScore top-k retrieval over them within a task.

A posting packs two values into 32 bits: the document's index in its shard, and a quantized term
frequency score of up to about a million. That score times the term weight is the posting's impact.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotewright.llm.words import lengths_to_offsets, expand_runs

PLACE_BITS, USE_BITS = 12, 20
DOCS_PER_SHARD = 2**PLACE_BITS
POSTING_DTYPE = np.dtype("<u4")

_USE_MASK = 2**USE_BITS - 1

JointPeaks = Mapping[tuple[int, int], int]
"""Maximum combined impact of each term pair over documents containing both, or 0 if none do."""


def to_binary_array(postings: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Convert concatenated posting lists to an Arrow binary array with one list per row."""
    offsets = (lengths_to_offsets(sizes) * POSTING_DTYPE.itemsize).astype(np.int32)
    buffers = map(pa.py_buffer, (offsets, postings.astype(POSTING_DTYPE)))
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, *buffers])


def get_doc_indices(postings: bytes) -> np.ndarray:
    """Decode the shard-local document indices from packed postings."""
    return np.frombuffer(postings, POSTING_DTYPE).astype(np.int64) >> USE_BITS


class ShardPostings:
    """One shard's ``postings`` and the ``weight`` of each term, indexed by input row position."""

    def __init__(self, table: pa.Table):
        self.weights = table["weight"].to_numpy()
        self.sizes = (
            pc.binary_length(table["postings"]).to_numpy() // POSTING_DTYPE.itemsize
        )
        self.bounds = lengths_to_offsets(self.sizes)
        packed = b"".join(table["postings"].to_numpy())
        self.postings = np.frombuffer(packed, POSTING_DTYPE).astype(np.int64)
        terms = np.repeat(np.arange(len(table)), self.sizes)
        self.keys = terms << PLACE_BITS | self.postings >> USE_BITS

    def read(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the document indices and impacts of a term's full posting list."""
        postings = self.postings[self.bounds[term] : self.bounds[term + 1]]
        return postings >> USE_BITS, (postings & _USE_MASK) * self.weights[term]

    def probe(self, terms: np.ndarray | int, doc_indices: np.ndarray) -> np.ndarray:
        """Look up term impacts in the given documents by binary search, returning 0 if absent."""
        search_keys = terms << PLACE_BITS | doc_indices
        idx = np.minimum(self.keys.searchsorted(search_keys), len(self.keys) - 1)
        return (
            (self.keys[idx] == search_keys)
            * (self.postings[idx] & _USE_MASK)
            * self.weights[terms]
        )

    def intersect(
        self, terms: np.ndarray, other_terms: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Intersect the posting lists of each term pair.

        Returns each pair's maximum combined impact, and the first term's postings for documents
        containing both terms, sorted by descending combined impact.
        """
        pairs, offsets = expand_runs(self.sizes[terms])
        postings = self.postings[self.bounds[terms][pairs] + offsets]
        other_impacts = self.probe(other_terms[pairs], postings >> USE_BITS)
        pairs, postings, other_impacts = (
            values[other_impacts > 0] for values in (pairs, postings, other_impacts)
        )
        joint_impacts = (postings & _USE_MASK) * self.weights[terms][
            pairs
        ] + other_impacts
        max_impacts = np.zeros(len(terms), np.int64)
        np.maximum.at(max_impacts, pairs, joint_impacts)
        sorted_postings = postings[np.lexsort((-joint_impacts, pairs))]
        return max_impacts, to_binary_array(
            sorted_postings, np.bincount(pairs, minlength=len(terms))
        )


def compute_prefix_bounds(
    terms: Sequence[int], max_impacts: Sequence[int], joint_max_impacts: JointPeaks
) -> list[int]:
    """Return an upper bound on the score from each prefix of ``terms``, including the empty one.

    A pair of terms contributes at most the largest of its joint and individual maximum impacts,
    which can be tighter than the sum of the individual maxima. These reductions are additive over
    disjoint pairs, so each term is greedily matched to the earlier term that gives the largest
    reduction, net of the reduction from that term's current match.
    """
    reductions: dict[int, dict[int, int]] = {term: {} for term in terms}
    for (a, b), joint_max in joint_max_impacts.items():
        reductions[a][b] = reductions[b][a] = (
            max_impacts[a]
            + max_impacts[b]
            - max(joint_max, max_impacts[a], max_impacts[b])
        )
    bounds, matches = [0], {}
    for term in terms:
        candidates = (
            (reduction - reductions[other_term].get(matches[other_term], 0), other_term)
            for other_term, reduction in reductions[term].items()
            if other_term in matches
        )
        gain, other_term = max(candidates, default=(0, term))
        matches[term] = term
        if gain > 0:
            matches[matches[other_term]] = matches[other_term]
            matches[term], matches[other_term] = other_term, term
        bounds.append(bounds[-1] + max_impacts[term] - max(gain, 0))
    return bounds


def max_score_top_k(
    shard: ShardPostings,
    terms: Sequence[int],
    prefix_bounds: Sequence[int],
    seed_docs: np.ndarray,
    k: int,
    threshold: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the top ``k`` documents, breaking ties by lowest index.

    ``terms`` are ordered from lowest to highest impact, with ``prefix_bounds`` from
    ``compute_prefix_bounds``. Scores below ``threshold`` are excluded. ``seed_docs`` are distinct
    documents expected to score well, used to raise the threshold early. Posting lists are scanned
    from the highest impact down while an unseen document could still reach the threshold. The
    remaining lists are only probed for candidates that can still reach it.
    """
    if prefix_bounds[-1] < threshold:
        return np.arange(0), np.arange(0)

    def update_threshold(current: int, scores: np.ndarray) -> int:
        return (
            max(current, np.partition(scores, -k)[-k]) if len(scores) >= k else current
        )

    threshold = update_threshold(
        threshold, shard.probe(np.array(terms)[:, None], seed_docs).sum(axis=0)
    )
    scores, remaining = np.zeros(DOCS_PER_SHARD, np.int64), len(terms)
    while prefix_bounds[remaining] >= threshold:
        remaining -= 1
        doc_indices, impacts = shard.read(terms[remaining])
        scores[doc_indices] += impacts
        threshold = update_threshold(threshold, scores[doc_indices])
    doc_indices = np.flatnonzero(scores)
    scores = scores[doc_indices]
    while remaining and len(doc_indices):
        is_candidate = scores + prefix_bounds[remaining] >= threshold
        remaining -= 1
        doc_indices = doc_indices[is_candidate]
        scores = scores[is_candidate] + shard.probe(terms[remaining], doc_indices)
        threshold = update_threshold(threshold, scores)
    top_k = np.lexsort((doc_indices, -scores))[
        : min(k, np.count_nonzero(scores >= threshold))
    ]
    return doc_indices[top_k], scores[top_k]
