"""Deduplicate repeated substrings across a corpus, using fixed-size blocks as anchors.

Each text is split into blocks of half a window, so every window contains a complete block.

1. Blocks are indexed by hash, and every block-sized word n-gram probes the index. A window can
   only be a duplicate if its block is matched from another position.
2. Each match is extended in both directions to the candidate windows that contain it. Candidates
   that equal another one are duplicates, and overlapping duplicates merge into maximal spans.

Matches are not extended pairwise, since a passage in a million documents would produce a trillion
pairs. One shuffle partitions the texts into balanced shards and is reused by every step. A shard
sends each distinct hash once, batched by bucket, and receives a one-bit duplicate flag for it. This
limits skew: even a very common passage contributes each of its hashes only once per shard.
"""

from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotewright.functions.columns import exprs
from quotewright.llm.corpus import read_table
from quotewright.llm.words import (
    MIX_MULTIPLIERS,
    lengths_to_offsets,
    expand_runs,
    to_list_array,
    hash_spans,
    split_words,
)
from quotewright.sources.scratch import materialize, materialize_measured

WINDOW_WORDS = 35

_MIN_SHARD_BYTES = 4 * 1024**2
_SHARDS_PER_BUCKET = 2
# Per-row overhead added to the text size, so that empty texts also count toward shard size.
_ROW_BYTES = 32

_REQUEST_SCHEMA = "bucket long, shard long, asked binary, probes binary"
_RESPONSE_SCHEMA = "shard long, bucket long, key_bytes int, repeated binary"
_RESULT_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>"
)

# A key is a (bucket, value) pair. Block hash collisions only cost time, so 32 bits are enough.
_BLOCK_VALUE = np.dtype(np.uint32)
_WINDOW_VALUE = np.dtype(np.uint64)


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int | None = None
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that is duplicated in the corpus.

    All occurrences are removed, including those within one document. Words are split on ASCII
    whitespace and compared without normalization. The remaining text keeps its whitespace, and
    null, empty or short texts are unchanged. Each row is treated as a separate document regardless
    of ``doc_id``, so identical rows count as duplicates of each other.

    Returns all rows and columns, plus ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based
    word positions, ``stop`` exclusive), which replace any existing columns with those names. Empty
    input gives an empty result. Memory per task is about twenty times ``shard_bytes`` or the
    longest text, whichever is larger.
    """
    stats_schema = StructType.fromDDL(_RESULT_SCHEMA)
    sharded_df, num_shards = assign_shards(docs.drop(*stats_schema.names), shard_bytes)
    dedup = partial(
        _ShardDeduplicator, window=window, buckets=ceil(num_shards / _SHARDS_PER_BUCKET)
    )
    by_shard = sharded_df.groupBy("shard")
    block_requests = by_shard.applyInArrow(
        lambda shard: dedup(shard).probe(), _REQUEST_SCHEMA
    )
    block_responses = _flag_duplicate_keys(block_requests, _BLOCK_VALUE)
    window_requests = by_shard.cogroup(block_responses.groupBy("shard")).applyInArrow(
        lambda shard, responses: dedup(shard).extend(responses), _REQUEST_SCHEMA
    )
    all_responses = block_responses.union(
        _flag_duplicate_keys(window_requests, _WINDOW_VALUE)
    )
    schema = StructType(
        [sharded_df.schema["row"], sharded_df.schema["text"], *stats_schema]
    )
    return (
        by_shard.cogroup(all_responses.groupBy("shard"))
        .applyInArrow(lambda shard, responses: dedup(shard).cut(responses), schema)
        .withColumn("row", F.col("row").withField("text", F.col("text")))
        .select("row.*", *stats_schema.names)
    )


def assign_shards(
    docs: DataFrame, shard_bytes: int | None = None
) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``shard``, ``row`` (other columns) and ``text``, and the shard count.

    Rows are hash-partitioned by id and text. Skewed keys with enough duplicates to overflow a
    shard, such as copies without an id, are rehashed on a unique row id instead.
    """
    keyed_df = docs.select(
        F.xxhash64("doc_id", "text").alias("lot"),
        F.struct("*").withField("text", F.lit(False)).alias("row"),
        "text",
    )
    size_expr = f"sum(coalesce(octet_length(text), 0) + {_ROW_BYTES}L) AS load"
    key_sizes, metrics = materialize_measured(
        keyed_df.groupBy("lot").agg(*exprs(size_expr, "count(*) AS copies")),
        total=F.sum("load"),
    )
    total_bytes = metrics["total"] or 1
    # Each shard writes one row per bucket. Scaling shard size with the square root of the corpus
    # size (100 MB at 100 TB) keeps dozens of hashes in each of those rows.
    shard_bytes = shard_bytes or max(_MIN_SHARD_BYTES, ceil(10 * sqrt(total_bytes)))
    num_shards = ceil(total_bytes / shard_bytes)
    # There are fewer hot keys than shards, so they are safe to broadcast.
    hot_keys = key_sizes.filter(f"copies > 1 AND load > {shard_bytes}").select("lot")
    if not hot_keys.isEmpty():
        skewed_df, other_df = (
            keyed_df.join(F.broadcast(hot_keys), "lot", how) for how in ("semi", "anti")
        )
        # Materialize the ids: they are nondeterministic and could change on a task retry.
        rekeyed_df = skewed_df.withColumn(
            "lot", F.xxhash64(F.monotonically_increasing_id())
        )
        keyed_df = other_df.union(materialize(rekeyed_df))
    return (
        keyed_df.select(F.pmod("lot", F.lit(num_shards)).alias("shard"), "row", "text"),
        num_shards,
    )


def substring_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplication statistics and a SHA-256 of the remaining text for each document."""
    normalized_text = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256"),
        F.size("removed_spans").alias("n_spans"),
    )


class _KeyIndex:
    """Distinct (bucket, value) keys of a shard, sorted so that every step sees the same order."""

    def __init__(self, buckets: np.ndarray, values: np.ndarray):
        self.order = np.lexsort((values, buckets))
        buckets = buckets[self.order]
        values = values[self.order]
        run_starts = np.flatnonzero(_is_run_start(buckets) | _is_run_start(values))
        self.buckets = buckets[run_starts]
        self.values = values[run_starts]
        self.counts = np.diff(run_starts, append=len(values))

    def repeated(self, responses: pa.Table) -> np.ndarray:
        """Return a mask, in input order, of the keys duplicated within or across shards."""
        matching = responses.filter(
            responses["key_bytes"].to_numpy() == self.values.itemsize
        )
        bitmaps = matching.sort_by("bucket")["repeated"].to_pylist()
        bucket_sizes = np.unique(self.buckets, return_counts=True)[1]
        bucket_flags = [
            np.unpackbits(np.frombuffer(bitmap, np.uint8), count=size).view(bool)
            for bitmap, size in zip(bitmaps, bucket_sizes, strict=True)
        ]
        is_duplicate = np.concatenate([np.zeros(0, bool), *bucket_flags]) | (
            self.counts > 1
        )
        mask = np.empty(len(self.order), bool)
        mask[self.order] = np.repeat(is_duplicate, self.counts)
        return mask


class _ShardDeduplicator:
    """The three deduplication steps for one shard. Positions are shard-wide word offsets."""

    def __init__(self, rows: pa.Table, window: int, buckets: int):
        self.rows = rows
        self.window = window
        self.buckets = buckets
        self.block = (window + 1) // 2
        self.words = split_words(rows["text"].combine_chunks())
        self.hashes = self.words.hashes()
        self.lengths = np.where(self.words.counts >= window, self.words.counts, 0)
        self.block_texts, block_indices = expand_runs(self.lengths // self.block)
        self.blocks = self.words.bounds[self.block_texts] + block_indices * self.block

    def probe(self) -> pa.Table:
        """Build lookup requests for the aligned blocks, with all unaligned n-grams as probes."""
        doc_indices, offsets = expand_runs(np.maximum(self.lengths - self.block + 1, 0))
        probes = np.sort(
            self._anchors(
                (self.words.bounds[doc_indices] + offsets)[offsets % self.block > 0]
            )
        )
        return self._questions(self._block_keys(), probes[_is_run_start(probes)])

    def extend(self, responses: pa.Table) -> pa.Table:
        """Build lookup requests for the candidate windows around the matched blocks."""
        return self._questions(
            self._window_keys(self._extensions(responses)), np.zeros(0, np.uint64)
        )

    def cut(self, responses: pa.Table) -> pa.Table:
        """Merge duplicate windows into maximal spans and remove them from the texts."""
        positions = self._extensions(responses)
        positions = positions[self._window_keys(positions).repeated(responses)]
        doc_indices = self.words.bounds.searchsorted(positions, side="right") - 1
        positions -= self.words.bounds[doc_indices]
        is_span_start = _is_run_start(doc_indices) | (
            np.diff(positions, prepend=0) > self.window
        )
        starts = positions[is_span_start]
        stops = positions[np.roll(is_span_start, -1)] + self.window
        offsets = lengths_to_offsets(
            np.bincount(doc_indices[is_span_start], minlength=len(self.rows))
        )
        texts = self.rows["text"].cast(pa.large_binary()).to_pylist()
        for doc_index in np.flatnonzero(np.diff(offsets)):
            doc_spans = slice(offsets[doc_index], offsets[doc_index + 1])
            texts[doc_index] = _remove_spans(
                texts[doc_index], starts[doc_spans], stops[doc_spans]
            )
        spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        return pa.table(
            {
                "row": self.rows["row"],
                "text": pa.array(texts, pa.large_binary()).cast(
                    self.rows["text"].type, safe=False
                ),
                "n_words": self.words.counts,
                "n_removed": np.diff(lengths_to_offsets(stops - starts)[offsets]),
                "removed_spans": to_list_array(spans, offsets),
            }
        )

    def _anchors(self, starts: np.ndarray) -> np.ndarray:
        """Hash each block-sized n-gram to a bucket (high 32 bits) and a value (low 32 bits)."""
        hashes = hash_spans(self.hashes, starts, starts + self.block)
        return self._route(hashes) << 32 | hashes & 0xFFFFFFFF

    def _block_keys(self) -> _KeyIndex:
        anchors = self._anchors(self.blocks)
        return _KeyIndex(anchors >> 32, anchors.astype(_BLOCK_VALUE))

    def _extensions(self, responses: pa.Table) -> np.ndarray:
        """Return the sorted start positions of the windows whose first complete block matched."""
        is_match = self._block_keys().repeated(responses)
        block_starts = self.blocks[is_match]
        doc_indices = self.block_texts[is_match]
        min_starts = np.maximum(
            block_starts - self.block + 1, self.words.bounds[doc_indices]
        )
        max_starts = np.minimum(
            block_starts, self.words.bounds[doc_indices + 1] - self.window
        )
        block_indices, offsets = expand_runs(np.maximum(max_starts - min_starts + 1, 0))
        return min_starts[block_indices] + offsets

    def _window_keys(self, starts: np.ndarray) -> _KeyIndex:
        stops = starts + self.window
        bucket_hashes, values = (
            hash_spans(self.hashes, starts, stops, base) for base in MIX_MULTIPLIERS
        )
        return _KeyIndex(self._route(bucket_hashes), values)

    def _route(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * self.buckets >> 32

    def _questions(self, keys: _KeyIndex, probes: np.ndarray) -> pa.Table:
        """Pack the lookup keys and the sorted probes into one request row per bucket."""
        probe_buckets = probes >> 32
        buckets = np.union1d(
            keys.buckets[_is_run_start(keys.buckets)],
            probe_buckets[_is_run_start(probe_buckets)],
        )

        def pack_by_bucket(bucket_ids: np.ndarray, values: np.ndarray) -> pa.Array:
            chunks = np.split(values, bucket_ids.searchsorted(buckets))[1:]
            return pa.array([chunk.tobytes() for chunk in chunks], pa.binary())

        return pa.table(
            {
                "bucket": buckets.astype(np.int64),
                "shard": np.full(len(buckets), self.rows["shard"][0].as_py()),
                "asked": pack_by_bucket(keys.buckets, keys.values),
                "probes": pack_by_bucket(probe_buckets, probes.astype(_BLOCK_VALUE)),
            }
        )


def _flag_duplicate_keys(requests: DataFrame, dtype: np.dtype) -> DataFrame:
    """Return a bitmap per request, flagging the lookup keys that are duplicated in their bucket."""

    def flag_duplicates(bucket: pa.Table) -> pa.Table:
        lookups, probes = (
            [np.frombuffer(buffer, dtype) for buffer in bucket[name].to_pylist()]
            for name in ("asked", "probes")
        )
        # Append a sentinel so that reading the element after the maximum stays in bounds.
        values = np.concatenate([*lookups, *probes, np.zeros(1, dtype)])
        values[:-1].sort()
        values[-1] = ~values[-2]
        bitmaps = [
            np.packbits(values[values[:-1].searchsorted(keys) + 1] == keys)
            for keys in lookups
        ]
        return pa.table(
            {
                "shard": bucket["shard"],
                "bucket": bucket["bucket"],
                "key_bytes": np.full(len(bucket), dtype.itemsize, np.int32),
                "repeated": pa.array(
                    [bitmap.tobytes() for bitmap in bitmaps], pa.binary()
                ),
            }
        ).filter([len(keys) > 0 for keys in lookups])

    return requests.groupBy("bucket").applyInArrow(flag_duplicates, _RESPONSE_SCHEMA)


def _remove_spans(text: bytes, starts: np.ndarray, stops: np.ndarray) -> bytes:
    """Remove word spans from a text, along with their trailing whitespace."""
    data = np.frombuffer(text, np.uint8)
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    offsets = np.append(
        np.flatnonzero(is_word_byte & _is_run_start(is_word_byte)), len(text)
    )
    retained_ranges = zip(
        [0, *offsets[stops]], [*offsets[starts], len(text)], strict=True
    )
    return b"".join(text[start:stop] for start, stop in retained_ranges)


def _is_run_start(values: np.ndarray) -> np.ndarray:
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
