"""Inverted index of BM25 impact scores, split into shards of a few thousand documents.

Each task indexes its own partition, so no text is shuffled and every posting list is bounded by
the shard size. Term pairs from a query log also get posting lists: the documents containing both
terms in descending score order, plus the maximum combined impact (Kumar et al., 2009).
"""

import string
from dataclasses import dataclass, replace
from itertools import batched, chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotewright.llm.postings import (
    PLACE_BITS,
    DOCS_PER_SHARD,
    USE_BITS,
    ShardPostings,
    to_binary_array,
)
from quotewright.llm.words import (
    Batches,
    TokenizedTexts,
    map_bounded_batches,
    map_texts,
    split_words,
)
from quotewright.operators.joins import skew_join, semi_join
from quotewright.sources.files import join_path
from quotewright.sources.formats import write_dataset
from quotewright.sources.literals import empty_dataframe
from quotewright.sources.scratch import materialize, materialize_counted

# Approximate number of query terms or term pairs that a task processes against one shard.
BLOCK_TERMS = 10_000
# Maximum number of distinct query terms to push down as a scan filter, which skips unrelated row
# groups and pages. A join selects the same posting lists for any number of terms.
NAMED_TERMS = 256

# Query terms are sorted by weight and each is paired with the next few. Terms in more than about
# 1/7 of the documents are skipped, since their maximum impacts tend to co-occur anyway. Both
# settings only affect performance.
_PARTNERS = 2
_LEAST_PAIRED_WEIGHT = 2000
_PAIRS_AT_ONCE = 512
_PORTIONS_PER_SHARD = 10

# A term is a run of ASCII alphanumeric or non-ASCII characters. Only A-Z are lowercased.
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_FOLDED = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_SHARD_ROWS = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "size": pa.int64(),
        "peak": pa.int64(),
        "postings": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
    }
)
_PAIR_ROWS = "shard long, term string, partner string, peak long, postings binary"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters, scaled so that all scores are integers and exactly reproducible.

    A document with ``n`` terms has normalized length ``m = 100 - b + b * n * N div L``, where ``N``
    is the number of documents with at least one term and ``L`` is their total term count. A term
    with frequency ``tf`` scores its weight times ``10^9 * tf div (1000 * tf + k1 * m)``.
    """

    k1_tenths: int = 8
    b_hundredths: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_hundredths <= 100:
            raise ValueError("k1 must not be negative, and b must be between 0 and 1")


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index stored as three tables, each keyed by ``shard``."""

    shards: DataFrame
    """Per shard: ascending ``doc_ids`` and the number of documents with any terms (``size``)."""
    lists: DataFrame
    """Per shard and ``term``: ``postings``, their ``size`` and max unweighted impact (``peak``)."""
    pairs: DataFrame
    """Shared ``postings`` of ``term`` and ``partner``, and their max combined impact (``peak``)."""

    def write(self, folder: str) -> None:
        """Write the index to ``folder``, sorted to colocate each term's posting lists."""
        for name, df in vars(self).items():
            sort_cols = ["term", "shard"] if "term" in df.columns else []
            write_dataset(df, join_path(folder, name), order=sort_cols)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "LexicalIndex":
        """Load an index previously written to ``folder``."""
        return cls(
            *(
                spark.read.parquet(join_path(folder, name))
                for name in cls.__dataclass_fields__
            )
        )


def build_index(
    docs: DataFrame, bm25: Bm25 = Bm25(), shard_documents: int = DOCS_PER_SHARD
) -> LexicalIndex:
    """Index every term in each document's full ``text``, without building pair postings.

    Each row is a separate document, regardless of its ``doc_id``. Null text has no terms.
    """
    if not 0 < shard_documents <= DOCS_PER_SHARD:
        raise ValueError(f"A shard holds between 1 and {DOCS_PER_SHARD} documents")
    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    lengths_df = map_texts(
        texts_df.select("text"), lambda texts: [_tokenize(texts).counts], "n long"
    )
    num_docs, total_terms = lengths_df.selectExpr(
        "count_if(n > 0)", "greatest(sum(n), 1)"
    ).first()

    def compute_length_norm(length: int) -> int:
        b = bm25.b_hundredths
        return bm25.k1_tenths * (100 - b + b * length * num_docs // total_terms)

    def index_partition(batches: Batches) -> Batches:
        tables = map(pa.Table.from_batches, batched(batches, _PORTIONS_PER_SHARD))
        shards = chain.from_iterable(
            _sort_by_doc_id(table).to_batches(shard_documents) for table in tables
        )
        for shard_id, shard in enumerate(shards, TaskContext.get().partitionId() << 32):
            tokens = _tokenize(shard["text"])
            length_norms = np.array(
                [compute_length_norm(length) for length in tokens.counts.tolist()]
            )
            yield _build_shard_batch(
                shard_id, _build_posting_lists(tokens, length_norms)
            )
            shard_metadata = {
                "size": [np.count_nonzero(tokens.counts)],
                "doc_ids": [shard["doc_id"]],
            }
            yield _build_shard_batch(shard_id, shard_metadata)

    schema = "shard long, term string, size long, peak long, postings binary, doc_ids array<long>"
    index_df = materialize(map_bounded_batches(texts_df, index_partition, schema))
    return LexicalIndex(
        index_df.filter("term IS NULL").select("shard", "size", "doc_ids"),
        index_df.filter("term IS NOT NULL").drop("doc_ids"),
        empty_dataframe(docs.sparkSession, _PAIR_ROWS),
    )


def add_pair_postings(index: LexicalIndex, query_log: DataFrame) -> LexicalIndex:
    """Return a copy of the index with posting lists for the term pairs in ``query_log``."""
    pruned_index, terms_df = prune_index(index, query_log)
    pairs_df, num_pairs = materialize_counted(
        build_term_pairs(terms_df).drop("item_id").distinct()
    )
    block_terms_df = (
        pairs_df.withColumn(
            "block", F.pmod(F.xxhash64("term", "partner"), block_count(num_pairs))
        )
        .selectExpr(
            "block", "stack(2, term, partner, partner, NULL) AS (term, partner)"
        )
        .groupBy("block", "term")
        .agg(F.collect_list("partner").alias("partners"))
        .join(terms_df.select("term", "weight").distinct(), "term")
    )
    postings_df = skew_join(
        pruned_index.lists, materialize(block_terms_df), ["term"], "inner"
    )
    pair_postings_df = postings_df.groupBy("shard", "block").applyInArrow(
        _intersect_posting_lists, _PAIR_ROWS
    )
    return replace(index, pairs=materialize(pair_postings_df))


def prune_index(
    index: LexicalIndex, queries: DataFrame
) -> tuple[LexicalIndex, DataFrame]:
    """Return a subset of the index that covers the queries, along with the query terms.

    The terms table has one row per ``item_id`` and distinct ``term`` that can contribute to a
    score, with the term's IDF ``weight``.
    """
    num_docs = index.shards.agg(F.sum("size")).first()[0] or 0
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    query_terms_df = materialize(
        queries.select(
            F.col("item_id").cast("long"),
            F.explode(F.regexp_extract_all(lowercase_text, F.lit(_TERM), 0)).alias(
                "term"
            ),
        ).distinct()
    )
    distinct_terms_df, num_terms = materialize_counted(
        query_terms_df.select("term").distinct()
    )
    if num_terms <= NAMED_TERMS:
        is_query_term = F.col("term").isin(
            [term for (term,) in distinct_terms_df.collect()]
        )
        index = replace(
            index,
            lists=index.lists.filter(is_query_term),
            pairs=index.pairs.filter(is_query_term),
        )
    weights_df = (
        semi_join(index.lists, distinct_terms_df)
        .groupBy("term")
        .agg(
            F.expr(
                f"floor(1000 * ln({2 * num_docs + 2}D / (2 * sum(size) + 1))) AS weight"
            )
        )
    )
    return index, materialize(
        skew_join(query_terms_df, weights_df.filter("weight > 0"), ["term"], "inner")
    )


def build_term_pairs(terms_df: DataFrame) -> DataFrame:
    """Return the pairs of a ``term`` and a more frequent ``partner`` for each ``item_id``."""
    rarest_first = Window.partitionBy("item_id").orderBy(F.desc("weight"), "term")
    partners = (
        F.lead("term", offset + 1).over(rarest_first) for offset in range(_PARTNERS)
    )
    return (
        terms_df.filter(f"weight >= {_LEAST_PAIRED_WEIGHT}")
        .withColumn("partners", F.array_compact(F.array(*partners)))
        .selectExpr("item_id", "term", "explode(partners) AS partner")
    )


def block_count(num_terms: int) -> int:
    """Return the number of blocks to partition ``num_terms`` query terms into."""
    return max(ceil(num_terms / BLOCK_TERMS), 1)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    normalized = pa.array(
        [(text or b"").translate(_FOLDED) for text in raw], pa.binary()
    )
    return split_words(normalized.view(pa.string()))


def _sort_by_doc_id(docs: pa.Table) -> pa.Table:
    null_sentinel = np.iinfo(np.int64).min
    return docs.take(
        pc.sort_indices(pc.fill_null(docs["doc_id"], null_sentinel))
    ).combine_chunks()


def _build_posting_lists(tokens: TokenizedTexts, length_norms: np.ndarray) -> dict:
    doc_indices = np.repeat(np.arange(len(length_norms)), tokens.counts)
    keys = tokens.codes.astype(np.int64) << PLACE_BITS | doc_indices
    keys, term_freqs = np.unique(keys, return_counts=True)
    term_ids, doc_indices = np.divmod(keys, DOCS_PER_SHARD)
    impacts = 10**9 * term_freqs // (1000 * term_freqs + length_norms[doc_indices])
    starts = np.flatnonzero(np.diff(term_ids, prepend=-1))
    sizes = np.diff(starts, append=len(term_ids))
    return {
        "size": sizes,
        "term": tokens.vocabulary.take(term_ids[starts]),
        "peak": np.maximum.reduceat(impacts, starts),
        "postings": to_binary_array(doc_indices << USE_BITS | impacts, sizes),
    }


def _build_shard_batch(shard: int, columns: dict) -> pa.RecordBatch:
    num_rows = len(columns["size"])
    null_columns = {field.name: pa.nulls(num_rows, field.type) for field in _SHARD_ROWS}
    return pa.record_batch(
        null_columns | columns | {"shard": np.full(num_rows, shard)}, schema=_SHARD_ROWS
    )


def _intersect_posting_lists(rows: pa.Table) -> pa.Table:
    """Intersect postings for requested pairs with both terms in the shard, keeping empty lists."""
    shard_postings = ShardPostings(rows)
    terms = rows["term"]
    partner_lists = rows["partners"].combine_chunks()
    matches = pc.index_in(partner_lists.flatten(), terms.combine_chunks())
    term_indices = (
        pc.list_parent_indices(partner_lists).filter(matches.is_valid()).to_numpy()
    )
    partner_indices = matches.drop_null().to_numpy().astype(np.int64)
    batches = np.array_split(
        np.arange(len(term_indices)), len(term_indices) // _PAIRS_AT_ONCE + 1
    )
    max_scores, postings = zip(
        *(
            shard_postings.intersect(term_indices[batch], partner_indices[batch])
            for batch in batches
        )
    )
    return pa.table(
        {
            "shard": rows["shard"].take(term_indices),
            "term": terms.take(term_indices),
            "partner": terms.take(partner_indices),
            "peak": np.concatenate(max_scores),
            "postings": pa.concat_arrays(postings),
        }
    )
