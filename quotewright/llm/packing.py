"""Bin-pack document pieces into as few training sequences as possible, without splitting them.

Pieces of equal length are interchangeable, so a single packing plan is computed from the length
histogram of the whole corpus. The n-th piece of each length takes the n-th placement planned for
that length. Only piece keys are sorted; token ids are written once and shuffled once.

The plan is ordered from longest to shortest piece, which would put all books before all posts.
Sequence ids are therefore assigned by striding across the plan, so any contiguous id range samples
it evenly and roughly preserves the source proportions of the corpus.

Ordered input, such as a source mixture, is planned the same way but one window at a time, so no
piece moves more than one window from its original position.
"""

from collections import defaultdict, deque
from itertools import count
from math import gcd, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.llm.complements import PackingPattern, plan_sequences
from quotewright.llm.corpus import read_table
from quotewright.llm.tokens import SEQUENCE_TOKENS, tokenize_and_chunk
from quotewright.operators.sliced_window import over_large_groups, running_sum
from quotewright.sources.scratch import materialize

# Each window yields a few hundred sequences and wastes about half a sequence on padding.
WINDOW_PIECES = 2048

_RUN_FIELDS = "first_rank", "uses", "first_sequence", "first_offset"
_INVERSE_GOLDEN_RATIO = (sqrt(5) - 1) / 2


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    order: str | None = None,
    window: int = WINDOW_PIECES,
) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset`` within that sequence.

    The input needs ``doc_id``, ``piece`` and ``length`` columns. Pieces of equal length are placed
    in id order, and duplicate rows are placed separately. Both output columns are null if the
    length is null or not between 1 and ``capacity``. Existing ``sequence_id`` and ``offset``
    columns are replaced, and all others are preserved. Empty input produces an empty result.

    If ``order`` names a column, pieces are ranked by it and only share a sequence within the same
    group of ``window`` pieces. A sequence's id is then the rank of its first piece, so the
    sequences up to a given id contain every piece up to that rank and none from a later window.
    """
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    )
    pieces = pieces.drop("sequence_id", "offset")
    # Materialize the row ids, because a retried task could generate different ones.
    row_id = F.monotonically_increasing_id().alias("number")
    indexed = materialize(
        pieces.select(row_id, valid_length.alias("size"), F.struct("*").alias("row"))
    )
    key_cols = ["number", "size", "row.doc_id", "row.piece"]
    if order is None:
        placements = _assign_placements(indexed.select(*key_cols), capacity)
    else:
        piece_keys = indexed.select(*key_cols, F.col("row")[order].alias("position"))
        placements = _assign_windowed_placements(piece_keys, capacity, window)
    return indexed.join(placements, "number").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its token ``ids`` and piece ``doc_ids`` and ``offsets``."""
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(F.expr("array_sort(collect_list(struct(offset, doc_id, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def pack_documents(docs: DataFrame, order: str | None = None) -> DataFrame:
    """Tokenize and pack documents, returning each piece's ``ids``, ``ids_crc32`` and placement.

    If given, ``order`` names an integer column that determines the sequence order. See
    ``tokenize_and_chunk`` and ``pack_pieces`` for the other columns and for edge cases.
    """
    return pack_pieces(_tokenize_with_checksums(docs, order), order=order)


def compute_packing_layout(docs: DataFrame) -> DataFrame:
    """Pack as ``pack_documents`` does, but drop token ids before they are written or shuffled."""
    return pack_pieces(_tokenize_with_checksums(docs).drop("ids"))


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the packing layout of all documents in ``data_dir`` for 4,096-token sequences."""
    return compute_packing_layout(read_table(spark, data_dir, "documents"))


def _tokenize_with_checksums(docs: DataFrame, order: str | None = None) -> DataFrame:
    key_cols = list(dict.fromkeys(["doc_id", order or "doc_id"]))
    return tokenize_and_chunk(docs, keys=key_cols).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def _assign_windowed_placements(
    piece_keys: DataFrame, capacity: int, window: int
) -> DataFrame:
    """Assign placements using a separate plan for every ``window`` pieces in ``position`` order."""

    def pack_window(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank")
        rows_by_size = defaultdict(deque)
        for row_idx, size in enumerate(table["size"].to_pylist()):
            rows_by_size[size].append(row_idx)
        size_counts = {size: len(rows) for size, rows in rows_by_size.items() if size}
        base_id = table["rank"][0].as_py() - 1
        sequence_ids = [None] * len(table)
        offsets = [None] * len(table)
        for sizes, num_sequences in plan_sequences(size_counts, capacity):
            for _ in range(num_sequences):
                pieces = sorted(
                    (rows_by_size[size].popleft(), size) for size in sizes.elements()
                )
                offset = 0
                for row_idx, size in pieces:
                    sequence_ids[row_idx], offsets[row_idx], offset = (
                        base_id + pieces[0][0],
                        offset,
                        offset + size,
                    )
        columns = (
            table["number"],
            pa.array(sequence_ids, pa.int64()),
            pa.array(offsets, pa.int64()),
        )
        return pa.table(columns, ["number", "sequence_id", "offset"])

    sort_cols = ["position", "doc_id", "piece", "number"]
    corpus = piece_keys.withColumn("corpus", F.lit(0))
    ranked = over_large_groups(
        corpus, ["corpus"], sort_cols, rank=running_sum(F.lit(1))
    )
    windows = ranked.selectExpr(
        "number", "size", "rank", f"(rank - 1) div {window} AS window"
    )
    output_schema = "number long, sequence_id long, offset long"
    return windows.groupBy("window").applyInArrow(pack_window, output_schema)


def _assign_placements(piece_keys: DataFrame, capacity: int) -> DataFrame:
    """Return the ``sequence_id`` and ``offset`` of each piece, keyed by ``number``."""
    size_counts = dict(
        piece_keys.filter("size IS NOT NULL").groupBy("size").count().collect()
    )
    patterns = plan_sequences(size_counts, capacity)
    num_sequences = sum(pattern.sequences for pattern in patterns) or 1
    # Safe to broadcast: one row per distinct length, regardless of corpus size.
    runs = piece_keys.sparkSession.createDataFrame(_build_rank_runs(patterns))
    plan_index_expr = "run.first_sequence + (rank - run.first_rank) div run.uses"
    return (
        over_large_groups(
            piece_keys,
            ["size"],
            ["doc_id", "piece", "number"],
            rank=running_sum(F.lit(1)),
        )
        .join(F.broadcast(runs), "size", "left")
        .withColumn(
            "run", F.expr("element_at(filter(runs, run -> run.first_rank <= rank), -1)")
        )
        .selectExpr(
            "number",
            f"bigint(({plan_index_expr}) * {_compute_id_multiplier(num_sequences)}BD % {num_sequences}) AS sequence_id",
            "run.first_offset + (rank - run.first_rank) % run.uses * size AS offset",
        )
    )


def _compute_id_multiplier(num_sequences: int) -> int:
    """Return the modular multiplier that maps a plan index to a sequence id.

    Consecutive ids are a golden-ratio stride apart in the plan.
    """
    strides = count(round(num_sequences * _INVERSE_GOLDEN_RATIO))
    return pow(
        next(stride for stride in strides if gcd(stride, num_sequences) == 1),
        -1,
        num_sequences,
    )


def _build_rank_runs(patterns: list[PackingPattern]) -> pa.Table:
    """Map each length to the ordered runs of 1-based ranks assigned to the packing patterns."""
    runs: dict[int, list[tuple]] = {}
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for pieces, num_sequences in patterns:
        offset = 0
        for length, piece_count in pieces.items():
            rank = next_rank.get(length, 1)
            runs.setdefault(length, []).append(
                (rank, piece_count, first_sequence, offset)
            )
            next_rank[length] = rank + piece_count * num_sequences
            offset += piece_count * length
        first_sequence += num_sequences
    run_type = pa.struct([(name, pa.int64()) for name in _RUN_FIELDS])
    return pa.table(
        {
            "size": pa.array(list(runs), pa.int64()),
            "runs": pa.array(runs.values(), pa.list_(run_type)),
        }
    )
