"""Interleave sources so that the target weights hold throughout the training order.

Each source's documents are shuffled and split into blocks. For weight ``w``, block ``j`` (0-based)
is released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Released blocks are
scheduled earliest deadline first. This meets every deadline, so after any ``t`` slots each source's
block count differs from ``w * t`` by less than one (Baruah et al., 1996).

Only existing blocks are scheduled, so the cost does not depend on the magnitude of the weights.
Each document's slot is derived from its rank within its source, which avoids sorting the text.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.llm.corpus import materialize_distinct_ids, read_table
from quotewright.llm.schedule import schedule_blocks, time_window
from quotewright.operators.joins import skew_join
from quotewright.operators.sliced_window import over_large_groups, running_sum
from quotewright.sources.scratch import materialize, materialize_measured

Weights = DataFrame | Mapping[str | None, int]
"""Blocks per period for each source, as a mapping or one (``source``, ``weight``) row per source.

A source of None covers all unlisted sources, as well as null.
"""

BLOCK_DOCUMENTS = 4
POSITION = "mix_position"

# Stream keys, which also break ties: listed sources sort by name, ahead of the catch-all stream.
_NAMED, _OTHERS = "named ", "others"


def compute_balanced_weights(
    docs: DataFrame, damping: float = 0.5, block_size: int = BLOCK_DOCUMENTS
) -> DataFrame:
    """Compute a ``weight`` per ``source``, including null, so that large sources do not dominate.

    Sources with at most the median amount of text are used in full. A source ``n`` times the median
    is downsampled to ``n ** damping`` times the median. The weight is the number of blocks needed
    for the target document count, so a mixture with the same ``block_size`` reaches that count even
    for the smallest source.
    """
    source_sizes = materialize(
        docs.groupBy("source").agg(
            F.count("*").alias("documents"),
            F.expr("sum(coalesce(length(text), 0) + 1) AS chars"),
        )
    )
    median_chars = source_sizes.agg(F.median("chars")).first()[0] or 0
    target_count = F.col("documents") * F.least(
        F.lit(1), median_chars / F.col("chars")
    ) ** (1 - damping)
    return source_sizes.select(
        "source", F.ceil(target_count / block_size).alias("weight")
    )


def compute_mixture_slots(
    docs: DataFrame, weights: Weights, block_size: int = BLOCK_DOCUMENTS, seed: int = 0
) -> DataFrame:
    """Compute each row's slot in the mixture.

    Returns ``doc_id``, ``source``, the source's ``target_weight``, the row's ``block`` within its
    source, that block's ``release``, ``deadline`` and ``slot``, and the row's index in the block
    (``place``). A source's last block may be partial. The mixture ends at the first slot whose
    source is exhausted, since the weights cannot be met after that; ``in_mixture`` flags the rows
    before that slot.

    Sources with no weight get no slots, and weights with no documents are ignored. Ties between
    blocks are broken by source name. Duplicate rows and rows with a null id each get their own
    position. Text and other columns are not read, and empty input produces an empty result.
    """
    return _with_slots(docs.select("doc_id", "source"), weights, block_size, seed)


def assign_mix_positions(
    docs: DataFrame, weights: Weights, block_size: int = BLOCK_DOCUMENTS, seed: int = 0
) -> DataFrame:
    """Return the rows ``compute_mixture_slots`` puts in the mixture, unsorted, with all columns.

    The order is stored in ``mix_position``, which replaces any existing column of that name. Every
    row gets a unique position, even if its id is duplicated or null.
    """
    docs = docs.drop(POSITION)
    keyed_docs = _with_unique_key(
        docs.select("doc_id", "source", F.struct("*").alias("row"))
    )
    slots = _with_slots(keyed_docs.drop("row"), weights, block_size, seed).filter(
        "in_mixture"
    )
    positions = slots.selectExpr("key", f"slot * {block_size} + place AS {POSITION}")
    return keyed_docs.join(materialize_distinct_ids(positions, width=4), "key").select(
        "row.*", POSITION
    )


def mix_sources(
    docs: DataFrame, weights: Weights, block_size: int = BLOCK_DOCUMENTS, seed: int = 0
) -> DataFrame:
    """Sort the ``assign_mix_positions`` rows by position, for readers that rely on file order."""
    return (
        assign_mix_positions(docs, weights, block_size, seed)
        .orderBy(POSITION)
        .drop(POSITION)
    )


def source_mixing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mixture slot of every document in ``data_dir`` using balanced weights."""
    docs = read_table(spark, data_dir, "documents")
    return compute_mixture_slots(docs, compute_balanced_weights(docs))


def _with_slots(
    docs: DataFrame, weights: Weights, block_size: int, seed: int
) -> DataFrame:
    """Add the ``compute_mixture_slots`` columns. All ``docs`` columns are part of the sort key."""
    weights_df = _build_weights_table(docs.sparkSession, weights)
    stream_docs = skew_join(docs, weights_df.drop("weight"), ["source"]).fillna(
        {"stream": _OTHERS}
    )
    streams, metrics = materialize_measured(
        stream_docs.groupBy("stream")
        .agg(F.expr(f"(count(*) + {block_size - 1}) div {block_size} AS blocks"))
        .join(weights_df.drop("source"), "stream", "left")
        .fillna({"weight": 0}),
        period=F.expr("coalesce(sum(CAST(weight AS decimal(20, 0))), 0)"),
        blocks=F.expr("coalesce(sum(blocks + 1), 0)"),
        periods=F.expr("coalesce(max(try_divide(blocks + 1, weight)), 0)"),
    )
    period = int(metrics["period"])
    if period * metrics["periods"] * block_size >= 2**62:
        raise ValueError(
            "A weight is so small that the slots of its source exceed 64 bits"
        )
    schedule = schedule_blocks(streams, period, metrics["blocks"])
    end_slot = schedule.filter("is_missing").agg(F.min("slot")).first()[0] or 0
    sort_cols = [F.xxhash64("doc_id", F.lit(seed)), *docs.columns]
    ranked = over_large_groups(
        stream_docs, ["stream"], sort_cols, rank=running_sum(F.lit(1))
    )
    blocks = ranked.withColumn("block", F.expr(f"(rank - 1) div {block_size}"))
    return (
        skew_join(skew_join(blocks, streams, ["stream"]), schedule, ["stream", "block"])
        .withColumns(time_window(period))
        .selectExpr(
            *docs.columns,
            f"weight / {max(period, 1)}D AS target_weight",
            "block",
            "release",
            "deadline",
            "slot",
            f"(rank - 1) % {block_size} AS place",
            f"coalesce(slot < {end_slot}, false) AS in_mixture",
        )
    )


def _with_unique_key(df: DataFrame) -> DataFrame:
    """Add a unique ``key`` column, materializing only the rows with duplicate ids."""
    id_counts = df.groupBy(F.col("doc_id").alias("shared_id")).count()
    duplicate_ids = materialize_distinct_ids(
        id_counts.filter("count > 1").select("shared_id")
    )
    default_key = F.expr("struct(doc_id, 0L AS content, 0L AS number)")
    if duplicate_ids.isEmpty():
        return df.withColumn("key", default_key)
    unique_rows, duplicate_rows = (
        df.join(duplicate_ids, F.expr("doc_id <=> shared_id"), how)
        for how in ("left_anti", "left_semi")
    )
    surrogate_key_expr = "struct(doc_id, xxhash64(row.text) AS content, monotonically_increasing_id() number)"
    duplicate_rows = materialize(
        duplicate_rows.withColumn("key", F.expr(surrogate_key_expr))
    )
    return unique_rows.withColumn("key", default_key).union(duplicate_rows)


def _build_weights_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Materialize the weights as a table of ``source``, ``weight`` and ``stream`` key."""
    if isinstance(weights, Mapping):
        columns = {
            "source": pa.array(list(weights), pa.string()),
            "weight": pa.array(list(weights.values()), pa.int64()),
        }
        weights = spark.createDataFrame(pa.table(columns))
    stream_key = F.coalesce(F.concat(F.lit(_NAMED), "source"), F.lit(_OTHERS))
    weights_df, metrics = materialize_measured(
        weights.select("source", "weight", stream_key.alias("stream")),
        negative=F.expr("count_if(weight < 0)"),
    )
    if metrics["negative"]:
        raise ValueError("Weights must not be negative")
    return weights_df
