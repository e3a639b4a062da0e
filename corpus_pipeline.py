"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, including extra ones, and mixing adds a position column
that packing uses for ordering. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.llm.corpus import read_table
from quotewright.llm.mixing import (
    POSITION,
    compute_balanced_weights,
    assign_mix_positions,
)
from quotewright.llm.near_duplicates import drop_near_duplicates
from quotewright.llm.packing import pack_documents
from quotewright.llm.quality import drop_low_quality
from quotewright.llm.substrings import remove_repeats
from quotewright.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, targeting those labelled as high quality.

    Texts that are null or have no words are dropped, and long texts are scored in full. Ties favor
    the lower id. Duplicate rows are kept or dropped together, and rows with a null id are kept.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id in each cluster.

    Texts that are null or have no words form one cluster, and long texts are compared in full. Rows
    with a null id are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages of 35 words or more, and recompute ``n_chars`` if present.

    Every occurrence is removed, so no tie-break is needed. Documents that lose all their words,
    such as duplicate rows, are dropped. Null and short texts are kept, and long texts are searched
    in full.
    """
    row_without_text = F.struct("*").withField("text", F.lit(""))
    deduplicated_df = remove_repeats(
        docs.select("doc_id", "text", row_without_text.alias("row"))
    )
    updated_row = row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        deduplicated_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(F.when(F.col("n_removed") > 0, updated_row).otherwise(row).alias("row"))
        .select("row.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, downweighting large ones and dropping rows beyond each source's share.

    The order is added as ``mix_position``. Each source, including null, has its own weight, and
    ties are broken by source name. Null texts are treated as empty, long texts count in full, and
    each duplicate row gets its own position.
    """
    return assign_mix_positions(docs, compute_balanced_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning one row per chunk with its token ids.

    Sequences follow ``mix_position`` if it exists as a bigint column, with ties broken by id. Null
    or empty texts yield only the end-of-document token, long texts are split into chunks, and
    duplicate rows are each packed.
    """
    return pack_documents(
        docs, POSITION if (POSITION, "bigint") in docs.dtypes else None
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
