"""Bloom filter for prefiltering a large table by a set of keys without shuffling it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewright.sources.scratch import materialize

# A key's hash selects one of 65,536 blocks, one of its 16 words, and four bits in that word.
_WORDS_PER_BLOCK = 16
_BLOCK_INDEX_SQL = "shiftright(_digest, 32) & 65535"
_WORD_INDEX_SQL = f"int(shiftright(_digest, 24) & {_WORDS_PER_BLOCK - 1})"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_digest, {6 * n}) & 63))" for n in range(4)
)


class KeyBloomFilter:
    """A Bloom filter over the rows of ``keys``. Its bitset is at most 8 MB, so it can be broadcast.

    There are no false negatives, even for null keys. The false positive rate is about 0.1% at two
    million keys and grows with the key count, so an exact join must follow.
    """

    def __init__(self, keys: DataFrame):
        self._columns = keys.schema
        words = (
            F.expr(f"bit_or(if({_WORD_INDEX_SQL} = {n}, {_BIT_MASK_SQL}, 0L))")
            for n in range(_WORDS_PER_BLOCK)
        )
        blocks = self._digested(keys).groupBy(F.expr(_BLOCK_INDEX_SQL).alias("_block"))
        self._blocks = materialize(blocks.agg(F.array(*words).alias("_words")))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Materialize and return the rows whose key might be in the filter."""
        return materialize(self._filtered(df, _might_contain()))

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter, without shuffling them."""
        return self._filtered(df, ~_might_contain())

    def _digested(self, df: DataFrame) -> DataFrame:
        # Cast to the key schema, since equal values of different types can hash differently.
        key_cols = (
            F.col(field.name).try_cast(field.dataType) for field in self._columns
        )
        return df.withColumn("_digest", F.xxhash64(*key_cols))

    def _filtered(self, df: DataFrame, condition: Column) -> DataFrame:
        join_condition = F.expr(_BLOCK_INDEX_SQL) == F.col("_block")
        joined = self._digested(df).join(
            F.broadcast(self._blocks), join_condition, "left"
        )
        return joined.filter(condition).drop("_digest", "_block", "_words")


def _might_contain() -> Column:
    return F.expr(
        f"(_words[{_WORD_INDEX_SQL}] & ({_BIT_MASK_SQL})) <=> ({_BIT_MASK_SQL})"
    )
