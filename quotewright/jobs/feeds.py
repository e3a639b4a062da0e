"""Split a change feed backlog into batches, oldest first."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewright.functions.columns import Expression, as_column


def split_into_batches(
    feed: DataFrame, offset: Expression, runs: int
) -> list[DataFrame]:
    """Split a feed into ``runs`` equal ranges of a non-null integer offset, e.g. a sequence number.

    Each batch is committed separately, so a failure loses one batch rather than the whole backlog.
    """
    offset = as_column(offset)
    min_offset, max_offset = feed.select(F.min(offset), F.max(offset)).first()
    if min_offset is None:
        return []
    bounds = [
        min_offset + (max_offset + 1 - min_offset) * i // runs for i in range(runs + 1)
    ]
    return [
        feed.filter(offset.between(start, end - 1)) for start, end in pairwise(bounds)
    ]
