"""As-of join: match each row to the nearest preceding or following event with the same key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewright.functions.columns import Expression, as_column
from quotewright.operators.sliced_window import last_before, over_groups


def asof_join(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    *,
    row_time: Expression,
    event_time: Expression,
    ties: Sequence[Column | str] = (),
    forward: bool = False,
) -> DataFrame:
    """Left join each row to the latest event at or before its time.

    With ``forward``, match the earliest event at or after that time instead. Among events with the
    same time, the last in ``ties`` order is used. Null keys and times never match. The two
    DataFrames must not share column names other than the join keys in ``on``.

    Rows and events are unioned into one timeline and event values are forward-filled. No row-event
    pairs are generated, so the work stays linear when a key is skewed on both sides.
    """
    event_cols = [name for name in events.columns if name not in on]
    if duplicate_cols := set(event_cols) & set(df.columns):
        raise ValueError(
            f"Both sides of the as-of join have {', '.join(sorted(duplicate_cols))}"
        )

    # The hash spreads rows with equal times across slices. It is null for events, which sort first.
    left = df.withColumns(
        {"_time": as_column(row_time), "_row": F.xxhash64(*df.columns)}
    )
    right = events.withColumn("_time", as_column(event_time)).dropna(
        subset=[*on, "_time"]
    )
    sort_order = F.desc_nulls_first if forward else F.asc_nulls_first
    timeline = over_groups(
        left.unionByName(right, allowMissingColumns=True),
        on,
        [sort_order("_time"), F.asc_nulls_first("_row"), *ties],
        _event=last_before(F.when(F.isnull("_row"), F.struct(*event_cols))),
    )
    return timeline.filter("_row IS NOT NULL").selectExpr(*df.columns, "_event.*")
