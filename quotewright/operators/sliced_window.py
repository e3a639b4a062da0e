"""Window functions for skewed groups that are too large for one task.

A standard window sends each group to a single task, which works for all but the largest groups.
Those are range-partitioned into evenly sized slices, each group spanning as many as it needs. A
measure is computed within each slice and then combined with one-row partial aggregates of the
group's other slices. The result matches a standard window for any distribution of keys and values.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotewright.functions.columns import Expression, as_column, coalesce_zero
from quotewright.operators.joins import estimate_size_bytes, fits_broadcast
from quotewright.sources.scratch import materialize_counted, materialize_measured

_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_position"

_MAX_SINGLE_SLICE_BYTES = 1024**2


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into within-slice and cross-slice steps."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the function over the group's ordered rows in one slice."""
    digest: Column
    """A partial aggregate of those rows, with everything the other slices need."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carryover from the group's ordered digests."""
    combine: Callable[[Column, Column], Column]
    """Merges ``within`` and ``across`` into the result; the latter is null for an unsplit group."""


def running_sum(value: Expression) -> WindowMeasure:
    """Build a measure that sums a non-null value up to and including the current row."""
    value = as_column(value)
    return WindowMeasure(
        within=lambda rows: F.sum(value).over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        ),
        digest=F.sum(value),
        across=lambda digest, slice_window: F.sum(digest).over(
            _preceding_frame(slice_window)
        ),
        combine=lambda local, carryover: local + coalesce_zero(carryover),
    )


def group_sum(value: Expression) -> WindowMeasure:
    """Build a measure that sums a value over the entire group."""
    value = as_column(value)
    return WindowMeasure(
        within=lambda rows: F.sum(value).over(_whole(rows)),
        digest=F.sum(value),
        across=lambda digest, slice_window: F.sum(digest).over(_whole(slice_window)),
        combine=lambda local, carryover: F.coalesce(carryover, local),
    )


def last_before(value: Expression) -> WindowMeasure:
    """Build a measure that returns the last non-null value among the group's preceding rows."""
    value = as_column(value)
    return WindowMeasure(
        within=lambda rows: F.last(value, ignorenulls=True).over(
            _preceding_frame(rows)
        ),
        digest=F.max_by(value, F.when(value.isNotNull(), F.col(_POSITION_COLUMN))),
        across=lambda digest, slice_window: F.last(digest, ignorenulls=True).over(
            _preceding_frame(slice_window)
        ),
        combine=F.coalesce,
    )


def next_values(value: Expression, count: int) -> WindowMeasure:
    """Build a measure that collects a non-null value from the next ``count`` rows, in order."""
    value = as_column(value)
    position = F.col(_POSITION_COLUMN)
    # A group that continues from an earlier slice always starts at position 0 of this one.
    head_entry = F.when(position < count, F.struct(position, value.alias("value")))

    def collect_leads(rows: WindowSpec) -> Column:
        # A sliding frame would be re-aggregated for every row; lead() is just an offset lookup.
        return F.array_compact(
            F.array(*(F.lead(value, n + 1).over(rows) for n in range(count)))
        )

    return WindowMeasure(
        within=collect_leads,
        digest=F.sort_array(F.collect_list(head_entry))["value"],
        across=lambda digest, slice_window: F.flatten(
            F.collect_list(digest).over(slice_window.rowsBetween(1, count))
        ),
        combine=lambda local, carryover: F.slice(
            F.coalesce(F.concat(local, carryover), local), 1, count
        ),
    )


def over_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over the rows of each group in the given order.

    ``order`` should be unique within a group, since tied rows share a slice. Null is treated as a
    regular key. The input is materialized so it is computed only once. Only groups larger than half
    an average shuffle partition are sliced; the rest use a standard window with a single shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    if _fits_single_slice(rows):
        return _apply_measures(rows, window, measures)
    rows, row_count = materialize_counted(rows)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("_size"))
    # Safe to broadcast: fewer than two rows per shuffle partition.
    skewed_keys, skewed_key_count = materialize_counted(
        group_sizes.filter(f"_size > {row_count // (2 * num_partitions)}").select(
            F.struct(*keys).alias("_group")
        )
    )
    if not skewed_key_count:
        return _apply_measures(rows, window, measures)
    skewed_rows, regular_rows = (
        rows.join(F.broadcast(skewed_keys), F.struct(*keys) == F.col("_group"), how)
        for how in ("left_semi", "left_anti")
    )
    skewed_result = over_large_groups(skewed_rows, keys, order, **measures)
    return _apply_measures(regular_rows, window, measures).unionByName(skewed_result)


def over_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Like ``over_groups``, but skip skew detection and slice every group. Use with few groups.

    The slices are materialized eagerly, unless the whole input is known to be small enough to fit
    in a single slice.
    """
    if _fits_single_slice(rows):
        return _apply_measures(
            rows, Window.partitionBy(*keys).orderBy(*order), measures
        )
    slices, metrics = materialize_measured(
        rows.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {
                _SLICE_COLUMN: F.spark_partition_id(),
                _POSITION_COLUMN: _position_in_partition(),
            }
        ),
        slice_count=F.expr(f"coalesce(max({_SLICE_COLUMN}), 0) + 1"),
    )
    # Use one task per slice: hash partitioning would colocate some slices of a skewed group again.
    repartitioned = slices.repartitionById(metrics["slice_count"], _SLICE_COLUMN)
    local_results = _apply_measures(
        repartitioned,
        Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(_POSITION_COLUMN),
        measures,
    )
    if metrics["slice_count"] == 1:
        return local_results.drop(_SLICE_COLUMN, _POSITION_COLUMN)
    # Safe to broadcast: at most two rows per slice, one each for its first and last group.
    carryover = F.broadcast(_compute_carryover(slices, keys, measures))
    return local_results.join(
        carryover, F.struct(_SLICE_COLUMN, *keys) == F.col("_piece"), "left"
    ).select(
        *rows.columns,
        *(
            measure.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def _fits_single_slice(rows: DataFrame) -> bool:
    return fits_broadcast(rows) and estimate_size_bytes(rows) <= _MAX_SINGLE_SLICE_BYTES


def _apply_measures(
    rows: DataFrame, window: WindowSpec, measures: dict[str, WindowMeasure]
) -> DataFrame:
    return rows.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def _compute_carryover(
    slices: DataFrame, keys: Sequence[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    """Compute the values that each slice of a split group needs from the group's other slices."""
    group_key = F.struct(*keys)
    # Only a group that starts a slice can have been split, so this has one row per slice.
    boundary_groups = slices.filter(
        f"{_POSITION_COLUMN} = 0 AND {_SLICE_COLUMN} > 0"
    ).select(group_key.alias("_group"))
    digests = (
        slices.join(
            F.broadcast(boundary_groups), group_key == F.col("_group"), "left_semi"
        )
        .groupBy(_SLICE_COLUMN, *keys)
        .agg(*(measure.digest.alias(name) for name, measure in measures.items()))
    )
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    return digests.select(
        F.struct(_SLICE_COLUMN, *keys).alias("_piece"),
        *(
            measure.across(F.col(name), slice_window).alias(f"_carried_{name}")
            for name, measure in measures.items()
        ),
    )


def _position_in_partition() -> Column:
    """Return the 0-based row index in the partition: the low 33 bits of Spark's increasing ID."""
    return F.expr(f"monotonically_increasing_id() & {(1 << 33) - 1}")


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
