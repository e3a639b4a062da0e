"""Merge a batch into a stored table, reading and overwriting only the affected partitions.

In large partitions, only rows that may match the batch are shuffled. The rest are copied to the new
files by the tasks that read them.

Any ``keys`` argument must be distinct and include the table's ``together`` columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewright.operators.joins import anti_join, fits_broadcast, semi_join
from quotewright.operators.key_filter import KeyBloomFilter
from quotewright.operators.ranking import first_per_group
from quotewright.sources.scratch import materialize, materialize_counted
from quotewright.sources.store import Store

# Maximum number of keys to push down to the scan as a filter. Only affects performance.
MAX_FILTER_KEYS = 1000
# Each batch adds a file to its partitions. Above this many files per partition, they are compacted.
MAX_PARTITION_FILES = 64


def read_matching_partitions(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Read the table partitions that the rows of ``df`` belong to."""
    return store.read(name, store.partitions_of(name, df))


def read_matching_rows(store: Store, name: str, keys: DataFrame) -> DataFrame:
    """Read the stored rows that match a row of ``keys``."""
    return semi_join(read_matching_partitions(store, name, keys), keys)


def read_by_keys(store: Store, name: str, keys: DataFrame) -> DataFrame:
    """Like ``read_matching_rows``, for one key column that the table is partitioned and sorted by.

    Partitions are always pruned. Small key sets are also pushed down so that Parquet can skip row
    groups and pages; a large key set would need nearly all of them anyway.
    """
    keys, key_count = materialize_counted(keys.distinct())
    if key_count > MAX_FILTER_KEYS:
        return read_matching_rows(store, name, keys)
    (column,) = keys.columns
    return read_matching_partitions(store, name, keys).filter(
        F.col(column).isin([key for (key,) in keys.collect()])
    )


def replace_rows(store: Store, name: str, keys: DataFrame, updates: DataFrame) -> None:
    """Replace the stored rows that match ``keys`` with ``updates``."""
    partitions = store.partitions_of(name, keys)
    updates = store.tables[name].conformed(updates)
    existing = store.read(name, partitions)
    if not partitions:
        store.replace(name, updates, partitions)
    elif fits_broadcast(existing) or len(
        existing.inputFiles()
    ) > MAX_PARTITION_FILES * len(partitions):
        store.replace(name, updates.unionByName(anti_join(existing, keys)), partitions)
    else:
        bloom_filter = KeyBloomFilter(keys)
        shuffled = store.place(
            name,
            updates.unionByName(anti_join(bloom_filter.candidates(existing), keys)),
        )
        store.replace(
            name,
            shuffled.unionByName(bloom_filter.others(existing)),
            partitions,
            placed=True,
        )


def upsert(store: Store, name: str, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, which must have unique keys, and return them materialized."""
    updates = materialize(updates)
    replace_rows(store, name, updates.select(*store.tables[name].key), updates)
    return updates


def upsert_latest(
    store: Store, name: str, updates: DataFrame, version: Sequence[str]
) -> DataFrame:
    """Upsert the row with the highest ``version`` per key, if it is newer than the stored row.

    Stale and duplicate rows therefore have no effect. Null is the lowest version. Returns the
    applied rows, each with the previous row in the ``replaced`` struct (null for inserts).
    """
    key_columns = list(store.tables[name].key)
    updates = store.tables[name].conformed(updates)
    latest = first_per_group(
        updates, key_columns, [F.desc_nulls_last(column) for column in version]
    )
    partitions = store.partitions_of(name, updates)
    existing = store.read(name, partitions)
    if partitions and not fits_broadcast(existing):
        latest = materialize(latest)
        existing = KeyBloomFilter(latest.select(*key_columns)).candidates(existing)
    previous = existing.selectExpr(*key_columns, "struct(*) AS replaced")
    is_newer = F.struct(*version) > F.struct(
        *(f"replaced.{column}" for column in version)
    )
    return upsert(
        store,
        name,
        latest.join(previous, key_columns, "left").filter(
            F.isnull("replaced") | is_newer
        ),
    )


def accumulate(
    store: Store, name: str, increments: DataFrame, **merge_fns: Callable[[str], Column]
) -> None:
    """Add ``increments`` to the stored values by key; ``merge_fns`` override the sum per column."""
    key_columns = store.tables[name].key
    increments = materialize(increments)
    partitions = store.partitions_of(name, increments)
    combined = store.read(name, partitions).unionByName(increments)
    agg_exprs = [
        merge_fns.get(c, F.sum)(c).alias(c)
        for c in combined.columns
        if c not in key_columns
    ]
    store.replace(name, combined.groupBy(*key_columns).agg(*agg_exprs), partitions)


def sync_secondary_index(
    store: Store, name: str, changes: DataFrame, column: str
) -> DataFrame:
    """Apply the changes from ``upsert_latest`` to a copy of the table partitioned by ``column``.

    The index key includes that column, and rows where it is null are excluded. Returns the distinct
    values of the column for which a row was inserted, updated or deleted.
    """
    key_columns = store.tables[name].key
    new_and_old_keys = changes.select(*key_columns).union(
        changes.select(*(f"replaced.{c}" for c in key_columns))
    )
    affected_keys = new_and_old_keys.dropna().distinct()
    replace_rows(store, name, affected_keys, changes.dropna(subset=column))
    return affected_keys.select(column).distinct()
