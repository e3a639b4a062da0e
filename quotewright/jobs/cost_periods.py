"""Maintain standard cost validity periods (SCD Type 2) from the item master's change log."""

from pyspark.sql import DataFrame, SparkSession

from quotewright.jobs.feeds import split_into_batches
from quotewright.operators import merges
from quotewright.operators.sliced_window import (
    last_before,
    next_values,
    over_groups,
    running_sum,
)
from quotewright.sources.erp import Erp
from quotewright.sources.scratch import scratch_path, scratch_scope
from quotewright.sources.store import Store, Table

ITEM_KEY = ("part_number", "revision", "facility")

TABLES = {
    # Keep no-op entries: a backdated entry may later turn them into real cost changes.
    "entries": Table(
        """part_number string, revision string, facility string, changed_at timestamp_ntz,
        change_id bigint, standard_cost decimal(17,5)""",
        key=(*ITEM_KEY, "changed_at"),
        together="part_number",
    ),
    "periods": Table(
        """part_number string, revision string, facility string, version int,
        valid_from timestamp_ntz, valid_to timestamp_ntz, standard_cost decimal(17,5)""",
        key=(*ITEM_KEY, "version"),
        together="part_number",
    ),
}


def build_cost_periods(entries: DataFrame) -> DataFrame:
    """Collapse entries, unique per item and timestamp, into contiguous periods of constant cost.

    ``valid_to`` is exclusive and equals the next ``valid_from``. Cost comparison is null-safe.
    """
    with_previous = over_groups(
        entries.select(*ITEM_KEY, "changed_at", "standard_cost"),
        ITEM_KEY,
        ["changed_at"],
        previous=last_before("struct(standard_cost)"),
    )
    changes = with_previous.filter(
        "previous IS DISTINCT FROM struct(standard_cost)"
    ).drop("previous")
    versioned = over_groups(
        changes,
        ITEM_KEY,
        ["changed_at"],
        version=running_sum("1"),
        ends=next_values("changed_at", 1),
    )
    return versioned.selectExpr(
        *ITEM_KEY,
        "int(version) AS version",
        "changed_at AS valid_from",
        "get(ends, 0) AS valid_to",
        "standard_cost",
    )


def open_history(spark: SparkSession, folder: str) -> Store:
    """Open the store containing the cost ``periods`` and their source ``entries``."""
    return Store(spark, folder, TABLES)


def merge_entries(history: Store, entries: DataFrame) -> None:
    """Upsert normalized log entries, in any order, and rebuild the periods of affected items."""
    with scratch_scope(history.spark), history.commit():
        applied = merges.upsert_latest(
            history, "entries", entries, version=["change_id"]
        )
        affected_items = applied.select(*ITEM_KEY).distinct()
        periods = build_cost_periods(
            merges.read_matching_rows(history, "entries", affected_items)
        )
        merges.replace_rows(history, "periods", affected_items, periods)


def cost_periods_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cost log in ``data_dir`` in two batches by change ID and return the periods."""
    history = open_history(spark, scratch_path(spark, "cost-periods"))
    for batch in split_into_batches(
        Erp.from_folder(spark, data_dir).item_changes, "change_id", runs=2
    ):
        merge_entries(history, batch)
    return history.read("periods")
