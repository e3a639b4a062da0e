"""Tests that incremental tables converge despite batched, out-of-order or replayed changes."""

import pytest

from quotewright import Erp
from quotewright.jobs import cost_periods, tables_sql
from quotewright.jobs.cost_refresh import AverageCostTable, compare_averages
from quotewright.jobs.feeds import split_into_batches
from quotewright.jobs.job_ledger import JobLedger
from quotewright.sources.store import PARTITION_BYTES_SETTING, PARTITIONS_SETTING
from tests.builders import ErpBuilder, make_erp
from tests.comparison import (
    assert_matches_sql,
    first_plan,
    collect_sorted_rows,
    working_tables,
)


def make_out_of_order_batches(changes_df):
    """Return three batches of interleaved changes, followed by a replay of the first batch."""
    batches = [
        changes_df.filter(f"change_id % 3 = {remainder}") for remainder in (2, 0, 1)
    ]
    return [*batches, batches[0]]


def test_batches_cover_feed_exactly_once_and_in_order(spark):
    batches = split_into_batches(spark.range(-3, 8), "id", runs=3)
    assert [row for batch_df in batches for row in collect_sorted_rows(batch_df)] == [
        (n,) for n in range(-3, 8)
    ]
    assert (
        sum(
            batch_df.count()
            for batch_df in split_into_batches(spark.range(1), "id", runs=3)
        )
        == 1
    )
    assert split_into_batches(spark.range(0), "id", runs=3) == []


def test_job_ledger_handles_out_of_order_and_replayed_batches(spark, odd_dir, tmp_path):
    erp = Erp.from_folder(spark, odd_dir)
    for batch_df in make_out_of_order_batches(erp.stored("job_changes")):
        ledger = JobLedger(spark, str(tmp_path))
        ledger.initialize(erp)
        ledger.merge(batch_df)
    assert_matches_sql(ledger.read(), tables_sql.MERGED_JOBS, odd_dir)


@pytest.mark.alone
def test_large_ledger_initial_load_uses_one_join_and_one_write(spark, tmp_path):
    spark, builder = spark.newSession(), ErpBuilder()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set(PARTITIONS_SETTING, "1")
    spark.conf.set(PARTITION_BYTES_SETTING, "100000")
    for i in range(12_000):
        builder.job(f"P{i}", i, job_no=f"{i:06d}-0000", has_costs=i % 3 > 0)
    ledger = JobLedger(spark, str(tmp_path))
    with working_tables() as written_dfs:
        ledger.initialize(builder.erp(spark))
    assert [first_plan(df).count("Exchange") for df in written_dfs] == [2]
    assert 8 <= len(ledger.read().inputFiles()) <= 8 * 16

    delete_event = builder.tables["jomast"][1] | {"change_id": 1, "op": "D"}
    ledger.merge(make_erp(spark, job_changes=[delete_event]).stored("job_changes"))
    assert collect_sorted_rows(
        ledger.read().selectExpr("count(*)", "count(flabact)")
    ) == [(11_999, 7_999)]


def test_standard_cost_periods_handle_out_of_order_and_replayed_batches(
    spark, odd_dir, tmp_path
):
    for batch_df in make_out_of_order_batches(
        Erp.from_folder(spark, odd_dir).item_changes
    ):
        history = cost_periods.open_history(spark, str(tmp_path))
        cost_periods.merge_entries(history, batch_df)
    assert_matches_sql(
        history.read("periods"), tables_sql.STANDARD_COST_PERIODS, odd_dir
    )


def test_correction_can_remove_cost_periods(spark, tmp_path):
    def make_item_changes(*rows):
        item_key = {"part_number": "A", "revision": "01", "facility": "X"}
        records = [
            dict(zip(("change_id", "changed_at", "standard_cost"), row)) | item_key
            for row in rows
        ]
        return make_erp(spark, inmast_changes=records).item_changes

    history = cost_periods.open_history(spark, str(tmp_path))
    cost_periods.merge_entries(
        history,
        make_item_changes(
            (1, "2020-01-01", 5), (2, "2021-01-01", 9), (3, "2022-01-01", 5)
        ),
    )
    assert history.read("periods").count() == 3
    cost_periods.merge_entries(history, make_item_changes((4, "2021-01-01", 5)))
    assert collect_sorted_rows(
        history.read("periods"), "version", "valid_to", "standard_cost"
    ) == [(1, None, 5)]


def test_average_costs_handle_out_of_order_and_replayed_batches(
    spark, odd_dir, tmp_path
):
    erp = Erp.from_folder(spark, odd_dir)
    table = AverageCostTable(erp, str(tmp_path))
    table.initialize()
    initial_df = table.read()
    for batch_df in make_out_of_order_batches(erp.job_changes):
        table = AverageCostTable(erp, str(tmp_path))
        diff_df = table.refresh(batch_df)
    assert collect_sorted_rows(diff_df.select("change").distinct()) == [("SAME",)]
    assert_matches_sql(
        compare_averages(initial_df, table.read()),
        tables_sql.REFRESHED_AVERAGES,
        odd_dir,
    )


def test_reassigning_job_rewrites_only_old_and_new_parts(spark, tmp_path):
    builder = (
        ErpBuilder()
        .job("FROM", 1)
        .job("TO", 1)
        .job("IDLE", 1)
        .job("IDLE", 2)
        .job("FROM", 7, job_no="J")
    )
    update_event = builder.tables["jomast"][-1] | {
        "change_id": 1,
        "op": "U",
        "part_number": "to",
    }
    spark = spark.newSession()
    spark.conf.set(PARTITIONS_SETTING, "1000")
    table = AverageCostTable(builder.erp(spark), str(tmp_path))
    table.initialize()
    files_before = set(table.read().inputFiles())
    diff_df = table.refresh(make_erp(spark, job_changes=[update_event]).job_changes)
    assert collect_sorted_rows(
        diff_df, "part_number", "change", "new_average_cost"
    ) == [
        ("FROM", "REMOVED", None),
        ("IDLE", "SAME", 2),
        ("TO", "ADDED", 7),
    ]
    files_after = set(table.read().inputFiles())
    assert collect_sorted_rows(
        spark.read.parquet(*files_before - files_after), "part_number"
    ) == [("FROM",)]
    assert collect_sorted_rows(
        spark.read.parquet(*files_after - files_before), "part_number"
    ) == [("TO",)]
