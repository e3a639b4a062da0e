"""Test that each stream matches the full-input result despite out-of-order batches and restarts."""

import random
import re
from collections import Counter
from datetime import timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotewright import Erp
from quotewright.errors import InputError, OutputError
from quotewright.operators import merges
from quotewright.sources import files, listing
from quotewright.streaming import (
    cost_alerts,
    live_averages,
    open_jobs,
    order_links,
    release_revenue,
    results_sql,
    rfq_demand,
    rfq_intake,
    rfq_pricing,
)
from quotewright.streaming.runner import read_stream
from tests.brute_force import extract_part_numbers, read_rfq_file, read_table
from tests.builders import ErpBuilder, arrow_table
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows

STREAMS = {
    "pricing": (
        ["rfq"],
        rfq_pricing.start_pricing,
        rfq_pricing.read_priced_lines,
        results_sql.PRICED_LINES,
    ),
    "demand": (
        ["rfq"],
        lambda lines, _, output_dir: rfq_demand.start_demand(lines, output_dir),
        rfq_demand.read_demand,
        results_sql.WEEKLY_DEMAND,
    ),
    "open jobs": (
        ["job_changes"],
        open_jobs.start_open_jobs,
        open_jobs.read_open_work,
        results_sql.OPEN_WORK,
    ),
    "averages": (
        ["jomast"],
        live_averages.start_averages,
        live_averages.read_averages,
        results_sql.AVERAGE_COSTS,
    ),
    "alerts": (
        ["job_changes"],
        cost_alerts.start_cost_alerts,
        cost_alerts.read_alerts,
        results_sql.COST_ALERTS,
    ),
    "revenue": (
        ["sorels"],
        release_revenue.start_release_revenue,
        release_revenue.read_revenue,
        results_sql.CUSTOMER_REVENUE,
    ),
    "links": (
        ["rfq", "somast"],
        order_links.start_order_links,
        order_links.read_links,
        results_sql.ORDER_LINKS,
    ),
}


class StreamDirectories:
    """Landing and output directories for a streaming query under test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.output = str(base_dir / "output")

    def deliver(self, table, rows):
        table_dir = self.folder / table
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            arrow_table(table, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )

    def feed(self, table):
        """Return a streaming DataFrame that reads one file per micro-batch."""
        return read_stream(
            self.spark, str(self.folder / table), table, max_batch_bytes=1
        )

    def forget_commit(self, batch_id):
        """Simulate a crash after a batch writes its output but before the checkpoint commit."""
        for marker in (self.folder / "output" / "_checkpoint" / "commits").glob(
            f"*{batch_id}*"
        ):
            marker.unlink()


@pytest.fixture
def landing(spark, tmp_path):
    return StreamDirectories(spark, tmp_path)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_with_out_of_order_and_replayed_batches(
    spark, tmp_path_factory, odd_rows, odd_dir, name
):
    tables, start_stream, read_output, sql = STREAMS[name]
    landing = StreamDirectories(spark, tmp_path_factory.mktemp(name))
    erp = Erp.from_folder(spark, odd_dir)
    shuffled_rows = {
        t: random.Random(9).sample(odd_rows[t], len(odd_rows[t])) for t in tables
    }

    def deliver_and_run(*batch_ids):
        for table in tables:
            for batch_id in batch_ids:
                landing.deliver(table, shuffled_rows[table][batch_id::3])
        start_stream(*map(landing.feed, tables), erp, landing.output).awaitTermination()

    deliver_and_run(0, 1)
    landing.forget_commit(1)
    deliver_and_run(2)
    assert assert_matches_sql(read_output(spark, landing.output), sql, odd_dir) > 0


def test_request_is_counted_once_when_batches_share_a_timestamp(spark, landing):
    def deliver_and_run(*quote_numbers):
        builder = ErpBuilder()
        for quote_no in quote_numbers:
            builder.request("A", quote_no=quote_no)
        landing.deliver("rfq", builder.tables["rfq"])
        rfq_demand.start_demand(landing.feed("rfq"), landing.output).awaitTermination()

    # Batch 1 is planned, fails before writing output, and is retried with batch 0's timestamp.
    deliver_and_run(1, 1)
    with patch.object(merges, "accumulate", side_effect=ConnectionError):
        with pytest.raises(StreamingQueryException):
            deliver_and_run(1, 1, 2)
    offsets_dir = landing.folder / "output" / "_checkpoint" / "offsets"
    timestamp_pattern = re.compile(r'"batchTimestampMs":\d+')
    first_timestamp = timestamp_pattern.search((offsets_dir / "0").read_text())[0]
    (offsets_dir / "1").write_text(
        timestamp_pattern.sub(first_timestamp, (offsets_dir / "1").read_text())
    )
    for checksum in offsets_dir.glob("*1.crc"):
        checksum.unlink()
    deliver_and_run(2)
    demand = rfq_demand.read_demand(spark, landing.output)
    assert collect_sorted_rows(demand, "line_count", "quote_count") == [(6, 2)]


def test_failed_batch_exposes_no_partial_output_and_is_retried(
    spark, landing, monkeypatch
):
    builder = ErpBuilder().sale("A", 1, 100, 80, 30)
    first_release, second_release, third_release = builder.tables["sorels"]

    def run_stream():
        stream_df = landing.feed("sorels")
        release_revenue.start_release_revenue(
            stream_df, builder.erp(spark), landing.output
        ).awaitTermination()

    def raise_connection_error(*_):
        raise ConnectionError

    landing.deliver("sorels", [first_release])
    run_stream()
    landing.deliver("sorels", [third_release])
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(files, "publish_json", raise_connection_error)
        run_stream()
    assert collect_sorted_rows(release_revenue.read_revenue(spark, landing.output)) == [
        ("C1", 2024, 1, 100)
    ]
    landing.deliver("sorels", [second_release])
    run_stream()
    assert collect_sorted_rows(release_revenue.read_revenue(spark, landing.output)) == [
        ("C1", 2024, 1, 30)
    ]


@pytest.mark.parametrize("name", ["revenue", "alerts"])
def test_restart_without_checkpoint_raises_output_error(spark, landing, tmp_path, name):
    (table,), start_stream, _, _ = STREAMS[name]
    landing.deliver(table, [])
    start_stream(
        landing.feed(table), ErpBuilder().erp(spark), landing.output
    ).awaitTermination()
    (tmp_path / "output" / "_checkpoint").rename(tmp_path / "lost")
    with pytest.raises(OutputError, match="checkpoint is gone"):
        start_stream(landing.feed(table), ErpBuilder().erp(spark), landing.output)


def test_revision_average_is_deleted_when_its_jobs_leave_the_recent_window(
    spark, landing
):
    builder = ErpBuilder().job("A", 1, revision="OLD").job("A", 2, revision="OLD")
    for cost in range(10):
        builder.job("A", cost, "2025-01-01", revision="NEW")
    jobs = builder.tables["jomast"]
    for batch, expected in (
        (jobs[:2], ("A", "OLD", 1, 2)),
        (jobs[2:], ("A", "NEW", 8, 4.5)),
    ):
        landing.deliver("jomast", batch)
        stream_df = landing.feed("jomast")
        live_averages.start_averages(
            stream_df, builder.erp(spark), landing.output
        ).awaitTermination()
        assert collect_sorted_rows(
            live_averages.read_averages(spark, landing.output)
        ) == [expected]


def test_intake_deduplicates_by_content_and_quarantines_invalid_files(
    spark, landing, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def deliver_and_run(**contents_by_name):
        for name, text in contents_by_name.items():
            (inbox / f"{name}.csv").write_text(text)
        rfq_intake.watch_csv_folder(
            spark, str(inbox), landing.output
        ).awaitTermination()

    # cut.csv is deliberately truncated for this test.
    deliver_and_run(
        one="part_number\nA\na \nB", copy="part_number\nA\na \nB", cut='part_number\n"C'
    )
    landing.forget_commit(0)
    edge_case_files = {
        "RFQ [2]": "part_number\nA",
        "_urgent": "part_number\nU",
        "empty": "",
    }
    deliver_and_run(resent="part_number\nA\na \nB", **edge_case_files)
    intake = rfq_intake.open_intake(spark, landing.output)
    assert collect_sorted_rows(intake.read("parts")) == [("A", 2, 3), ("B", 1, 1)]
    assert collect_sorted_rows(intake.read("quarantine"), "file_name", "status") == [
        ("_urgent.csv", "HIDDEN"),
        ("cut.csv", "MALFORMED"),
        ("empty.csv", "EMPTY"),
    ]


@pytest.mark.parametrize(("hours", "listings"), [(1, 1), (0, 2)])
def test_batch_lists_inbox_only_after_sweep_interval_elapses(
    spark, landing, tmp_path, monkeypatch, hours, listings
):
    inbox = tmp_path / "inbox"
    calls = []
    original_list_files = listing.list_files
    monkeypatch.setattr(
        listing,
        "list_files",
        lambda *args: calls.append(args) or original_list_files(*args),
    )
    inbox.mkdir()
    (inbox / "one.csv").write_text("part_number\nA")
    interval = timedelta(hours=hours)
    query = rfq_intake.watch_csv_folder(
        spark, str(inbox), landing.output, sweep_every=interval
    )
    query.awaitTermination()
    assert collect_sorted_rows(
        rfq_intake.open_intake(spark, landing.output).read("parts")
    ) == [("A", 1, 1)]
    assert len(calls) == listings


def test_read_stream_accepts_empty_directory_but_rejects_missing_column(
    spark, tmp_path
):
    assert read_stream(spark, str(tmp_path), "sorels").isStreaming
    pq.write_table(
        arrow_table("sorels", []).drop_columns("frelease"), tmp_path / "0.parquet"
    )
    with pytest.raises(InputError, match="frelease is missing"):
        read_stream(spark, str(tmp_path), "sorels")


def test_single_file_table_can_be_streamed(spark, data_dir):
    contents = {row["csv_text"] for row in read_table(data_dir, "rfq_files")}
    parts_per_file = [extract_part_numbers(read_rfq_file(text)[1]) for text in contents]
    file_counts = Counter(part for parts in parts_per_file for part in set(parts))
    record_counts = Counter(part for parts in parts_per_file for part in parts)
    assert_same_rows(
        rfq_intake.intake_query(spark, data_dir).collect(),
        [(part, count, record_counts[part]) for part, count in file_counts.items()],
    )
