"""Test the outputs and failure handling of the report, snapshot, audit and risk rating jobs."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quotewright import Lookback, TrimRule
from quotewright.errors import InputError, OutputError
from quotewright.jobs import audit, growing_report, risk_runs, snapshot
from quotewright.jobs.history_report import (
    COSTS,
    MANUFACTURING,
    SALES,
    SECTIONS,
    HistoryReport,
)
from quotewright.plans.requests import part_keys
from quotewright.sources import files, store
from quotewright.sources.literals import empty_dataframe
from quotewright.worksheets import output_steps
from tests.builders import ErpBuilder
from tests.comparison import read_csv_folder, collect_sorted_rows


def make_small_shop() -> ErpBuilder:
    builder = (
        ErpBuilder()
        .request("B")
        .request("A")
        .request("NOTHING")
        .sale("A", 1, 10)
        .sale("OTHER", 1, 5)
    )
    return (
        builder.job("B", 1, "2021-01-01")
        .job("A", 2, "2022-01-01")
        .job("A", 3, "2023-01-01")
    )


def get_modification_times(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_section_output_matches_declared_schema(spark):
    erp = ErpBuilder().erp(spark)
    for section in SECTIONS:
        section_df = section.build(erp, part_keys(erp.rfq), Lookback())
        assert section_df.dtypes == empty_dataframe(spark, section.schema).dtypes


def test_ordered_history_and_bom_follow_report_sort_order(at_scale, odd_dir):
    jobs = output_steps.ordered_history(at_scale, odd_dir).collect()
    newest_first = sorted(
        jobs, key=lambda job: (job.ReleaseDate, job.JobNumber), reverse=True
    )
    assert len(jobs) > 50 and jobs == sorted(
        newest_first, key=lambda job: job.PartNumber
    )
    sort_keys = [
        (row.root_part, row.root_rev, row.bomlvl, row.fparent, row.fcomponent)
        for row in output_steps.ordered_bom(at_scale, odd_dir).collect()
    ]
    assert len(sort_keys) > 50 and sort_keys == sorted(sort_keys)


def test_finished_report_warns_and_skips_rewrite_until_withdrawn(
    spark, tmp_path, caplog
):
    builder = make_small_shop()
    report = HistoryReport(spark, str(tmp_path))
    report.write(builder.erp(spark))
    updated_erp = builder.job("B", 5).erp(spark)
    assert report.write(updated_erp) and "nothing was recomputed" in caplog.text
    assert report.read(MANUFACTURING).count() == 3
    report.withdraw()
    assert not report.is_finished()
    assert report.write(updated_erp) and report.read(MANUFACTURING).count() == 4


def test_report_is_sorted_and_omits_empty_datasets(at_scale, tmp_path):
    assert HistoryReport(at_scale, str(tmp_path)).write(
        make_small_shop().erp(at_scale), file_format="csv"
    )
    jobs = read_csv_folder(tmp_path / "manufacturing_history")
    assert [(job["PartNumber"], job["ReleaseDate"][:4]) for job in jobs] == [
        ("A", "2023"),
        ("A", "2022"),
        ("B", "2021"),
    ]
    assert not (tmp_path / "cost_analysis").exists()
    assert [tuple(row.values()) for row in read_csv_folder(tmp_path / "summary")] == [
        ("Manufacturing History", "3", "2"),
        ("Sales History", "1", "1"),
        ("Cost Analysis", "0", "0"),
    ]


def test_report_averages_use_initial_trim_rule(spark, tmp_path):
    erp = make_small_shop().item("A").erp(spark)
    no_trim_rule = TrimRule(first_rank=1)
    report = HistoryReport(spark, str(tmp_path / "whole"))
    report.write(erp, sections=[COSTS], rule=no_trim_rule)
    assert collect_sorted_rows(report.read(COSTS), "JobCount") == [(2,)]
    with pytest.raises(OutputError, match="rule"):
        report.write(erp)
    incremental_report = growing_report.open_report(spark, str(tmp_path / "growing"))
    growing_report.append_batch(
        incremental_report,
        erp,
        erp.rfq.filter("part_number = 'B'"),
        1,
        rule=no_trim_rule,
    )
    growing_report.append_batch(incremental_report, erp, erp.rfq, 2)
    assert collect_sorted_rows(
        incremental_report.read(COSTS.name)
    ) == collect_sorted_rows(report.read(COSTS))


def test_report_is_not_written_without_parts(spark, tmp_path):
    report = HistoryReport(spark, str(tmp_path))
    assert not report.write(ErpBuilder().request("  ").job("A", 1).erp(spark))
    assert not list(tmp_path.iterdir())
    assert collect_sorted_rows(report.summary(), "Records") == [(0,)] * 3


def test_failed_report_resumes_with_original_as_of_date(spark, tmp_path):
    erp = make_small_shop().erp(spark)
    report = HistoryReport(spark, str(tmp_path))

    def raise_connection_error(*_):
        raise ConnectionError

    with pytest.raises(ConnectionError):
        report.write(
            erp,
            sections=[
                MANUFACTURING,
                replace(SALES, build=raise_connection_error),
                COSTS,
            ],
        )
    assert not report.is_finished() and not (tmp_path / "summary").exists()
    with pytest.raises(InputError):
        report.read(SALES)
    # Simulate partial output from an interrupted write.
    Path(files.reserve_output_path(spark, str(tmp_path / "sales_history"))).mkdir()
    (tmp_path / "sales_history" / "part-00000.parquet").write_text("half a file")
    manufacturing_mtimes = get_modification_times(tmp_path / "manufacturing_history")

    assert report.write(erp, Lookback(as_of=datetime(2040, 1, 1)))
    assert (
        get_modification_times(tmp_path / "manufacturing_history")
        == manufacturing_mtimes
    )
    assert collect_sorted_rows(report.coverage(part_keys(erp.rfq))) == [
        ("A", 2, 1, 0),
        ("B", 1, 0, 0),
        ("NOTHING", 0, 0, 0),
    ]
    report_mtimes = get_modification_times(tmp_path)
    assert report.write(erp)
    with pytest.raises(OutputError, match="years"):
        report.write(erp, Lookback(years=3))
    with pytest.raises(OutputError, match="part"):
        report.write(make_small_shop().request("MORE").erp(spark))
    assert get_modification_times(tmp_path) == report_mtimes


def test_append_batch_is_idempotent_and_adds_only_new_parts(spark, tmp_path):
    erp = make_small_shop().erp(spark)
    first_batch_df = erp.rfq.filter("part_number <> 'A'")
    for batch_no, lines_df in [
        (1, first_batch_df),
        (1, erp.rfq),
        (2, erp.rfq),
        (3, erp.rfq),
    ]:
        report = growing_report.open_report(spark, str(tmp_path))
        growing_report.append_batch(
            report,
            erp,
            lines_df,
            batch_no,
            Lookback(datetime(2015 + 10 * batch_no, 1, 1)),
        )
    assert collect_sorted_rows(report.read("covered_parts")) == [
        ("A", 2),
        ("B", 1),
        ("NOTHING", 1),
    ]
    assert collect_sorted_rows(report.read("manufacturing_history"), "Labor") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(
        report.read("batches").groupBy("batch_no").sum("Records")
    ) == [
        (1, 1),
        (2, 3),
        (3, 0),
    ]


def test_compaction_bounds_incremental_report_file_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MERGED_FOLDERS", 2)
    session = spark.newSession()
    builder = ErpBuilder()
    session.conf.set(store.PARTITIONS_SETTING, "1")
    session.conf.set(store.KEPT_VERSIONS_SETTING, "2")
    for i in range(5):
        builder.request(f"P{i}").job(f"P{i}", i)
    erp = builder.erp(session)
    report = growing_report.open_report(session, str(tmp_path))
    sizes = []
    for i in range(5):
        lines_df = erp.rfq.filter(f"part_number = 'P{i}'")
        growing_report.append_batch(report, erp, lines_df, i)
        manifest_line_counts = [
            path.read_text().count("\n") for path in tmp_path.glob("_versions/*.json")
        ]
        sizes.append(
            (len(list(tmp_path.rglob("*.parquet"))), sum(manifest_line_counts))
        )
    assert sizes[4][0] <= sizes[2][0] and sizes[4][1] == sizes[2][1]
    assert len(report.read(MANUFACTURING.name).inputFiles()) == 1
    assert collect_sorted_rows(report.read(MANUFACTURING.name), "Labor") == [
        (i,) for i in range(5)
    ]


def test_invalid_or_incomplete_load_preserves_previous_snapshot(
    spark, tmp_path, monkeypatch
):
    folder = str(tmp_path)
    with pytest.raises(InputError):
        snapshot.open_snapshot(spark, folder)
    snapshot.load_snapshot(
        ErpBuilder().job("a-1 ", 5, status="closed ", customer_no="c ").erp(spark),
        folder,
    )
    snapshot_mtimes = get_modification_times(tmp_path)

    updated_erp = make_small_shop().erp(spark)
    with pytest.raises(InputError, match="fnetprice"):
        snapshot.load_snapshot(
            updated_erp.with_tables(
                sorels=updated_erp.stored("sorels").drop("fnetprice")
            ),
            folder,
        )
    assert get_modification_times(tmp_path) == snapshot_mtimes
    monkeypatch.setattr(snapshot, "conform", lambda table, df, rename: df.limit(2))
    with pytest.raises(OutputError, match="Copied 2 rows of jomast"):
        snapshot.load_snapshot(updated_erp, folder)
    jobs_df = snapshot.open_snapshot(spark, folder).stored("jomast")
    assert collect_sorted_rows(jobs_df, "fpartno", "fstatus", "fcus_id") == [
        ("A-1", "CLOSED", "c ")
    ]


def test_audit_writes_key_of_every_failing_row(spark, tmp_path):
    builder = (
        ErpBuilder()
        .item("A")
        .job("a ", 1, job_no="J1", has_costs=False)
        .job("A", 1, job_no="J2", revision=None)
    )
    counts_df = audit.audit(
        builder.uses("A", "X").uses("A", "X").erp(spark), str(tmp_path)
    )
    failures_df = audit.read_failures(spark, str(tmp_path))
    failed_keys_df = failures_df.select(
        "check_name", F.expr("coalesce(row_key.job_no, row_key.component)")
    )
    assert collect_sorted_rows(failed_keys_df) == [
        *[("component_unknown_item", "X")] * 2,
        ("job_unknown_item", "J2"),
        ("job_without_costs", "J1"),
    ]
    assert (counts_df.count(), counts_df.groupBy().sum("rows_failed").first()[0]) == (
        8,
        4,
    )


def test_risk_rerun_overwrites_only_its_run_date(spark, tmp_path):
    old_lookback = Lookback(datetime(2024, 7, 1))
    new_lookback = Lookback(datetime(2025, 7, 1))
    builder = ErpBuilder().request("A").sale("A", 1, 6, ordered_at="2024-01-01")
    for lookback in (old_lookback, new_lookback):
        risk_runs.store_run(builder.erp(spark), str(tmp_path), lookback)
    builder.sale("A", 1, 60_000, ordered_at="2024-02-01").sale(
        "A", 1, 10**7, ordered_at="2025-07-01"
    )
    risk_runs.store_run(builder.erp(spark), str(tmp_path), new_lookback)
    changes_df = risk_runs.compare_risk_runs(
        spark, str(tmp_path), date(2024, 7, 1), date(2025, 7, 1)
    )
    assert collect_sorted_rows(changes_df) == [("A", 1, 10_001, "Low", "Medium")]
    with pytest.raises(InputError, match="2023-07-01"):
        risk_runs.compare_risk_runs(
            spark, str(tmp_path), date(2023, 7, 1), date(2025, 7, 1)
        )
