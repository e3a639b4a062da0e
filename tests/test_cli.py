"""End-to-end CLI tests covering arguments, output files and exit codes."""

import json
import shlex
from pathlib import Path

import pytest

from quotewright.cli import catalog
from quotewright.cli.main import main
from quotewright.jobs.job_ledger import JobLedger
from quotewright.jobs.profile_export import find_document
from tests.builders import ErpBuilder, write_folder
from tests.comparison import read_csv_folder


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces {data}, {csv} and {out} with test paths."""
    builder = (
        ErpBuilder()
        .request("FROM-TABLE")
        .item("0047", description='say "hi", twice')
        .item("47")
    )
    builder.job("0047", 10, "2024-01-01", due_at="2025-01-01").job(
        "0047", 30, "2021-01-01"
    )
    builder.sale("0047", 2, 100).sale("O'X", 1, 7).uses("0047", "47", 3)
    paths = {
        "data": write_folder(tmp_path / "data", builder.tables),
        "out": tmp_path / "out",
    }
    paths["csv"] = tmp_path / "rfq.csv"
    paths["csv"].write_text("item,revision,quantity\n0047,b,30\nUNKNOWN\n")
    return lambda command: main(shlex.split(command.format(**paths)), spark)


def test_match_writes_csv_using_selected_key_column(run, tmp_path):
    assert run("match -d {data} -i {csv} -c item -o {out}") == 0
    (match,) = read_csv_folder(tmp_path / "out" / "matches")
    assert (match["FPARTNO"], match["DESCRIPTION"]) == ("0047", 'say "hi", twice')
    assert run("match -d {data} -o {out}") == 0
    assert read_csv_folder(tmp_path / "out" / "matches") == []


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("match -d {data} -i {csv} -o {out}", "it has: item, revision, quantity"),
        ("report -d {data} -i {csv}.missing -o {out}", "Cannot find RFQ file"),
        ("report -d {data}/nowhere -i {csv} -c item -o {out}", "cannot be read"),
        ("audit -o {out}", "--data"),
    ],
)
def test_invalid_input_fails_with_error_and_writes_nothing(
    run, tmp_path, caplog, line, complaint
):
    assert run(line) == 1
    assert complaint in caplog.text
    assert not (tmp_path / "out").exists()


def test_snapshot_report_respects_years_and_as_of_options(run, tmp_path):
    assert run("snapshot -d {data} -o {out}/erp") == 0
    options = (
        "--snapshot {out}/erp -i {csv} -c item --years 2 --as-of 2025-07-01 -f csv"
    )
    assert run(f"report {options} -o {{out}}/report") == 0
    summary = read_csv_folder(tmp_path / "out" / "report" / "summary")
    assert [row["Records"] for row in summary] == ["1", "1", "1"]


def test_match_reads_bucketed_tables(run, tmp_path):
    assert run("bucket shop --buckets 2 -d {data}") == 0
    assert run("match --catalog shop -i {csv} -c item -o {out}") == 0
    assert len(read_csv_folder(tmp_path / "out" / "matches")) == 1


def test_profiles_include_every_part_in_input_csv(run, tmp_path):
    assert (
        run("profiles -d {data} -i {csv} -c item --as-of 2025-07-01 -f csv -o {out}")
        == 0
    )
    summary = read_csv_folder(tmp_path / "out" / "summary")
    assert sorted((row["PartNumber"], row["PotentialRevenue"]) for row in summary) == [
        ("0047", "1500.00"),
        ("UNKNOWN", "0.00"),
    ]


def test_lookup_prints_text_or_json_and_optionally_saves_documents(
    spark, run, tmp_path, capsys
):
    assert run("""lookup "o'x" -d {data} --as-of 2025-07-01""") == 0
    assert capsys.readouterr().out.startswith("Part O'X\nBuilds: 0 in the last 5 years")
    assert (
        run("lookup 0047 --json -d {data} -i {csv} -c item --as-of 2025-07-01 -o {out}")
        == 0
    )
    document = json.loads(capsys.readouterr().out)
    assert (document["CurrentRevision"], document["SQLCost"], document["RFQQty"]) == (
        "B",
        30,
        30,
    )
    assert json.loads(find_document(spark, str(tmp_path / "out"), "0047")) == document


def test_bom_explodes_specified_root(run, tmp_path):
    assert run("bom gross --root 0047 01 -d {data} -f csv -o {out}") == 0
    (row,) = read_csv_folder(tmp_path / "out" / "components")
    assert (row["component"], row["total_qty"]) == ("47", "3.0")


def test_analyses_and_worksheets_apply_where_filter(run, tmp_path):
    assert (
        run("analyze sales-releases --where 'TotalValue > 7' -d {data} -f csv -o {out}")
        == 0
    )
    assert len(read_csv_folder(tmp_path / "out" / "sales-releases")) == 1
    assert (
        run("worksheet job-totals --where 'total_cost = 30' -d {data} -f csv -o {out}")
        == 0
    )
    assert len(read_csv_folder(tmp_path / "out" / "job-totals")) == 1


def test_table_updates_and_streams_run_by_name(spark, run, tmp_path):
    assert run("update jobs -d {data} -o {out}/jobs") == 0
    assert JobLedger(spark, str(tmp_path / "out" / "jobs")).read().count() == 2
    assert run("stream rfq-demand -d {data} -o {out}/demand") == 0
    assert run("export-table {out}/demand demand -f csv -o {out}/files") == 0
    (week,) = read_csv_folder(tmp_path / "out" / "files" / "demand")
    assert (week["part_number"], week["week_start"]) == ("FROM-TABLE", "2025-05-26")
    assert run("update jobs -d {data} -o {out}/demand") == 1


def test_lists_unused_paths_without_deleting_them(run, capsys):
    assert (
        run("update jobs -d {data} -o {out}") == run("list-unused {out} --keep 1") == 0
    )
    unused_paths = capsys.readouterr().out.split()
    assert unused_paths[0].endswith("01.json") and all(
        Path(path).exists() for path in unused_paths
    )


def test_identical_job_extracts_produce_no_changes(spark, run, tmp_path, caplog):
    assert run("job-changes monday -d {data} -o {out}") == 0
    assert run("job-changes tuesday --since monday -d {data} -o {out}") == 0
    assert spark.read.parquet(str(tmp_path / "out" / "changes" / "tuesday")).isEmpty()
    assert run("job-changes friday --since never -d {data} -o {out}") == 1
    assert "no extract never" in caplog.text


@pytest.mark.parametrize(
    "command",
    [
        "match-files",
        "append-report --batch 1",
        "export-costs",
        "ingest",
        "audit",
        "bom cost",
        "bom net",
        *(f"analyze {name}" for name in catalog.ANALYSES),
        *(f"update {name}" for name in catalog.STORED_TABLES),
        *(f"stream {name}" for name in catalog.STREAMS),
        *(f"train {name}" for name in catalog.MODELS),
    ],
)
def test_every_job_handles_empty_input_tables(spark, tmp_path_factory, command):
    folder = tmp_path_factory.mktemp("new-shop")
    path_args = [
        "--data",
        write_folder(folder / "data", {}),
        "--output",
        str(folder / "out"),
    ]
    assert main([*command.split(), *path_args], spark) == 0
