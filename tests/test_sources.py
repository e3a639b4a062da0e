"""Tests for table loading and validation, output formats, and scratch storage."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from quotewright import Erp, Lookback
from quotewright.errors import ConfigurationError, InputError, OutputError
from quotewright.functions.dates import day_of, timestamp_ntz_literal
from quotewright.jobs import (
    history_report,
    part_extract,
    part_match,
    reports_sql,
    snapshot,
    tables_sql,
)
from quotewright.operators import merges
from quotewright.plans import (
    bom_explosion,
    bom_graph,
    bom_sql,
    facts,
    history,
    history_sql,
    lead_time,
    matching,
    matching_sql,
    profile,
    profile_sql,
    quoting,
    quoting_sql,
    requests,
)
from quotewright.sources import jdbc, scratch, store
from quotewright.sources.formats import FORMATS, write_and_reopen, write_dataset
from quotewright.sources.schemas import ERP_TABLES
from tests import odd_tables
from tests.builders import ErpBuilder, make_erp
from tests.comparison import (
    assert_matches_sql,
    final_plan,
    first_plan,
    collect_sorted_rows,
    working_tables,
)


def test_schema_error_lists_all_missing_and_mistyped_columns(spark):
    jobs = (
        make_erp(spark).stored("jomast").drop("fact_rel").withColumn("fjobno", F.lit(7))
    )
    with pytest.raises(
        InputError, match="fjobno is int, not string; fact_rel is missing"
    ):
        Erp.from_frames(spark, jomast=jobs).require("jomast")


def test_missing_table_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="inmast"):
        Erp.from_folder(spark, str(tmp_path)).require("inmast")
    with pytest.raises(InputError, match="inmast"):
        Erp.from_frames(spark).require("inmast")


def test_bucketed_tables_join_without_a_shuffle(at_scale, odd_dir):
    erp = snapshot.create_bucketed_tables(
        Erp.from_folder(at_scale, odd_dir), "extract", buckets=4
    )
    assert_matches_sql(history.jobs_due(erp), history_sql.JOBS_DUE, odd_dir)
    for joined_df in (history.jobs_due(erp), facts.get_dated_order_lines(erp)):
        assert "Exchange" not in final_plan(joined_df)
    assert final_plan(facts.get_sales(erp)).count("Exchange") == 1


@pytest.fixture(scope="module")
def connected(spark, odd_dir):
    """Return a session configured for an in-memory Derby ERP database in this JVM."""
    url = "jdbc:derby:memory:erp"
    for table in ERP_TABLES:
        df = Erp.from_folder(spark, odd_dir).stored(table).coalesce(1)
        df.write.jdbc(f"{url};create=true", "orders" if table == "somast" else table)
    session = spark.newSession()
    for option, value in {
        "url": url,
        "somast.dbtable": "orders",
        "jomast.numPartitions": "4",
        "jomast.partitionExpression": 'MOD(YEAR("fact_rel"), {n} + 1) - 1',
    }.items():
        session.conf.set(jdbc.SETTING_PREFIX + option, value)
    return session


def test_jdbc_read_is_partitioned_and_pushes_down_date_filter(
    connected, odd_dir, capsys
):
    erp = Erp.from_database(connected)
    assert erp.stored("jomast").rdd.getNumPartitions() == 4
    partition_counts = erp.stored("jopact").groupBy(F.spark_partition_id()).count()
    assert all(size < 200 for _, size in partition_counts.collect())
    assert_matches_sql(history.jobs_due(erp), history_sql.JOBS_DUE, odd_dir)
    history.jobs_due(erp).explain("formatted")
    assert "*GreaterThanOrEqual(fddue_date" in capsys.readouterr().out


def test_snapshot_prefers_database_and_matches_file_totals(
    connected, odd_dir, tmp_path
):
    totals = snapshot.snapshot_query(connected, str(tmp_path))
    assert_matches_sql(totals, tables_sql.SNAPSHOT_CONTROL_TOTALS, odd_dir)


REQUESTED_PART_NUMBERS = (
    odd_tables.HOT_PART.lower(),
    "P-03 ",
    "x'); DROP TABLE inmast --",
)


def test_lookup_queries_database_for_requested_parts_only(connected, odd_dir):
    erp = Erp.from_database(connected)
    filtered_erp = erp.for_parts(
        requests.part_keys_from_numbers(connected, REQUESTED_PART_NUMBERS[1:])
    )
    for table in facts.HISTORY_TABLES:
        assert 0 < filtered_erp.stored(table).count() < erp.stored(table).count() / 5
    actual = profile.part_summary(profile.look_up_profiles(erp, REQUESTED_PART_NUMBERS))
    expected = profile.look_up_profiles(
        Erp.from_folder(connected, odd_dir), REQUESTED_PART_NUMBERS
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        profile.part_summary(expected)
    )


@pytest.mark.alone
def test_lookup_pushes_part_filter_into_snapshot_scans(spark, odd_dir, tmp_path):
    source = Erp.from_folder(spark, odd_dir)
    snapshot.load_snapshot(source, str(tmp_path))
    with working_tables() as scratch_dfs:
        snapshot_erp = snapshot.open_snapshot(spark, str(tmp_path))
        summary = profile.part_summary(
            profile.look_up_profiles(
                snapshot_erp, REQUESTED_PART_NUMBERS[:2], source.rfq
            )
        )
    plan_lines = "".join(map(first_plan, [*scratch_dfs, summary])).splitlines()
    scans = [line for line in plan_lines if "FileScan" in line and "fpartno" in line]
    assert len(scans) >= 3 and all("In(fpartno, [" in scan for scan in scans)
    assert_matches_sql(
        summary, profile_sql.named_part_summary_sql(REQUESTED_PART_NUMBERS[:2]), odd_dir
    )


def test_batched_extract_produces_same_reports_as_source(
    connected, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(jdbc, "PARTS_PER_STATEMENT", 20)
    monkeypatch.setattr(jdbc, "STATEMENTS_PER_JOB", 2)
    file_erp = Erp.from_folder(connected, odd_dir)
    parts = requests.part_keys(file_erp.rfq)
    totals = part_extract.write_extract(
        Erp.from_database(connected), parts, str(tmp_path)
    )
    assert_matches_sql(totals, tables_sql.EXTRACT_CONTROL_TOTALS, odd_dir)
    extract = Erp.from_folder(connected, str(tmp_path)).with_tables(
        rfq=file_erp.stored("rfq")
    )
    summary = profile.part_summary(profile.part_profiles(extract))
    assert_matches_sql(summary, profile_sql.PART_SUMMARY, odd_dir)


@pytest.fixture
def statements(monkeypatch):
    """Record the part filter (IN) predicates sent to the database, keyed by table."""
    predicates_by_table = defaultdict(list)
    original_read = jdbc._Table.read

    def spy_read(source, predicates):
        predicates_by_table[source.table] += [
            predicate for predicate in predicates if " IN (" in predicate
        ]
        return original_read(source, predicates)

    monkeypatch.setattr(jdbc._Table, "read", spy_read)
    return predicates_by_table


def test_part_match_and_report_query_requested_parts_once(
    connected, odd_dir, tmp_path, statements
):
    rfq = Erp.from_folder(connected, odd_dir).stored("rfq")
    erp = Erp.from_database(connected).with_tables(rfq=rfq)
    matches = part_match.write_part_match(erp, str(tmp_path))
    assert_matches_sql(matches, matching_sql.PART_MATCH, odd_dir)
    assert [
        table for table, predicates in sorted(statements.items()) if predicates
    ] == ["inmast", "soitem"]
    statements.clear()
    report = history_report.HistoryReport(connected, str(tmp_path / "report"))
    report.write(erp)
    assert_matches_sql(report.summary(), reports_sql.REPORT_SUMMARY, odd_dir)
    assert_matches_sql(
        report.read(history_report.SALES), history_sql.SALES_HISTORY, odd_dir
    )
    for table in facts.HISTORY_TABLES:
        (predicate,) = statements[table]
        assert f"'{odd_tables.HOT_PART}'" in predicate and "'O''X/2'" in predicate
    assert "JDBC" not in first_plan(history.manufacturing_history(erp))


def test_long_part_list_is_fully_pushed_to_case_insensitive_database_without_upper(
    spark, statements
):
    url = "jdbc:derby:memory:caseless"
    source = (
        ErpBuilder()
        .item("p-7  ")
        .item("P-20000")
        .item("P-20001")
        .item(" P-7")
        .erp(spark)
    )
    writer = source.stored("inmast").write.option(
        "createTableColumnTypes", "fpartno VARCHAR(30)"
    )
    writer.jdbc(
        f"{url};create=true;territory=en;collation=TERRITORY_BASED:SECONDARY", "inmast"
    )
    session = spark.newSession()
    session.conf.set(f"{jdbc.SETTING_PREFIX}url", url)
    session.conf.set(f"{jdbc.SETTING_PREFIX}ignoresCase", "true")
    erp = Erp.from_database(session)
    parts = session.range(20_001).selectExpr("concat('P-', id) AS part_number")
    assert collect_sorted_rows(erp.for_parts(parts).stored("inmast"), "fpartno") == [
        ("P-20000",),
        ("p-7  ",),
    ]
    assert len(statements["inmast"]) == 41 and "UPPER" not in "".join(
        statements["inmast"]
    )
    assert erp.for_parts(parts.limit(0)).items.collect() == []


def make_jdbc_source(spark, source, name, tables, **options):
    """Load the source tables into in-memory Derby and return an Erp using the given JDBC options."""
    url = f"jdbc:derby:memory:{name}"
    session = spark.newSession()
    for table in tables:
        source.stored(table).coalesce(1).write.jdbc(f"{url};create=true", table)
    for option, value in {"url": url, **options}.items():
        session.conf.set(jdbc.SETTING_PREFIX + option, value)
    return Erp.from_database(session)


def make_boundary_date_shop(cutoff):
    """Return an ErpBuilder with jobs and sales around a cutoff.

    Part A has a job and a sale before, at and after the cutoff, and with a null date.
    Part B has one of each at the cutoff.
    """
    builder = ErpBuilder()
    for timestamp in (
        cutoff - timedelta(days=3),
        cutoff,
        cutoff + timedelta(days=9),
        None,
    ):
        builder.job("A", 5, timestamp).sale("A", 1, 10, ordered_at=timestamp)
    return builder.job("B", 5, cutoff).sale("B", 1, 10, ordered_at=cutoff)


@pytest.mark.parametrize("kind", ["database", "snapshot"])
def test_lookback_filter_is_pushed_down_to_source(spark, tmp_path, kind):
    cutoff = datetime(2020, 7, 1, 8, 30)
    tables = (*facts.JOB_TABLES, *facts.SALES_TABLES)
    source = make_boundary_date_shop(cutoff).erp(spark)
    if kind == "database":
        erp = make_jdbc_source(spark, source, "dated", tables)
    else:
        snapshot.load_snapshot(source, str(tmp_path))
        erp = snapshot.open_snapshot(spark, str(tmp_path))
    filtered_erp = erp.for_parts(
        requests.part_keys_from_numbers(erp.spark, ["A"]), cutoff
    )
    counts = {table: filtered_erp.stored(table).count() for table in tables}
    assert counts == dict.fromkeys(tables, 2) | {
        "soitem": 2 if kind == "database" else 4
    }


def test_lookback_supports_date_columns_and_skips_pushdown_for_overridden_headers(
    spark,
):
    cutoff = datetime(2020, 7, 1)
    source = make_boundary_date_shop(cutoff).erp(spark)
    jobs = source.stored("jomast").withColumn("fact_rel", day_of("fact_rel"))
    erp = make_jdbc_source(
        spark, source.with_tables(jomast=jobs), "days", ["jomast", *facts.SALES_TABLES]
    )
    parts = requests.part_keys_from_numbers(erp.spark, ["A"])
    assert erp.for_parts(parts, cutoff).jobs.count() == 2
    updated_orders = erp.stored("somast").withColumn(
        "forderdate", timestamp_ntz_literal(cutoff)
    )
    assert (
        history.sales_history(erp.with_tables(somast=updated_orders), parts).count()
        == 4
    )


def test_lookback_keeps_recent_jobs_when_database_time_zone_differs(spark):
    builder = ErpBuilder()
    for hours in range(-30, 30):
        builder.job("A", 1, Lookback().start + timedelta(hours=hours))
    erp = make_jdbc_source(
        spark, builder.erp(spark), "zoned", facts.JOB_TABLES, preferTimestampNTZ="false"
    )
    erp.spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    actual = history.manufacturing_history(
        erp, requests.part_keys_from_numbers(erp.spark, ["A"])
    )
    expected = collect_sorted_rows(facts.get_builds(erp, Lookback().start), "job_no")
    assert (
        collect_sorted_rows(actual, "JobNumber") == expected and 30 < len(expected) < 60
    )


def test_skewed_part_is_fully_read_across_multiple_partitions(spark, monkeypatch):
    builder = ErpBuilder()
    tables = (*facts.JOB_TABLES, *facts.SALES_TABLES)
    for i in range(60):
        order_no = f"{i:06d}"
        builder.job("HOT", i).sale("hot ", 1, 10, order_no=order_no)
        if i % 20 == 0:
            builder.job("RARE", 1).sale(
                "RARE", 1, 10, order_no=order_no, order_line="002"
            )
    source_erp = builder.erp(spark)
    erp = make_jdbc_source(spark, source_erp, "skewed", tables, rowsPerStatement="10")
    partition_sizes = defaultdict(list)
    original_read = jdbc._Table.read

    def spy_read(source, predicates):
        df = original_read(source, predicates)
        partition_sizes[source.table] += collect_sorted_rows(
            df.groupBy(F.spark_partition_id()).count(), "count"
        )
        return df

    monkeypatch.setattr(jdbc._Table, "read", spy_read)
    monkeypatch.setattr(jdbc, "PARTS_PER_STATEMENT", 1)
    monkeypatch.setattr(jdbc, "STATEMENTS_PER_JOB", 4)
    filtered_erp = erp.for_parts(
        requests.part_keys_from_numbers(erp.spark, ["RARE", "HOT", "NEW"])
    )
    for table in tables:
        assert collect_sorted_rows(filtered_erp.stored(table)) == collect_sorted_rows(
            source_erp.stored(table)
        )
        assert len(partition_sizes[table]) == 7 and max(partition_sizes[table]) <= (12,)


SKEWED_KEYS = {
    "strays": [
        "",
        "0",
        *(f"J{n:07d}" for n in range(5000, 5394)),
        "J9999999",
        "o'x",
        "é",
        None,
    ],
    "series": [
        f"{year}-{n:05d}" for year, size in ((17, 20), (24, 380)) for n in range(size)
    ],
    "names": [f"{'kv' if n % 3 else 'KV'}-{n * n:x}/{'aB'[n % 2]}" for n in range(400)],
}


@pytest.mark.parametrize(
    "strength", ["", ";territory=en;collation=TERRITORY_BASED:SECONDARY"]
)
@pytest.mark.parametrize("name", SKEWED_KEYS)
def test_skewed_keys_are_read_once_in_balanced_partitions_under_any_collation(
    spark, name, strength
):
    keys = SKEWED_KEYS[name]
    costs = ErpBuilder().job("A", 1).erp(spark).stored("jopact")
    source = Erp.from_frames(
        spark, jopact=costs.withColumn("fjobno", F.explode(F.lit(keys)))
    )
    erp = make_jdbc_source(
        spark, source, f"{name}{len(strength)}{strength}", ["jopact"]
    )
    rows = collect_sorted_rows(
        erp.stored("jopact").select(F.spark_partition_id(), "fjobno")
    )
    assert Counter(key for _, key in rows) == Counter(keys)
    partition_sizes = Counter(partition_id for partition_id, _ in rows).values()
    assert len(partition_sizes) == 8 and max(partition_sizes) <= 1.25 * len(keys) / 8


@pytest.mark.parametrize("revisions", [0, 3])
def test_table_with_at_most_one_distinct_key_is_read_in_one_partition(spark, revisions):
    items = ErpBuilder().item("ONLY").erp(spark).stored("inmast")
    item_revisions = items.withColumn(
        "frev", F.explode(F.slice(F.lit(["A", "B", "C"]), 1, revisions))
    )
    erp = make_jdbc_source(
        spark,
        Erp.from_frames(spark, inmast=item_revisions),
        f"few{revisions}",
        ["inmast"],
    )
    assert (
        collect_sorted_rows(erp.stored("inmast").select(F.spark_partition_id()))
        == [(0,)] * revisions
    )


def test_outlier_job_number_does_not_unbalance_ranges_of_skewed_part(spark, statements):
    job_numbers = F.explode(F.lit([*(f"{n:08d}" for n in range(59)), "99999999"]))
    jobs = (
        ErpBuilder()
        .job("HOT", 1)
        .erp(spark)
        .stored("jomast")
        .withColumn("fjobno", job_numbers)
    )
    options = {"partitionColumn": "fquantity", "lowerBound": "0", "upperBound": "99"}
    source = Erp.from_frames(spark, jomast=jobs)
    erp = make_jdbc_source(
        spark, source, "stray", ["jomast"], rowsPerStatement="20", **options
    )
    filtered_df = erp.for_parts(
        requests.part_keys_from_numbers(erp.spark, ["HOT"])
    ).stored("jomast")
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(jobs)
    fetched_df = jdbc._Table(erp.spark, "jomast").read(list(statements["jomast"]))
    assert (
        collect_sorted_rows(fetched_df.groupBy(F.spark_partition_id()).count(), "count")
        == [(20,)] * 3
    )


QUOTING_JOBS = {
    "classes": (matching.classify_rfq_lines, matching_sql.LINE_CLASSES),
    "last prices": (quoting.last_prices, quoting_sql.LAST_PRICES),
    "conversion": (quoting.quote_conversion, quoting_sql.QUOTE_CONVERSION),
    "stock": (quoting.stock_coverage, quoting_sql.STOCK_COVERAGE),
    "bom cost": (lambda erp: bom_explosion.bom_cost(erp).rows, bom_sql.BOM_COST),
    "lead times": (lead_time.lead_times, bom_sql.LEAD_TIMES),
}


@pytest.mark.parametrize("name", QUOTING_JOBS)
def test_rfq_jobs_avoid_full_table_reads(connected, odd_dir, monkeypatch, name):
    # Full table reads return no rows here, so correct results must come from part-filtered queries.
    monkeypatch.setattr(jdbc._Table, "ranges", lambda source: ["1 = 0"])
    rfq = Erp.from_folder(connected, odd_dir).stored("rfq")
    job, sql = QUOTING_JOBS[name]
    assert assert_matches_sql(
        job(Erp.from_database(connected).with_tables(rfq=rfq)), sql, odd_dir
    )


def test_bom_is_queried_level_by_level_without_revisiting_cycles(spark, statements):
    builder = (
        ErpBuilder().uses("TOP", "SUB", 2).uses("sub ", "BOLT", 3).uses("OTHER", "BOLT")
    )
    builder.uses("LOOP", "LOOP").item("SUB", on_hand=4).item("LOOSE", on_hand=1)
    erp = make_jdbc_source(
        spark, builder.erp(spark), "assemblies", ["inboms", "inmast"]
    )
    parts = requests.part_keys_from_numbers(erp.spark, ["TOP", "LOOP", "LOOSE"])
    rfq = parts.selectExpr(
        "*", "xxhash64(part_number) line_no", "'01' revision", "5 quantity"
    )
    requirements = bom_explosion.net_requirements(erp.with_tables(rfq=rfq))
    net_quantities = collect_sorted_rows(requirements.rows, "part_number", "net_qty")
    assert net_quantities == [("BOLT", 18), ("LOOSE", 4), ("SUB", 6), ("TOP", 5)]
    assert collect_sorted_rows(requirements.rejected) == [("LOOP", "01", "CYCLE")]
    queried_parts = [
        sorted(re.findall(r"'(\w+)'", predicate)) for predicate in statements["inboms"]
    ]
    assert queried_parts == [["LOOP", "LOOSE", "TOP"], ["SUB"], ["BOLT"]]


def test_snapshot_prunes_bom_files_by_assembly(at_scale, data_dir, tmp_path):
    bom_df = Erp.from_folder(at_scale, data_dir).stored("inboms")
    source = make_erp(at_scale).with_tables(inboms=bom_df)
    snapshot.load_snapshot(source, str(tmp_path))
    snapshot_erp = snapshot.open_snapshot(at_scale, str(tmp_path))
    assemblies = (
        source.bom.select("parent", "parent_rev").toDF(*bom_graph.ITEM_KEY).dropna()
    )
    root = scratch.materialize(assemblies.sort(*bom_graph.ITEM_KEY).limit(1))
    assert len(snapshot_erp.for_parts(root).bom.inputFiles()) < len(
        snapshot_erp.bom.inputFiles()
    )
    actual, expected = (
        collect_sorted_rows(bom_graph.fetch_descendant_rows(erp, root))
        for erp in (snapshot_erp, source)
    )
    assert actual == expected != []


def test_selective_part_filter_prunes_most_files_of_each_snapshot_table(
    spark, data_dir, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set(store.PARTITIONS_SETTING, "1")
    session.conf.set(store.PARTITION_BYTES_SETTING, "8000")
    source = Erp.from_folder(session, data_dir)
    snapshot.load_snapshot(source, str(tmp_path))
    snapshot_erp = snapshot.open_snapshot(session, str(tmp_path))
    job_counts, sale_counts = (
        df.groupBy("part_number").count() for df in (source.jobs, source.order_lines)
    )
    rare_parts = scratch.materialize(
        job_counts.intersect(sale_counts).sort("count", "part_number").limit(2)
    )

    def collect_histories(erp):
        queries = (history.manufacturing_history, history.sales_history)
        return [
            collect_sorted_rows(query(erp, rare_parts, Lookback(years=20)))
            for query in queries
        ]

    expected = collect_histories(source)
    for max_filter_keys in (merges.MAX_FILTER_KEYS, 0):
        monkeypatch.setattr(merges, "MAX_FILTER_KEYS", max_filter_keys)
        filtered_erp = snapshot_erp.for_parts(rare_parts).require(*facts.HISTORY_TABLES)
        for table in facts.HISTORY_TABLES:
            scanned_files, all_files = (
                set(erp.stored(table).inputFiles())
                for erp in (filtered_erp, snapshot_erp)
            )
            assert (
                0
                < len(scanned_files & all_files)
                <= min(filtered_erp.stored(table).count(), len(all_files) / 2)
            )
            has_pushed_filter = "PushedFilters: [In(" in first_plan(
                filtered_erp.stored(table)
            )
            assert has_pushed_filter == bool(max_filter_keys)
        assert collect_histories(filtered_erp) == expected
    assert all(expected)


def test_missing_jdbc_url_raises_configuration_error(spark):
    with pytest.raises(ConfigurationError, match="jdbc.url"):
        Erp.from_database(spark).require("inmast")


@pytest.mark.parametrize("file_format", FORMATS)
def test_edge_case_values_round_trip_and_rerun_overwrites_output(
    spark, tmp_path, file_format
):
    texts = [
        None,
        "",
        " a ",
        "007",
        "NA",
        "null",
        '"',
        'a"",b',
        "\\",
        "#x",
        "a\nb",
        "\t<&>]]>",
        "洗",
    ]
    texts += [] if file_format == "xml" else ["a\r\nb", "\r", "\x00"]
    timestamp = datetime(2018, 11, 4, 0, 30, 0, 123456)
    rows = [(text, Decimal("-0.000001"), timestamp, text) for text in texts] + [
        ("x", None, None, None)
    ]
    df = spark.createDataFrame(
        rows, "a string, b decimal(28,6), c timestamp_ntz, d string"
    )
    assert collect_sorted_rows(
        write_and_reopen(df, str(tmp_path / "out"), file_format)
    ) == collect_sorted_rows(df)
    assert (
        write_and_reopen(df.limit(0), str(tmp_path / "out"), file_format).collect()
        == []
    )


def test_csv_round_trip_does_not_convert_strings_to_null(spark, tmp_path):
    texts = [None, "", "null", r"\N", chr(0), chr(0xFFFF)]
    df = spark.createDataFrame(enumerate(texts), "number int, text string")
    assert collect_sorted_rows(
        write_and_reopen(df, str(tmp_path / "out"), "csv")
    ) == collect_sorted_rows(df)


def test_sorted_output_spans_multiple_files_when_all_sort_keys_are_equal(
    at_scale, tmp_path
):
    write_dataset(
        at_scale.range(4000).selectExpr("id", "'HOT' part"),
        str(tmp_path),
        "csv",
        ["part"],
    )
    assert (
        max(len(path.read_text().splitlines()) for path in tmp_path.glob("*.csv"))
        < 2000
    )


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(OutputError, match="did not write"):
        write_and_reopen(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def make_fake_session(master, checkpoint_dir=None):
    return SimpleNamespace(
        conf={scratch.CHECKPOINT_SETTING: checkpoint_dir},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_cluster_requires_shared_checkpoint_directory():
    assert (
        scratch.shared_folder(make_fake_session("yarn", "hdfs:///work"))
        == "hdfs:///work"
    )
    assert Path(scratch.shared_folder(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_fake_session("yarn"))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        scoped_file = get_first_input_file(scratch.materialize(spark.range(3)))
        assert scoped_file.is_relative_to(urlparse(scratch.shared_folder(spark)).path)
    assert unscoped_file.exists() and not scoped_file.exists()
