"""Tests for part profile metrics, default values, text rendering and JSON export."""

import json
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest

from quotewright import Erp, Lookback
from quotewright.errors import InputError
from quotewright.jobs import profile_export
from quotewright.plans import history_sql, profile, profile_sql, rendering
from quotewright.sources.scratch import materialize
from tests.builders import ErpBuilder
from tests.comparison import final_plan, collect_sorted_rows, sql_rows

NOON_LOOKBACK = Lookback(datetime(2025, 6, 24, 12))
PROFILE_FIELDS = """PartNumber CurrentRevision TotalBuilds BuildsByRevision RecentSalesOrders AnnualRevenue
    AvgAnnualRevenue RFQQty RecentSOQty RecentSODate RecentUnitPrice SQLCost recentSTDcost
    PotentialRevenue estimatedmargin RiskByPotential RiskByAvgAnnual""".split()


@pytest.fixture(scope="module")
def erp(spark):
    builder = (
        ErpBuilder()
        .request("A-100", "04", 100)
        .request("FREE")
        .request("HALF", quantity=3)
    )
    for revision, job_count in {"002": 18, "03": 8, "NS": 6, "04": 2}.items():
        for _ in range(job_count):
            builder.job("A-100", 1, revision=revision, status="RELEASED")
    builder.job(
        "A-100",
        "3281.0444",
        "2025-01-01",
        revision="04",
        status="RELEASED",
        quantity=100,
    )
    for order_no, order_line, order_date, quantity, amount in [
        ("000005", "1", "2022-12-19", 1, 0),
        ("000004", "1", "2022-11-08", 1, 0),
        ("000003", "1", "2022-06-16", 42, "1716.12"),
        ("000003", "2", "2022-06-16", 42, "1716.12"),
        ("000003", "3", "2022-06-16", 8, "326.88"),
        ("000002", "1", "2021-03-01", 2000, "76854.40"),
        ("000001", "1", "2020-09-01", 320, 11680),
    ]:
        builder.sale(
            "A-100",
            quantity,
            amount,
            order_no=order_no,
            order_line=order_line,
            ordered_at=order_date,
        )
    builder.sale("FREE", 1, 50, ordered_at="2023-01-01")
    for _ in range(5):
        builder.sale("FREE", 1, 0)
    builder.sale("HALF", "2.5", 100).item("HALF", standard_cost="2.675").job(
        "HALF", 1
    ).job("HALF", 60)
    return builder.sale("O'X", 1, 9).erp(spark)


@pytest.fixture(scope="module")
def profiles(erp):
    return materialize(profile.part_profiles(erp, NOON_LOOKBACK))


def get_part_row(df, part):
    return next(row for row in df.collect() if row.PartNumber == part)


def test_profile_matches_hand_calculated_values(profiles):
    row = get_part_row(profiles, "A-100")
    assert (row.TotalBuilds, row.BuildsByRevision) == (
        35,
        {"002": 18, "03": 8, "04": 3, "NS": 6},
    )
    assert [sale.Qty for sale in row.RecentSalesOrders] == [1, 1, 42, 42, 8]
    assert [row.AnnualRevenue[year] for year in range(2020, 2026)] == [
        *map(Decimal, ("11680", "76854.40", "3759.12", "0", "0", "0"))
    ]
    assert (row.AvgAnnualRevenue, row.RiskByAvgAnnual) == (
        Decimal("15382.25"),
        "Medium",
    )
    assert (row.RecentSOQty, row.RecentSODate) == (42, date(2022, 6, 16))
    assert (row.RecentUnitPrice, row.PotentialRevenue) == (Decimal("40.86"), 4086)
    assert (row.SQLCost, row.estimatedmargin, row.RiskByPotential) == (0, 1, "Medium")


def test_recent_unit_price_considers_only_latest_five_sales(profiles):
    row = get_part_row(profiles, "FREE")
    assert (row.RecentUnitPrice, row.RecentSODate, row.SalesLines) == (0, None, 6)


def test_unit_price_uses_truncated_quantity_and_cost_rounds_half_up(profiles):
    row = get_part_row(profiles, "HALF")
    assert (row.RecentSOQty, row.RecentUnitPrice, row.PotentialRevenue) == (2, 50, 150)
    assert (row.recentSTDcost, row.estimatedmargin) == (
        Decimal("2.68"),
        Decimal("-0.20"),
    )


def test_margins_use_latest_job_even_if_unfinished(erp):
    row = get_part_row(profile.margin_metrics(erp, NOON_LOOKBACK), "A-100")
    assert (row.RecentTotalValue, row.AvgCostCurrentRev) == (Decimal("1716.12"), None)
    assert (row.UnitMargin, row.TotalMargin) == (
        Decimal("8.049556"),
        Decimal("804.9556"),
    )


def test_summary_text_counts_all_sales_and_lists_latest(profiles):
    assert get_part_row(
        rendering.render_profile_texts(profiles), "A-100"
    ).summary_text.splitlines()[:7] == [
        "Part A-100",
        "Builds: 35 in the last 5 years, at an average unit cost of 0.00",
        "Sales lines in that time: 7. The newest:",
        "OrderDate\tOrderedQty\tSalesOrderNumber\tUnitPrice",
        "2022-12-19\t1\t\t000005\t\t\t0.00",
        "2022-11-08\t1\t\t000004\t\t\t0.00",
        "2022-06-16\t42\t\t000003\t\t\t40.86",
    ]


def test_lookup_includes_parts_missing_from_rfq_or_all_tables(erp):
    profiles_df = profile.look_up_profiles(
        erp, ["a-100 ", "A-100", "o'x", "NOWHERE"], erp.rfq, NOON_LOOKBACK
    )
    assert collect_sorted_rows(
        profiles_df, "PartNumber", "CurrentRevision", "RFQQty", "RecentUnitPrice"
    ) == [
        ("A-100", "04", 100, Decimal("40.86")),
        ("NOWHERE", "05", 0, 0),
        ("O'X", "05", 0, 9),
    ]


def test_lookup_without_rfq_uses_defaults_and_honors_shorter_lookback(erp):
    row = profile.look_up_profiles(
        erp, ["A-100"], lookback=Lookback(NOON_LOOKBACK.as_of, years=4)
    ).first()
    assert (row.CurrentRevision, row.RFQQty, row.PotentialRevenue) == ("05", 0, 0)
    assert (len(row.AnnualRevenue), row.AvgAnnualRevenue) == (5, Decimal("751.82"))


def test_json_documents_match_flat_query_results(spark, odd_dir):
    nested_fields = defaultdict(lambda: ({}, [], {}))
    for part, revision, build_count, _ in sql_rows(
        history_sql.BUILDS_BY_REVISION, odd_dir
    ):
        nested_fields[part][0][revision] = build_count
    for part, _, order_date, quantity, order_no, _, price, _ in sorted(
        sql_rows(profile_sql.RECENT_SALES, odd_dir)
    ):
        sale = {
            "OrderDate": str(order_date),
            "Qty": quantity,
            "SONumber": order_no,
            "UnitPrice": price,
        }
        nested_fields[part][1].append(sale)
    for part, year, revenue in sql_rows(profile_sql.ANNUAL_REVENUE, odd_dir):
        nested_fields[part][2][str(year)] = revenue
    expected = {}
    for row in sql_rows(profile_sql.PART_SUMMARY, odd_dir):
        flat_fields = [
            str(value) if isinstance(value, date) else value for value in row
        ]
        expected[row[0]] = list(
            zip(
                PROFILE_FIELDS,
                [*flat_fields[:3], *nested_fields[row[0]], *flat_fields[3:]],
                strict=True,
            )
        )

    documents = profile_export.profile_documents_query(spark, odd_dir).collect()
    assert len(documents) == len(expected)
    for part, document in documents:
        assert list(json.loads(document, parse_float=Decimal).items()) == expected[part]


def test_export_supports_special_part_numbers_and_rerun_removes_stale_documents(
    spark, odd_dir, tmp_path
):
    export_dir = str(tmp_path / "new" / "export")
    with pytest.raises(InputError):
        profile_export.find_document(spark, export_dir, "NA")
    profiles_df = materialize(profile.part_profiles(Erp.from_folder(spark, odd_dir)))
    profile_export.write_documents(profiles_df, export_dir, documents_per_file=5)
    for part in ("o'x/2", '3/8"-HEX,ZN ', "ø18-hülse"):
        document = json.loads(profile_export.find_document(spark, export_dir, part))
        assert document["PartNumber"] == part.upper().rstrip()
    profile_export.write_documents(profiles_df.filter("PartNumber = 'NA'"), export_dir)
    assert profile_export.find_document(spark, export_dir, "O'X/2") is None
    assert collect_sorted_rows(
        profile_export.read_documents(spark, export_dir), "PartNumber"
    ) == [("NA",)]


@pytest.mark.parametrize(
    "build", [profile.part_profiles, profile.margin_metrics, profile.margin_profiles]
)
def test_plan_scans_each_table_once_and_limits_shuffles(at_scale, odd_dir, build):
    plan = final_plan(build(Erp.from_folder(at_scale, odd_dir)))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum("fenumber" in scan and "fpartno" in scan for scan in scans) == 1
    assert sum("flabact" in scan for scan in scans) == 1
    assert sum("fact_rel" in scan for scan in scans) == 1
    assert len(scans) == 7 and plan.count("Exchange") <= 10


def test_find_document_reads_one_file_of_bounded_size(at_scale, tmp_path):
    profiles_df = at_scale.range(300).selectExpr(
        "concat('P', id) AS PartNumber", "id AS TotalBuilds"
    )
    profile_export.write_documents(profiles_df, str(tmp_path), documents_per_file=20)
    exported_files = {
        path: path.read_text() for path in (tmp_path / "profiles").glob("*.txt")
    }
    assert (
        len(exported_files) >= 15
        and max(text.count("\n") for text in exported_files.values()) == 20
    )
    # Deliberately corrupt the other files so that reading any of them fails checksum verification.
    for path, text in exported_files.items():
        if '"P123"' not in text:
            path.write_text(text.swapcase())
    document = profile_export.find_document(at_scale, str(tmp_path), "p123")
    assert json.loads(document) == {"PartNumber": "P123", "TotalBuilds": 123}
    assert profile_export.find_document(at_scale, str(tmp_path), "Q") is None


def test_margin_document_contains_profile_and_margin_fields_in_order(spark, tmp_path):
    part = 'A/"1"'
    builder = ErpBuilder().request(part, quantity="3.9").request("0047").item(part)
    builder.job(part, 2, "2023-01-01").job(part, 4, "2023-02-01").job(
        part, 10, quantity=3
    )
    builder.job(part, None, "2025-01-01", status="RELEASED", revision="02")
    builder.sale(part, 4, 50, order_no="000100")
    builder.sale(part, 1, 0, ordered_at="2025-02-01", order_no="7")
    profile_export.write_documents(
        profile.margin_profiles(builder.erp(spark)), str(tmp_path)
    )
    known_part_doc, unknown_part_doc = (
        json.loads(profile_export.find_document(spark, str(tmp_path), part_number))
        for part_number in (part.lower(), "0047")
    )
    assert list(known_part_doc.items()) == [
        ("PartNumber", part),
        ("CurrentRevision", "01"),
        ("TotalBuilds", 4),
        ("BuildsByRevision", {"01": 3, "02": 1}),
        ("AvgCostAllRevs", 3.67),
        ("AvgCostCurrentRev", 3.666667),
        ("RecentUnitCost", 3.333333),
        (
            "RecentSalesOrders",
            [
                {"OrderDate": "2025-02-01", "Qty": 1, "SONumber": "7", "TotalValue": 0},
                {
                    "OrderDate": "2024-01-01",
                    "Qty": 4,
                    "SONumber": "000100",
                    "TotalValue": 50,
                },
            ],
        ),
        (
            "AnnualRevenue",
            {str(year): 50 * (year == 2024) for year in range(2020, 2026)},
        ),
        ("AvgAnnualRevenue", 8.33),
        ("RFQQty", 3),
        ("RecentTotalValue", 50),
        ("RecentSOQty", 4),
        ("RecentSODate", "2024-01-01"),
        ("RecentUnitPrice", 12.5),
        ("PotentialRevenue", 37.5),
        ("UnitMargin", 9.166667),
        ("TotalMargin", 27.500001),
        ("RiskByPotential", "Low"),
        ("RiskByAvgAnnual", "Low"),
    ]
    assert list(unknown_part_doc) == list(known_part_doc)
    assert (unknown_part_doc["RecentSalesOrders"], unknown_part_doc["UnitMargin"]) == (
        [],
        None,
    )
