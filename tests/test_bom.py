"""Hand-computed test cases for BOM explosion and requirements netting."""

import pytest

from quotewright import Erp
from quotewright.jobs.bom_report import BOM_COST_ORDER, write_explosion
from quotewright.plans import bom_explosion, bom_sql, bom_structure, lead_time
from quotewright.plans.bom_graph import fetch_descendant_rows
from quotewright.plans.requests import part_keys_from_numbers
from tests import brute_force
from tests.builders import ErpBuilder
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_folder,
    collect_sorted_rows,
    working_tables,
)


def make_diamond_bom() -> ErpBuilder:
    """Build a BOM where R uses A and the purchased part B, both use C, and C uses D."""
    builder = (
        ErpBuilder().request("R").item("A").item("B", purchased="Y").item("C").item("D")
    )
    return (
        builder.uses("R", "A", 2)
        .uses("R", "B")
        .uses("A", "C", 3)
        .uses("B", "C", 5)
        .uses("C", "D", 4)
    )


def with_chain(builder: ErpBuilder, prefix: str, edge_count: int) -> ErpBuilder:
    """Add the parts ``{prefix}0``, ``{prefix}1`` and so on, each the parent of the next."""
    for level in range(edge_count):
        builder.uses(f"{prefix}{level}", f"{prefix}{level + 1}")
    return builder


def test_excludes_purchased_assembly_but_keeps_its_manufactured_components(
    spark, tmp_path
):
    explosion = bom_explosion.bom_cost(make_diamond_bom().item("R").erp(spark))
    write_explosion(explosion, str(tmp_path), BOM_COST_ORDER, "csv")
    assert read_csv_folder(tmp_path / "rejected") == []
    rows = read_csv_folder(tmp_path / "components")
    assert [
        (r["bomlvl"], r["fparent"], r["fcomponent"], float(r["fqty"])) for r in rows
    ] == [
        ("0", "R - ", "R", 1),
        ("1", "R - ", "A", 2),
        ("2", "A - ", "C", 3),
        ("2", "B - ", "C", 5),
        ("3", "C - ", "D", 4),
    ]


def test_emits_edge_once_per_level_and_omits_root_missing_from_item_master(spark):
    result_df = bom_explosion.bom_cost(
        make_diamond_bom().uses("R", "C").erp(spark)
    ).rows
    assert collect_sorted_rows(result_df, "fcomponent", "bomlvl") == [
        ("A", 1),
        ("C", 1),
        ("C", 2),
        ("C", 2),
        ("D", 2),
        ("D", 3),
    ]


def test_rejects_invalid_roots_and_explodes_valid_roots(spark):
    erp = (
        make_diamond_bom()
        .uses("X", "Y")
        .uses("Y", "Z")
        .uses("Z", "Y")
        .uses("Z", "D")
        .erp(spark)
    )
    roots = spark.createDataFrame(
        [(p, "01 ") for p in "rax"], "part_number string, revision string"
    )
    explosion = bom_explosion.explode_bom(erp, roots, max_levels=2)
    assert collect_sorted_rows(explosion.rejected) == [
        ("R", "01", "TOO_DEEP"),
        ("X", "01", "CYCLE"),
    ]
    assert collect_sorted_rows(explosion.rows, "root_part", "component") == [
        ("A", "A"),
        ("A", "C"),
        ("A", "D"),
    ]


@pytest.mark.alone
def test_unreachable_deep_chain_adds_no_passes(spark):
    def count_passes(builder):
        with working_tables() as materialized:
            bom_explosion.bom_cost(builder.erp(spark))
        return len(materialized)

    assert (
        count_passes(with_chain(make_diamond_bom(), "X", 40))
        == count_passes(make_diamond_bom())
        == 2
    )


@pytest.mark.alone
def test_rejects_roots_reaching_cycle_before_traversing_shared_subassembly(spark):
    builder = make_diamond_bom().uses("LOOP", "LOOP")
    for n in range(1000):
        builder.request(f"TOP{n}").uses(f"TOP{n}", "KIT")
        builder.uses("KIT", f"SUB{n}").uses(f"SUB{n}", "LOOP")
    with working_tables() as materialized:
        explosion = bom_explosion.explode_bom(builder.erp(spark))
    assert (explosion.rejected.count(), explosion.rows.count()) == (1000, 6)
    assert max(table.count() for table in materialized) < 2 * len(
        builder.tables["inboms"]
    )


def test_explodes_100_levels_and_rejects_101_as_too_deep(spark):
    builder = with_chain(
        ErpBuilder().request("S0").request("S1").uses("S0", "S101"), "S", 101
    )
    explosion = bom_explosion.explode_bom(builder.erp(spark))
    assert collect_sorted_rows(explosion.rejected) == [("S0", "01", "TOO_DEEP")]
    assert collect_sorted_rows(explosion.rows, "root_part", "level") == [
        ("S1", n) for n in range(101)
    ]


def test_depth_and_cycle_checks_combine_draft_and_existing_boms(spark):
    builder = with_chain(ErpBuilder(), "S", 99)
    drafts = ErpBuilder().uses("deep", "FULL").uses("FULL", "s0 ").uses("DEEP", "S99")
    drafts.uses("SELF", "SELF").uses("BOTH", "DEEP").uses("BOTH", "SELF")
    drafts.uses("UNASKED", "UNASKED").uses("NEW", "NEW")
    builder.tables["draft_boms"] = drafts.tables["inboms"]
    builder.tables["draft_boms"][-1]["component_rev"] = "00"
    for part in ("DEEP", "FULL", "SELF", "BOTH", "NEW", "LOOSE"):
        builder.request(part).request(part, None)
    assert collect_sorted_rows(
        bom_explosion.rejected_roots(builder.erp(spark)), "root_part", "reason"
    ) == [
        ("BOTH", "CYCLE"),
        ("DEEP", "TOO_DEEP"),
        ("SELF", "CYCLE"),
    ]


def test_lead_time_follows_critical_path(spark):
    builder = (
        make_diamond_bom()
        .request("D")
        .request("X")
        .request("NEW")
        .uses("X", "X")
        .uses("X", "D")
    )
    for part, days in (("R", 1), ("R", 2), ("A", 4), ("B", 4), ("D", 10), ("X", 3)):
        builder.job(
            part,
            1,
            "2024-01-01 23:00",
            due_at=f"2024-01-{1 + days:02d}",
            revision="ANY",
        )
    builder.job("D", 1, due_at="2023-12-31").job("D", 1).job(
        "D", 1, "2020-06-30", due_at="2024-01-01"
    )
    assert collect_sorted_rows(
        lead_time.lead_times(builder.erp(spark)).drop("revision", "critical_rev")
    ) == [
        ("D", 10, 10, None),
        ("NEW", None, 0, None),
        ("R", 2, 16, "A"),
        ("X", 3, None, None),
    ]


def test_small_root_set_is_exploded_from_descendant_rows_only(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(bom_explosion, "is_short_list", lambda keys, rows: True)
    erp = Erp.from_folder(spark, odd_dir)
    roots = erp.rfq.filter("part_number BETWEEN 'P-00' AND 'P-09'")
    descendants = fetch_descendant_rows(
        erp, roots.select("part_number", "revision").distinct()
    )
    assert 0 < descendants.count() < erp.bom.count()
    expected_sql = (
        f"FROM ({bom_sql.BOM_COST}) WHERE root_part BETWEEN 'P-00' AND 'P-09'"
    )
    explosion = bom_explosion.bom_cost(erp, roots)
    assert assert_matches_sql(explosion.rows, expected_sql, odd_dir) > 0
    assert explosion.rejected.count() > 0


def test_netting_consumes_stock_once_and_propagates_only_shortfall(spark):
    builder = (
        ErpBuilder()
        .request("R", quantity=10)
        .request("C", quantity=1)
        .request("LOOSE", quantity=4)
    )
    builder.uses("R", "A", 2).uses("R", "C", 1).uses("A", "C", 3).uses("C", "D", "0.5")
    builder.item("R", on_hand=4).item("A", on_hand=2).item("C", on_hand=7).item(
        "D", on_hand=-9
    )
    builder.item("LOOSE", on_hand=9).request("LOOP").uses("LOOP", "LOOP").uses(
        "LOOP", "D"
    )
    explosion = bom_explosion.net_requirements(builder.erp(spark))
    assert collect_sorted_rows(explosion.rows.drop("revision")) == [
        ("A", 0, 2, 12, 10),
        ("C", 1, 7, 37, 30),
        ("D", 0, 0, 15, 15),
        ("LOOSE", 4, 9, 4, 0),
        ("R", 10, 4, 10, 6),
    ]
    assert collect_sorted_rows(explosion.rejected) == [("LOOP", "01", "CYCLE")]


def test_costs_roll_up_from_purchased_and_leaf_items(spark):
    builder = (
        ErpBuilder()
        .uses("R", "A", 2)
        .uses("R", "A", 2)
        .uses("R", "A", 1)
        .uses("R", "C", None)
    )
    builder.uses("A", "A").uses("GAP", "R").uses("LOOP", "LOOP").item(
        "C", standard_cost=99
    )
    builder.item("R", unit_labor=1, unit_overhead=2, standard_cost=20).item(
        "GAP", unit_labor=4
    )
    builder.item("A", purchased="y", standard_cost=5).item(
        "A", facility="East", standard_cost=50
    )
    assert collect_sorted_rows(
        bom_explosion.cost_rollup(builder.erp(spark)).drop("revision")
    ) == [
        ("A", 5, 5, "OK"),
        ("C", 99, 99, "OK"),
        ("GAP", None, 22, "INCOMPLETE"),
        ("R", 20, 18, "OK"),
        ("LOOP", None, None, "CYCLE"),
    ]


def test_compares_each_revision_with_previous_revision(spark):
    builder = ErpBuilder().uses("ONCE", "X")
    for revision, components in (
        ("01", [("SAME", "01", 3), ("MORE", "01", None), ("MOVED", "01", 1)]),
        (
            "1",
            [
                ("same", "01", 1),
                ("SAME", "01", 2),
                ("MORE", "01", 4),
                ("MOVED", "02", 1),
            ],
        ),
    ):
        for component, component_rev, quantity in components:
            builder.uses("R", component, quantity)
            builder.tables["inboms"][-1].update(
                parent_rev=revision, component_rev=component_rev
            )
    assert collect_sorted_rows(
        bom_structure.revision_differences(builder.erp(spark))
    ) == [
        ("R", "01", "1", "MORE", "01", "QUANTITY", 0, 4),
        ("R", "01", "1", "MOVED", "01", "REMOVED", 1, None),
        ("R", "01", "1", "MOVED", "02", "ADDED", None, 1),
    ]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_net_requirements_match_recursive_reference(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = brute_force.net_requirements(folder)
    assert len(expected) > 20
    assert_same_rows(
        bom_explosion.net_requirements_query(spark, folder).collect(), expected
    )


@pytest.mark.alone
def test_wide_kit_demand_is_not_rewritten_at_every_level_of_deep_chain(spark):
    stages = [f"S{n:02d}" for n in range(23)]
    kit = [f"K{n}" for n in range(400)]
    builder = ErpBuilder().uses("TOP", "S00").uses("S00", "S15").item("S10", on_hand=2)
    for stage, next_stage in zip(stages, stages[1:]):
        builder.uses(stage, next_stage)
    for stage in stages[::4]:
        builder.uses(stage, "BOLT")
    for part in kit:
        builder.uses("TOP", part, 2)
    part_keys = part_keys_from_numbers(spark, ["TOP", "BOLT"])
    rfq = part_keys.selectExpr(
        "*", "xxhash64(part_number) line_no", "'01' revision", "5 quantity"
    )
    with working_tables() as materialized:
        result_df = bom_explosion.net_requirements(
            builder.erp(spark).with_tables(rfq=rfq)
        ).rows
    expected = dict(zip(stages, [5] * 10 + [3] * 5 + [8] * 8, strict=True))
    expected |= dict.fromkeys(kit, 10) | {"TOP": 5, "BOLT": 5 + 3 * 5 + 3 + 2 * 8}
    assert collect_sorted_rows(result_df, "part_number", "net_qty") == sorted(
        expected.items()
    )
    assert collect_sorted_rows(result_df.filter("direct_qty = 5"), "part_number") == [
        ("BOLT",),
        ("TOP",),
    ]
    rows_written = sum(
        table.count() for table in materialized if "turn" in table.columns
    )
    assert len(kit) < rows_written < 12 * len(kit)
