"""Test prior quote matching, cost escalation and table diffs with examples and brute-force references."""

import math
import random
from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pytest

from quotewright import Erp
from quotewright.jobs import cost_escalation, job_extracts
from quotewright.operators import earlier_sets
from quotewright.operators.differences import apply_changes, diff_tables
from quotewright.plans import facts_sql
from quotewright.plans.prior_quotes import prior_quotes
from quotewright.sources.scratch import materialize
from tests import odd_tables
from tests.brute_force import jaccard
from tests.builders import ErpBuilder, write_folder
from tests.comparison import (
    assert_same_rows,
    collect_sorted_rows,
    shuffled_bytes,
    sql_rows,
)


def make_set_members(spark, sets):
    """Build one row per set member, with descending set IDs and a time that increases every three sets."""
    rows = [
        {"id": -n, "time": n // 3, "member": m}
        for n, members in enumerate(sets)
        for m in members
    ]
    return materialize(spark.createDataFrame(pa.Table.from_pylist(rows)))


def test_prior_quotes_returns_latest_of_most_similar_quotes(spark):
    builder = ErpBuilder()
    for quote_no, day, parts in [
        (9, 1, "ABC"),
        (1, 2, "ABD"),
        (2, 2, ["a ", "B", "B", None]),
        (3, 3, [" "]),
        (4, 4, "ABCXYZ"),
        (5, 5, "CDE"),
    ]:
        for part in parts:
            builder.request(part, quote_no=quote_no, received_at=f"2025-01-0{day}")
    builder.request(None, quote_no=9, received_at="2025-02-01")
    assert collect_sorted_rows(prior_quotes(builder.erp(spark))) == [
        (1, 3, 9, 2, 1, 1),
        (2, 2, 1, 2, 0, 1),
        (3, 0, None, None, None, None),
        (4, 6, 9, 3, 3, 0),
        (5, 3, None, None, None, None),
        (9, 3, None, None, None, None),
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_most_similar_prior_matches_all_pairs_comparison(at_scale, threshold):
    rng = random.Random(2)
    sizes = (rng.choice([1, 2, 3, 5, 8, 60]) for _ in range(500))
    sets = [
        frozenset(int(rng.paretovariate(0.5)) for _ in range(size)) for size in sizes
    ]
    sorted_sets = sorted((n // 3, -n, members) for n, members in enumerate(sets))
    expected = []
    for i, (_, set_id, members) in enumerate(sorted_sets[1:], 1):
        _, prior_id, prior = max(
            reversed(sorted_sets[:i]), key=lambda other: jaccard(members, other[2])
        )
        if jaccard(members, prior) >= threshold:
            expected.append(
                (set_id, len(members), prior_id, len(prior), len(members & prior))
            )
    result_df = earlier_sets.find_most_similar_prior(
        make_set_members(at_scale, sets), threshold
    )
    assert_same_rows(result_df.collect(), expected)


def test_frequent_members_and_duplicate_sets_generate_few_candidate_pairs(spark):
    set_factories = [
        lambda n: {0},
        lambda n: {0, n},
        lambda n: {0, 1, n},
        lambda n: {0, 1, 2, 3},
    ]
    members_df = make_set_members(
        spark, [set_factories[n % 4](n) for n in range(10, 8010)]
    )
    pairs_df = earlier_sets._generate_candidate_pairs(
        earlier_sets._build_prefix_index(members_df, 0.5), 0.5
    )
    assert 6000 < pairs_df.count() < 3 * 8000


def test_cost_escalation_chains_quarters_linked_by_repeat_builds(spark, tmp_path):
    builder = (
        ErpBuilder().request("OLD").request("now ").request("ALONE").request("NEVER")
    )
    builder.job("OLD", 5, "2020-01-05").job(
        "OLD", 50, "2020-03-31", job_no="LAST", revision="B"
    )
    builder.job("X", 100, "2020-02-01").job("X", 200, "2023-05-01").job(
        "ALONE", 7, "2018-01-01"
    )
    builder.job("NOW", 10, "2023-06-01").job("NOW", 15, "2025-06-30", job_no="NEW")
    builder.job("NOW", 99, "2025-07-01").job("NOW", 0, "2025-06-30").job(
        "OLD", 1, status="OPEN"
    )
    result_df = cost_escalation.write_escalation(builder.erp(spark), str(tmp_path))
    assert_same_rows(
        result_df.select(
            "part_number", "last_cost", "escalation", "current_cost"
        ).collect(),
        [("ALONE", 7, None, None), ("NOW", 15, 1.0, 15.0), ("OLD", 50, 3.0, 150.0)],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarters")).collect(),
        [
            (date(2018, 1, 1), 1, None),
            (date(2020, 1, 1), 3, 3.0),
            (date(2023, 4, 1), 2, 1.5),
            (date(2025, 4, 1), 1, 1.0),
        ],
    )
    unescalated_df = cost_escalation.compute_escalation(
        builder.erp(spark), as_of=datetime(2025, 4, 1)
    ).parts
    assert collect_sorted_rows(unescalated_df, "last_cost", "escalation") == [
        (7, None),
        (10, None),
        (50, None),
    ]


def test_cost_escalation_matches_part_and_quarter_regression(at_scale, odd_dir):
    jobs = sql_rows(
        f"""SELECT part_number, fact_rel, fjobno, unit_cost, year(fact_rel) * 4 + quarter(fact_rel)
        FROM {facts_sql.COSTED_JOBS} WHERE unit_cost > 0 AND fact_rel < TIMESTAMP '2025-07-01'""",
        odd_dir,
    )
    levels = list({level for job in jobs for level in (job[0], job[4])})
    design_matrix = np.array(
        [[level in (job[0], job[4]) for level in levels] for job in jobs], float
    )
    coefficients = dict(
        zip(
            levels,
            np.linalg.lstsq(design_matrix, [math.log(job[3]) for job in jobs])[0],
        )
    )
    jobs_by_part = defaultdict(list)
    for part, *job in jobs:
        jobs_by_part[part].append(job)
    expected = []
    for (part,) in sql_rows(f"FROM {facts_sql.REQUESTED}", odd_dir):
        if part in jobs_by_part:
            released_at, job_no, cost, quarter = max(jobs_by_part[part])
            factor = math.exp(coefficients[2025 * 4 + 2] - coefficients[quarter])
            expected.append(
                (part, job_no, released_at, cost, factor, float(cost) * factor)
            )
    assert len(expected) > 20
    assert_same_rows(
        cost_escalation.escalated_costs_query(at_scale, odd_dir).collect(), expected
    )


def test_extract_diff_detects_changes_after_normalization(spark, tmp_path):
    old_builder = ErpBuilder().job("a", 1, job_no="SAME").job("A", 1, job_no="GONE")
    old_builder.job("A", 0, job_no="EDIT", customer_no="c", revision=None)
    new_builder = (
        ErpBuilder()
        .job("A ", 1, job_no="SAME", status="closed")
        .job(None, None, job_no="NEW")
    )
    new_builder.job("A", None, job_no="EDIT", customer_no="C", revision="")
    for label, builder in (("old", old_builder), ("new", new_builder)):
        job_extracts.store_extract(
            job_extracts.build_job_extract(builder.erp(spark)), str(tmp_path), label
        )
    changes_df = job_extracts.write_changes(spark, str(tmp_path), "old", "new")
    assert collect_sorted_rows(
        changes_df, "fjobno", "op", "changed_columns", "fstatus"
    ) == [
        ("EDIT", "U", "fcus_id,flabact,fpartrev", "CLOSED"),
        ("GONE", "D", None, None),
        ("NEW", "I", None, "CLOSED"),
    ]


def test_applying_diff_reproduces_new_table(at_scale, odd_dir, tmp_path):
    folders = odd_dir, write_folder(tmp_path, odd_tables.generate_tables(seed=2))
    old_df, new_df = (
        job_extracts.build_job_extract(Erp.from_folder(at_scale, folder))
        for folder in folders
    )
    old_df = old_df.filter("hash(fjobno) % 9 <> 0")
    new_df = new_df.filter("hash(fjobno) % 7 <> 0")
    changes_df = materialize(diff_tables(old_df, new_df, "fjobno"))
    assert collect_sorted_rows(changes_df.select("op").distinct()) == [
        ("D",),
        ("I",),
        ("U",),
    ]
    assert collect_sorted_rows(
        apply_changes(old_df, changes_df, "fjobno")
    ) == collect_sorted_rows(new_df)


@pytest.mark.alone
def test_diff_does_not_shuffle_payload_of_unchanged_rows(at_scale):
    num_rows, changes = 20_000, []
    text_exprs = [f"sha2(string(id * 4 + {n}), 512) AS text{n}" for n in range(4)]
    old_df, new_df = (
        at_scale.range(num_rows).selectExpr(
            "id", f"{figure_expr} AS figure", *text_exprs
        )
        for figure_expr in ("0", "int(id = 7)")
    )
    shuffle_size = shuffled_bytes(
        at_scale, lambda: changes.extend(diff_tables(old_df, new_df, "id").collect())
    )
    assert [row[:3] for row in changes] == [(7, "U", "figure")]
    assert shuffle_size < 2 * num_rows * 50


def test_diff_detects_changes_despite_hash_collisions(at_scale):
    def make_df(*rows):
        return at_scale.sql(f"VALUES {', '.join(rows)} AS rows(id, a, b, list, amount)")

    old_df = make_df(
        "(1, 5, NULL, array(1, NULL), 0.0)",
        "(2, 5, NULL, array(1, NULL), 0.0)",
        "(3, 5, NULL, array(1, NULL), 1.0)",
        "(4, 5, NULL, array(1, NULL), 1.0)",
        "(NULL, 5, 5, NULL, NULL)",
    )
    new_df = make_df(
        "(1, NULL, 5, array(1, NULL), 0.00)",
        "(2, 5, NULL, array(NULL, 1), 0.00)",
        "(3, 5, NULL, array(1, NULL), 0.10)",
        "(4, 5, NULL, array(1, NULL), 1.00)",
        "(NULL, 5, 5, NULL, NULL)",
    )
    assert collect_sorted_rows(
        diff_tables(old_df, new_df, "id"), "id", "op", "changed_columns"
    ) == [
        (None, "D", None),
        (None, "I", None),
        (1, "U", "a,b"),
        (2, "U", "list"),
        (3, "U", "amount"),
    ]
