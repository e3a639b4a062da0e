"""Tests for source mixing order against a sequential reference scheduler."""

import random
from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotewright.llm import schedule
from quotewright.llm.mixing import (
    compute_balanced_weights,
    mix_sources,
    compute_mixture_slots,
    assign_mix_positions,
)
from quotewright.llm.schedule import assign_edf_slots
from tests.comparison import collect_sorted_rows
from tests.llm.builders import make_documents, with_conflicting_columns


def reference_schedule(weights, num_slots):
    shares = [Fraction(weight, sum(weights)) for weight in weights]
    served = [0] * len(weights)
    for slot in range(num_slots):
        released = [
            n for n, share in enumerate(shares) if share and served[n] // share <= slot
        ]
        source = min(released, key=lambda n: ceil((served[n] + 1) / shares[n]))
        served[source] += 1
        assert all(
            abs(count - share * (slot + 1)) < 1 for count, share in zip(served, shares)
        )
        yield source


def schedule_in_one_task(weights, block_counts):
    """Return the slot for each (source, block), including one block past the end of each source."""
    period = sum(weights.values())
    keys = [
        (source, block)
        for source in weights
        for block in range(block_counts[source] + 1)
    ]
    releases = [block * period // weights[source] for source, block in keys]
    deadlines = [-(-(block + 1) * period // weights[source]) for source, block in keys]
    return dict(zip(keys, assign_edf_slots(releases, deadlines, keys), strict=True))


def make_corpus(spark, sizes):
    sources = Counter(sizes).elements()
    return make_documents(
        spark, ((n, None, source) for n, source in enumerate(sources))
    )


@given(st.lists(st.integers(0, 12), min_size=1, max_size=6).filter(any))
def test_repeated_period_matches_reference_schedule(weights):
    total = sum(weights)
    jobs = [
        (block * total // weight, ceil(Fraction((block + 1) * total, weight)), source)
        for source, weight in enumerate(weights)
        for block in range(weight)
    ]
    releases, deadlines, sources = zip(*jobs)
    source_by_slot = dict(zip(assign_edf_slots(releases, deadlines, sources), sources))
    period = [source_by_slot[slot] for slot in range(sum(weights))]
    assert period * 2 == list(reference_schedule(weights, 2 * len(period)))


def test_blocks_meet_deadlines_and_mixture_ends_when_a_source_is_exhausted(at_scale):
    weights = {"books": 3, "code": 2, "web": 6}
    docs = with_conflicting_columns(
        make_corpus(at_scale, {"books": 100, "code": 29, "web": 700})
    )
    rows = compute_mixture_slots(docs, weights, block_size=3).collect()
    order = [
        list(weights)[source]
        for source in reference_schedule(list(weights.values()), 450)
    ]
    assert (
        len({(row.slot, row.place) for row in rows})
        == len({row.doc_id for row in rows})
        == 829
    )
    end = [slot for slot, source in enumerate(order) if source == "code"][10]
    slots = schedule_in_one_task(weights, {"books": 34, "code": 10, "web": 234})
    assert [source for source, _ in sorted(slots, key=slots.get)[:end]] == order[:end]
    for row in rows:
        share = Fraction(weights[row.source], 11)
        assert row.slot == slots[row.source, row.block]
        assert floor(row.block / share) == row.release <= row.slot
        assert row.slot < row.deadline == ceil((row.block + 1) / share)
        assert row.in_mixture == (row.slot < end)
    assert {row.slot for row in rows if row.in_mixture} == set(range(end))


@pytest.mark.parametrize("stretches", [3, 37])
def test_partitioned_schedule_matches_sequential_schedule(spark, stretches):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", stretches)
    sizes = {
        f"s{n:02}": size
        for n, size in enumerate([1, 2, 3, 1, 7] * 5 + [150, 61, 29, 1])
    }
    names = list(sizes)
    order = [
        names[n] for n in reference_schedule(list(sizes.values()), sum(sizes.values()))
    ]
    slots = compute_mixture_slots(make_corpus(session, sizes), sizes, block_size=1)
    assert collect_sorted_rows(slots, "slot", "source") == list(enumerate(order))


@pytest.mark.parametrize(("tasks", "scale"), [(5, 10), (23, 10**3), (11, 10**18)])
def test_slots_match_single_task_schedule_at_any_weight_scale(spark, tasks, scale):
    session = spark.newSession()
    rng = random.Random(tasks)
    session.conf.set("spark.sql.shuffle.partitions", tasks)
    sizes = {f"s{n}": rng.choice([1, 2, 3, 9, 80]) for n in range(120)}
    weights = {
        name: rng.choice([scale, scale // 10, rng.randint(1, scale)]) for name in sizes
    }
    expected = schedule_in_one_task(weights, sizes)
    actual = collect_sorted_rows(
        compute_mixture_slots(make_corpus(session, sizes), weights, 1),
        "source",
        "block",
        "slot",
    )
    assert actual == sorted(
        (*key, slot) for key, slot in expected.items() if key[1] < sizes[key[0]]
    )


def test_blocks_per_task_stay_bounded_with_100k_sources(spark, monkeypatch):
    original_slots = schedule._slots

    def assign_slots_with_limit(blocks, releases):
        if len(blocks) > 50_000:
            raise OverflowError(f"One task got {len(blocks)} blocks")
        return original_slots(blocks, releases)

    monkeypatch.setattr(schedule, "_slots", assign_slots_with_limit)
    docs = spark.range(150_000).selectExpr(
        "id doc_id", "'' text", "string(id % 100000) source"
    )
    slots = compute_mixture_slots(
        docs, compute_balanced_weights(docs, block_size=1), block_size=1
    )
    on_time = slots.filter("release <= slot AND slot < deadline AND in_mixture")
    assert on_time.select("slot").distinct().count() == 150_000


def test_tiny_sources_are_weighted_individually_and_fully_included(at_scale):
    docs = make_corpus(
        at_scale, {"huge": 1600, None: 4} | {f"tiny {n}": 4 for n in range(1199)}
    )
    rows = compute_mixture_slots(docs, compute_balanced_weights(docs)).collect()
    tiny = [row for row in rows if row.source != "huge"]
    assert len(tiny) == 4800 and all(row.in_mixture for row in tiny)
    assert {(row.block, row.release) for row in tiny} == {(0, 0)}
    assert (
        len({(row.source, row.slot) for row in tiny})
        == len({row.slot for row in tiny})
        == 1200
    )
    assert all(row.target_weight == pytest.approx(1 / 1220, rel=0.001) for row in tiny)
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_large_sources_are_downweighted_and_tiny_sources_are_not_merged(spark):
    sizes = {"huge": 3600, "usual": 400, None: 398, "tiny": 1, "speck": 1}
    weights = dict(compute_balanced_weights(make_corpus(spark, sizes)).collect())
    assert weights == {"huge": 300, "usual": 100, None: 100, "tiny": 1, "speck": 1}


def test_sources_below_one_ten_thousandth_keep_their_exact_share(spark):
    source = "CASE WHEN id < 200000 THEN string(id % 4) WHEN id < 200015 THEN 'rare' END AS source"
    docs = spark.range(200_016).selectExpr("id AS doc_id", "'' AS text", source)
    slots = compute_mixture_slots(docs, compute_balanced_weights(docs))
    rows = slots.filter("doc_id >= 200000").collect()
    assert len(rows) == 16 and all(row.in_mixture for row in rows)
    for row in rows:
        share = Fraction(4 if row.source else 1, 50_005)
        assert row.target_weight == float(share)
        assert floor(row.block / share) == row.release <= row.slot
        assert row.slot < row.deadline == ceil((row.block + 1) / share)
    assert (
        slots.filter("in_mixture").select("slot", "place").distinct().count() == 200_016
    )


def test_mixes_edge_case_rows_in_order_and_preserves_schema(spark):
    rows = [
        (1, "x" * 10**6, "a"),
        (1, "x" * 10**6, "a"),
        (None, "", None),
        (3, None, "other"),
    ]
    docs = with_conflicting_columns(make_documents(spark, [*rows, (4, "t", "muted")]))
    weights = {"a": 1, "muted": 0, "absent": 5, None: 1}
    slots = compute_mixture_slots(docs, weights, block_size=1)
    assert collect_sorted_rows(
        slots.filter("source IN ('a', 'muted')"), "doc_id", "slot", "in_mixture"
    ) == [
        (1, 0, True),
        (1, 2, True),
        (4, None, False),
    ]
    mixed = mix_sources(docs, weights, block_size=1)
    ids = [row.doc_id for row in mixed.collect()]
    assert (
        mixed.dtypes == docs.dtypes
        and ids[::2] == [1, 1]
        and set(ids[1::2]) == {None, 3}
    )


def test_rows_with_null_ids_respect_source_weights(spark):
    sources = ["a"] * 30 + ["b"] * 3 + ["muted"] * 5
    docs = make_documents(spark, [(None, "same", source) for source in sources])
    conflicting_df = docs.selectExpr("*", "'own' AS mix_position")
    result = assign_mix_positions(
        conflicting_df, {"a": 2, "b": 1, "muted": 0}, block_size=1
    )
    assert collect_sorted_rows(result, "mix_position", "source") == list(
        enumerate("aabaabaabaa")
    )


def test_empty_input_returns_no_rows_and_negative_weight_raises(spark):
    empty_df = make_documents(spark, [])
    assert mix_sources(empty_df, compute_balanced_weights(empty_df)).collect() == []
    with pytest.raises(ValueError, match="negative"):
        compute_mixture_slots(empty_df, {"a": -1})
