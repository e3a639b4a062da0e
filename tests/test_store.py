"""Tests for atomic multi-table commits and merges in the table store."""

import json
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from quotewright.errors import OutputError
from quotewright.operators import merges
from quotewright.operators.key_filter import KeyBloomFilter
from quotewright.sources.literals import literal_dataframe
from quotewright.sources.store import (
    KEPT_VERSIONS_SETTING,
    MERGED_FOLDERS,
    PARTITION_BYTES_SETTING,
    PARTITIONS_SETTING,
    Store,
    Table,
)
from tests.comparison import collect_sorted_rows, shuffled_bytes

SCHEMA = "name string, figure bigint"
TABLES = {"keyed": Table(SCHEMA, key=("name",), together="name"), "log": Table(SCHEMA)}


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path), TABLES)


@pytest.fixture
def rows(spark):
    return lambda **values: literal_dataframe(spark, list(values.items()), SCHEMA)


def make_configured_session(spark, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session


def make_numbered_rows(spark, start, stop, figure="xxhash64(id)"):
    return spark.range(start, stop).selectExpr(
        "string(id) AS name", f"{figure} AS figure"
    )


def get_input_file_sizes(df):
    return {uri: Path(urlparse(uri).path).stat().st_size for uri in df.inputFiles()}


def test_failed_commit_rolls_back_all_tables(reopen, rows):
    store = reopen()
    with store.commit(run=1):
        store.replace("keyed", rows(a=1))
    with pytest.raises(KeyboardInterrupt), store.commit(run=2):
        merges.upsert(store, "keyed", rows(a=2))
        store.append("log", rows(b=2))
        raise KeyboardInterrupt
    for reader in (store, reopen()):
        assert (
            collect_sorted_rows(reader.read("keyed")),
            reader.read("log").count(),
        ) == ([("a", 1)], 0)
        assert reader.notes == {"run": 1}


def test_upserts_and_deletes_leave_earlier_versions_readable(reopen, rows):
    batches = [
        ({"a": 1, "b": 1}, {}),
        ({"c": 2}, {"a": 0}),
        ({"a": 3, "c": 3}, {"b": 0}),
    ]
    batches += [({"d": 4}, {"c": 0}), ({"b": 5}, {"never": 0})]
    expected, versions = {}, []
    for upserts, deletes in batches:
        store = reopen()
        with store.commit():
            keys = rows(**upserts, **deletes).select("name")
            merges.replace_rows(store, "keyed", keys, rows(**upserts))
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletes
        }
        versions.append((reopen().read("keyed"), sorted(expected.items())))
    assert all(
        collect_sorted_rows(df) == expected_rows for df, expected_rows in versions
    )


def test_single_key_batch_does_not_read_or_rewrite_other_partitions(reopen, rows):
    store = reopen()
    with store.commit():
        store.replace("keyed", rows(**{f"k{n}": n for n in range(60)}))
    target_partitions = store.partitions_of("keyed", rows(k7=0))
    other_files = set(store.read("keyed").inputFiles()) - set(
        store.read("keyed", target_partitions).inputFiles()
    )
    assert len(target_partitions) == 1 and other_files
    original_contents = {
        path: path.read_bytes()
        for path in (Path(urlparse(uri).path) for uri in other_files)
    }
    # Deliberately corrupt these files so that any attempt to read them fails.
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    with store.commit():
        merges.upsert_latest(store, "keyed", rows(k7=70), ["figure"])
        merges.accumulate(store, "keyed", rows(k7=7))
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert other_files < set(reopen().read("keyed").inputFiles())
    assert dict(collect_sorted_rows(reopen().read("keyed"))) == {
        f"k{n}": n for n in range(60)
    } | {"k7": 77}


def test_upsert_latest_applies_only_newer_rows_and_returns_replaced_values(
    reopen, rows
):
    store = reopen()
    with store.commit():
        merges.upsert_latest(
            store, "keyed", rows(late=5, same=5, newer=5, unset=None), ["figure"]
        )
    with store.commit():
        updates_df = rows(late=4, same=5, newer=7, unset=0, fresh=1).union(
            rows(newer=6)
        )
        applied_df = merges.upsert_latest(store, "keyed", updates_df, ["figure"])
    assert collect_sorted_rows(applied_df, "name", "figure", "replaced") == [
        ("fresh", 1, None),
        ("newer", 7, ("newer", 5)),
        ("unset", 0, ("unset", None)),
    ]
    assert dict(collect_sorted_rows(store.read("keyed"))) == {
        "late": 5,
        "same": 5,
        "newer": 7,
        "unset": 0,
        "fresh": 1,
    }


def test_commit_reads_and_overwrites_its_own_writes(reopen, rows):
    store = reopen()
    with store.commit():
        for _ in range(4):
            merges.accumulate(store, "keyed", rows(a=1))
    assert collect_sorted_rows(reopen().read("keyed")) == [("a", 4)]


def test_second_concurrent_writer_fails(reopen, rows):
    first_writer, second_writer = reopen(), reopen()
    with first_writer.commit():
        first_writer.append("log", rows(first=1))
    with pytest.raises(OutputError), second_writer.commit():
        second_writer.append("log", rows(second=1))
    assert collect_sorted_rows(reopen().read("log")) == [("first", 1)]


def test_replaced_partitions_are_reported_as_unused(reopen, rows):
    store = reopen()
    for value, names in ((1, "abcdef"), (2, "a")):
        with store.commit():
            store.append("log", rows(a=value))
            merges.upsert(store, "keyed", rows(**dict.fromkeys(names, value)))
            assert reopen().unused_folders() == []
    assert collect_sorted_rows(store.read("log")) == [("a", 1), ("a", 2)]
    (unused_folder,) = store.unused_folders()
    assert not any(unused_folder in path for path in store.read("keyed").inputFiles())
    assert store.read("keyed").count() == 6


def test_pinned_cutoff_persists_across_runs(reopen):
    initial_cutoff = datetime(2020, 7, 1)
    store = reopen()
    with store.commit():
        assert store.pin("since", initial_cutoff) == initial_cutoff
    assert reopen().pin("since", datetime(2021, 1, 1)) == initial_cutoff


def test_write_outside_commit_raises(reopen, rows):
    with pytest.raises(RuntimeError, match="commit"):
        reopen().append("log", rows(a=1))


def test_bytes_written_by_small_upsert_do_not_grow_with_table_size(spark, tmp_path):
    session = make_configured_session(
        spark, {PARTITIONS_SETTING: 1, PARTITION_BYTES_SETTING: 50_000}
    )
    for row_count in (40_000, 320_000):
        store = Store(session, str(tmp_path / str(row_count)), TABLES)
        with store.commit():
            sizes_before = get_input_file_sizes(
                store.replace("keyed", make_numbered_rows(session, 0, row_count))
            )
        assert (
            store.unused_folders() == [] and sum(sizes_before.values()) > 10 * row_count
        )
        with store.commit():
            merges.upsert(
                store, "keyed", make_numbered_rows(session, 0, 5, figure="0L")
            )
        sizes_after = get_input_file_sizes(store.read("keyed"))
        assert (
            0
            < sum(sizes_after[uri] for uri in sizes_after.keys() - sizes_before.keys())
            < 5 * 55_000
        )
        counts = store.read("keyed").selectExpr("count(*)", "count_if(figure = 0)")
        assert collect_sorted_rows(counts) == [(row_count, 5)]


@pytest.mark.alone
def test_upsert_touching_all_partitions_does_not_shuffle_stored_rows(spark, tmp_path):
    session = make_configured_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    store = Store(session, str(tmp_path), TABLES)
    row_count = 200_000
    with store.commit():
        table_bytes = sum(
            get_input_file_sizes(
                store.replace("keyed", make_numbered_rows(session, 0, row_count))
            ).values()
        )
    batch_df = make_numbered_rows(session, -100, 400, figure=str(2**63 - 1))
    with store.commit():
        shuffle_size = shuffled_bytes(
            spark, lambda: merges.upsert_latest(store, "keyed", batch_df, ["figure"])
        )
    assert shuffle_size < table_bytes / 5
    expected_df = batch_df.union(make_numbered_rows(session, 400, row_count))
    assert store.read("keyed").count() == row_count + 100
    assert expected_df.exceptAll(store.read("keyed")).isEmpty()


def test_repeated_upserts_keep_file_count_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merges, "MAX_PARTITION_FILES", 2)
    session = make_configured_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, PARTITIONS_SETTING: 2}
    )
    store = Store(session, str(tmp_path), TABLES)
    for start in range(0, 100, 20):
        with store.commit():
            merges.upsert(
                store, "keyed", make_numbered_rows(session, start, start + 20)
            )
        assert len(store.read("keyed").inputFiles()) <= 2 * 3
    assert collect_sorted_rows(store.read("keyed")) == collect_sorted_rows(
        make_numbered_rows(session, 0, 100)
    )


def test_bloom_filter_has_no_false_negatives_and_drops_no_rows(spark):
    df = spark.range(100_000).selectExpr(
        "nullif(id, 0) AS number", "string(id % 7) AS kind"
    )
    is_member = "coalesce(number, 0) % 10 = 0"
    bloom_filter = KeyBloomFilter(
        df.filter(is_member).selectExpr("kind", "int(number) AS number")
    )
    candidates_df = bloom_filter.candidates(df)
    unmatched_df = bloom_filter.others(df)
    assert (
        candidates_df.filter(is_member).count() == 10_000
        and unmatched_df.filter(is_member).isEmpty()
    )
    assert 100_000 - unmatched_df.count() == candidates_df.count() < 10_100


def test_existing_partitions_are_read_and_split_after_partition_count_doubles(
    spark, tmp_path
):
    session = make_configured_session(spark, {PARTITIONS_SETTING: 3})
    store = Store(session, str(tmp_path), TABLES)
    with store.commit():
        store.replace("keyed", make_numbered_rows(session, 0, 9000, figure="1L"))
    session.conf.set(PARTITION_BYTES_SETTING, "8000")
    for start, stop in ((0, 1), (0, 4), (8990, 9010)):
        with store.commit():
            merges.accumulate(
                store, "keyed", make_numbered_rows(session, start, stop, figure="1L")
            )
    assert len(store.read("keyed").inputFiles()) >= 6
    totals = store.read("keyed").selectExpr(
        "count(*)", "count(DISTINCT name)", "sum(figure)"
    )
    assert collect_sorted_rows(totals) == [(9010, 9010, 9025)]


def test_long_run_compacts_appends_and_vacuums_only_its_own_files(spark, tmp_path):
    session = make_configured_session(spark, {KEPT_VERSIONS_SETTING: 3})

    def append_and_read(store, row_id):
        with store.commit():
            store.append(
                "log", make_numbered_rows(session, row_id, row_id + 1).coalesce(1)
            )
        return store.read("log")

    previous_run_df = append_and_read(Store(session, str(tmp_path), TABLES), 0)
    store, stale_store = (Store(session, str(tmp_path), TABLES) for _ in range(2))
    version_dfs = [
        append_and_read(store, row_id) for row_id in range(1, 3 * MERGED_FOLDERS)
    ]
    assert max(len(df.inputFiles()) for df in version_dfs) < MERGED_FOLDERS
    assert [df.count() for df in (previous_run_df, *version_dfs[-3:])] == [
        1,
        22,
        23,
        24,
    ]
    assert len(list((tmp_path / "log").iterdir())) <= 1 + MERGED_FOLDERS + 3
    assert len(list((tmp_path / "_versions").glob("*.json"))) == 1 + 3
    (unused_folder,), (old_version,) = store.unused_folders(3), store.old_versions(3)
    assert unused_folder in previous_run_df.inputFiles()[0] and old_version.endswith(
        "01.json"
    )
    with pytest.raises(OutputError, match="Another run"):
        append_and_read(stale_store, -1)


def test_store_is_backward_compatible_with_version_0_2(spark, tmp_path):
    store = Store(spark, str(tmp_path), TABLES)
    with store.commit():
        for name in TABLES:
            store.replace(name, make_numbered_rows(spark, 0, 50, figure="1L"))
    manifest = json.loads((tmp_path / "_versions" / "0000000001.json").read_text())
    folders = {
        name: [entry[:2] for entry in entries]
        for name, entries in manifest["folders"].items()
    }
    legacy_manifest = manifest | {"partitions": 8, "folders": folders}
    (tmp_path / "_versions" / "0000000002.json").write_text(json.dumps(legacy_manifest))
    store = Store(spark, str(tmp_path), TABLES)
    with store.commit():
        merges.accumulate(
            store, "keyed", make_numbered_rows(spark, 49, 51, figure="1L")
        )
    assert collect_sorted_rows(store.read("keyed").groupBy("figure").count()) == [
        (1, 50),
        (2, 1),
    ]
    assert store.read("log").count() == 50
