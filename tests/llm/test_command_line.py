"""Tests that the CLI can run each operator by name on a data directory."""

from shutil import copy

import pyarrow.parquet as pq
import pytest

from quotewright.llm.__main__ import OPERATORS, main
from quotewright.llm.lexical_search_sql import BEST_DOCUMENTS
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_writes_output(spark, small_dir, tmp_path, name):
    main([name, "--data", small_dir, "--output", str(tmp_path / "out")], spark)
    assert pq.read_table(tmp_path / "out").num_rows > 0


@pytest.mark.parametrize("log", [[], ["--log", "past"]], ids=["no log", "partial log"])
def test_persisted_index_serves_unseen_queries_without_corpus(
    spark, small_dir, tmp_path, log
):
    corpus_dir, query_dir, index_dir, hits_dir = (
        tmp_path / name for name in ("corpus", "asked", "index", "hits")
    )
    for directory, table_name in ((corpus_dir, "documents"), (query_dir, "benchmark")):
        directory.mkdir()
        copy(f"{small_dir}/{table_name}.parquet", directory)
    queries = pq.read_table(query_dir / "benchmark.parquet")
    pq.write_table(queries[: len(queries) // 2], corpus_dir / "past.parquet")
    main(["index", "-d", str(corpus_dir), "-o", str(index_dir), *log], spark)
    main(
        [
            "search-index",
            "-d",
            str(query_dir),
            "-o",
            str(hits_dir),
            "--index",
            str(index_dir),
        ],
        spark,
    )
    assert (
        assert_matches_sql(spark.read.parquet(str(hits_dir)), BEST_DOCUMENTS, small_dir)
        > 0
    )


def test_loads_rules_from_file(spark, small_dir, tmp_path):
    rules_path = tmp_path / "rules.csv"
    output_dir = tmp_path / "out"
    rules_path.write_text("name,count,most\nlong,n_words,100\n")
    main(
        [
            "apply-rules",
            "-d",
            small_dir,
            "-o",
            str(output_dir),
            "--rules",
            str(rules_path),
        ],
        spark,
    )
    results = pq.read_table(output_dir).to_pylist()
    outcomes = {
        (row["n_words"] > 100, "long" in row["failed_rules"]) for row in results
    }
    assert outcomes == {(True, True), (False, False)}
