"""Helpers for comparing Spark results with DuckDB results and with each other."""

import csv
import math
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
    return connection


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted for repeatable comparison."""
    selected_df = frame.select(*columns) if columns else frame
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def final_plan(frame: DataFrame) -> str:
    """Execute the DataFrame and return its final plan after adaptive query execution (AQE)."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )


def first_plan(frame: DataFrame) -> str:
    """Return the DataFrame's initial physical plan without executing it."""
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def working_tables() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written to Parquet inside the block, one per write."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        return original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_write):
        yield written_dfs


def shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the size of the shuffle files an action leaves in an otherwise idle local session."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path for root in local_dirs for path in Path(root).glob("*/shuffle_*.data")
        ):
            # Spark may clean up the files of completed shuffles at any time.
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    before = get_shuffle_file_sizes()
    action()
    return sum(
        size for path, size in get_shuffle_file_sizes().items() if path not in before
    )


def read_csv_folder(csv_dir: Path) -> list[dict[str, str]]:
    """Read a directory of CSV files in filename order, independently of Spark's CSV reader."""
    records = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, allowing a small tolerance for floats only."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    if len(actual) == len(expected) and all(map(_rows_close, actual, expected)):
        return
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    raise AssertionError(
        f"{len(actual)} rows instead of {len(expected)}\n"
        f"unexpected: {list(unexpected)[:3]}\nmissing: {list(missing)[:3]}"
    )


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with open_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the DataFrame's schema and rows match the DuckDB query. Return the row count."""
    with open_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        expected_dtypes = list(zip(result.columns, types, strict=True))
        expected_rows = result.fetchall()
    assert (
        frame.dtypes == expected_dtypes
    ), f"{frame.dtypes} instead of {expected_dtypes}"
    assert_same_rows(frame.collect(), expected_rows)
    return len(expected_rows)


def _sort_key(row: tuple) -> list:
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return [len(non_float_keys), non_float_keys]


def _rows_close(left: tuple, right: tuple) -> bool:
    return left == right or all(
        (
            math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-7)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
