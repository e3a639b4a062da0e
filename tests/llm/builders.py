"""Builders for synthetic text corpora and test DataFrames."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewright.sources.scratch import materialize

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row rank size count shard bucket node digest weight stream block slot position key
    sample term words kept class_id n_removed license fingerprint _route _slice""".split()

_SYLLABLES = "ka lo mi ter sun va dre pol ni ush ré ño".split()


class TextGenerator(random.Random):
    """Seeded generator of reproducible synthetic text."""

    def words(self, count: int) -> list[str]:
        """Return random words from a vocabulary large enough to avoid accidental n-gram overlap."""
        return [
            "".join(self.choices(_SYLLABLES, k=self.randint(2, 4)))
            for _ in range(count)
        ]

    def text(self, num_words: int) -> str:
        """Return ``num_words`` random words joined by spaces."""
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text with ``num_edits`` randomly chosen words replaced."""
        words = text.split()
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.text(1)
        return " ".join(words)


def table(
    spark, rows: Iterable[tuple], schema: pa.Schema, num_files: int = 3
) -> DataFrame:
    """Materialize the rows as a Parquet table of up to ``num_files`` files."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return materialize(
        spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(num_files)
    )


def make_documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) or (id, text, source) tuples."""
    full_rows = (
        (doc_id, text, None, *(source or [None]), None if text is None else len(text))
        for doc_id, text, *source in rows
    )
    return table(spark, full_rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def assert_built_in_only(df: DataFrame) -> None:
    """Assert that the physical plan has no Python workers, cross joins or nested loop joins."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in (
        "Python",
        "Pandas",
        "Arrow",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    ):
        assert operator not in plan
