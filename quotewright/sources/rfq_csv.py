"""Validate RFQ files and parse their records into typed lines.

Each file is a CSV with a header. Columns may appear in any order, and only the part number column
is required. All fields are read as strings, so part numbers like ``0047`` and ``NA`` are preserved.

Jobs accept files either as rows of the pending files table, each with its full ``csv_text``, or as
files on disk loaded by ``read_csv_files``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.errors import InputError
from quotewright.functions import csv_text
from quotewright.functions.codes import normalize_code
from quotewright.functions.columns import exprs
from quotewright.operators.joins import skew_join, semi_join
from quotewright.operators.sliced_window import over_large_groups, running_sum
from quotewright.settings import DEFAULT_KEY_COLUMN
from quotewright.sources import csv_records
from quotewright.sources.erp import Erp
from quotewright.sources.scratch import materialize

OK = "OK"
NO_PARTS = "NO_PARTS"
EMPTY = "EMPTY"
MALFORMED = "MALFORMED"
MISSING_COLUMN = "MISSING_COLUMN"
HIDDEN = "HIDDEN"

# Files with these statuses can be loaded; the others are rejected.
READABLE = (OK, NO_PARTS)


@dataclass(frozen=True)
class ParsedFiles:
    """Parsed and validated files. An invalid file cannot fail the job or affect other files."""

    verdicts: DataFrame
    """Validation result per file: ``file_id``, ``file_name``, ``status``, ``reason`` (unless OK)
    and a content ``digest``. ``csv_text`` is null if the file is OK or was read from disk."""
    lines: DataFrame
    """Records from the readable files, numbered by ``record_no``. Fields keep the buyer's raw
    values; empty and missing fields are null."""

    @property
    def rejected(self) -> DataFrame:
        """The validation results for files that cannot be loaded."""
        return self.verdicts.filter(~F.col("status").isin(*READABLE))

    @property
    def parts(self) -> DataFrame:
        """The ``file_id`` and normalized ``part_number`` of every line with a non-empty part."""
        parts_df = self.lines.select(
            "file_id", normalize_code("part_number").alias("part_number")
        )
        return parts_df.filter("part_number <> ''")


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSVs from a file path, directory or glob. File IDs are later hashed from the paths."""
    return csv_records.read_lines(spark, str(path))


def with_file_id(rows: DataFrame) -> DataFrame:
    """Add a ``file_id`` column by hashing ``path``."""
    return rows.withColumn("file_id", F.xxhash64("path"))


def parse_files(
    files_df: DataFrame, key_column: str = DEFAULT_KEY_COLUMN
) -> ParsedFiles:
    """Parse and validate each file once, materializing the results as scratch tables."""
    if "csv_text" not in files_df.columns:
        return _parse_lines(files_df, key_column)
    text_unless_ok = F.when(F.col("status") != OK, F.col("csv_text"))
    parsed_df = materialize(
        _parse_texts(files_df, key_column)
        .withColumns({"digest": F.sha2("csv_text", 256), "csv_text": text_unless_ok})
        .drop("parts")
    )
    lines_df = (
        parsed_df.filter(F.col("status").isin(*READABLE))
        .selectExpr("file_id", "header", "posexplode(body) AS (position, record)")
        .select(
            "file_id", F.expr("position + 1L AS record_no"), *_line_columns(key_column)
        )
    )
    return ParsedFiles(parsed_df.drop("header", "body"), lines_df)


def validate_files(
    files_df: DataFrame, key_column: str = DEFAULT_KEY_COLUMN
) -> DataFrame:
    """Return status and reason per ``csv_text``, plus row and distinct part counts if readable."""
    is_readable = F.col("status").isin(*READABLE)
    return _parse_texts(files_df, key_column).select(
        "file_id",
        "file_name",
        "status",
        F.when(is_readable, F.expr("bigint(size(body))")).alias("row_count"),
        F.when(is_readable, F.expr("bigint(size(array_distinct(parts)))")).alias(
            "unique_parts"
        ),
        "reason",
    )


def read_rfq_csv(
    spark: SparkSession, path: str, key_column: str = DEFAULT_KEY_COLUMN
) -> DataFrame:
    """Read an RFQ from one or more CSV files, assigning ``line_no`` in input order.

    Raises ``InputError`` if a file is missing, empty, hidden or malformed, or lacks ``key_column``.
    """
    parsed = parse_files(read_csv_files(spark, path), key_column)
    error_col = F.when(
        ~F.col("status").isin(*READABLE), F.concat_ws(": ", "file_name", "reason")
    )
    file_count, first_error = parsed.verdicts.select(
        F.count("*"), F.min(error_col)
    ).first()
    if not file_count:
        raise InputError(f"There is no RFQ file in {path}")
    if first_error:
        raise InputError(f"Cannot use RFQ file {first_error}")
    listing_df = parsed.verdicts.selectExpr("file_id", "path", "0 AS listing")
    file_numbers_df = over_large_groups(
        listing_df, ["listing"], ["path"], file_no=running_sum("1")
    )
    return skew_join(parsed.lines, file_numbers_df, ["file_id"], "inner").select(
        F.expr("shiftleft(file_no - 1, 32) + record_no AS line_no"),
        *parsed.lines.drop("file_id", "record_no").columns,
    )


def rfq_file_validation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each pending RFQ file in a data directory."""
    return validate_files(Erp.from_folder(spark, data_dir).rfq_files).drop("reason")


def _parse_texts(files_df: DataFrame, key_column: str) -> DataFrame:
    """Parse ``csv_text`` into ``header``, ``body`` (still quoted) and ``parts``; validate it."""
    text = csv_text.strip_byte_order_mark("csv_text")
    cells = F.when(
        csv_text.has_valid_quoting(text),
        F.transform(csv_text.split_records(text), csv_text.fields),
    )
    # The explode acts as an optimization barrier. Without it, the optimizer would inline the split
    # into every expression and filter that references the cells.
    split_df = files_df.select(
        "*", F.explode(F.array(cells)).alias("cells")
    ).withColumns(
        {
            "header": F.transform(F.expr("get(cells, 0)"), csv_text.unquote),
            "body": F.expr("slice(cells, 2, size(cells))"),
        }
    )
    keys = F.transform(
        "body", lambda record: normalize_code(_field_value(record, key_column))
    )
    validation_cols = _validation_columns(
        key_column,
        hidden="false",
        misquoted="cells IS NULL",
        overfull="exists(body, record -> size(record) > size(header))",
        names_parts="size(parts) > 0",
    )
    with_parts_df = split_df.withColumn(
        "parts", F.filter(keys, lambda part: part != "")
    )
    return with_parts_df.withColumns(validation_cols).drop("cells")


def _parse_lines(lines_df: DataFrame, key_column: str) -> ParsedFiles:
    files_df, records_df = map(with_file_id, csv_records.assemble_records(lines_df))
    records_df = records_df.withColumn("record", csv_text.fields("text")).drop("path")
    headers_df = materialize(
        records_df.filter("record_no = 0").select(
            "file_id", F.transform("record", csv_text.unquote).alias("header")
        )
    )
    parsed_df = materialize(
        skew_join(records_df, headers_df, ["file_id"], "inner").select(
            "file_id",
            "record_no",
            *_line_columns(key_column),
            (~csv_text.has_valid_quoting("text")).alias("misquoted"),
            F.expr("size(record) > size(header) AS overfull"),
        )
    )
    file_stats_df = parsed_df.groupBy("file_id").agg(
        *exprs(
            "any(misquoted) AS misquoted",
            "any(overfull) AS overfull",
            "count_if(record_no > 0 AND rtrim(part_number) <> '') AS parts",
        )
    )
    validation_cols = _validation_columns(
        key_column,
        hidden="size IS NULL",
        misquoted="cut_off OR misquoted",
        overfull="overfull",
        names_parts="parts > 0",
    )
    validation_df = materialize(
        files_df.join(headers_df, "file_id", "left")
        .join(file_stats_df, "file_id", "left")
        .withColumns(validation_cols)
        .selectExpr(
            "file_id",
            "url_decode(replace(substring_index(path, '/', -1), '+', '%2B')) AS file_name",
            "status",
            "reason",
            "digest",
            "string(NULL) AS csv_text",
            "path",
        )
    )
    readable_ids_df = validation_df.filter(F.col("status").isin(*READABLE)).select(
        "file_id"
    )
    body_df = parsed_df.filter("record_no > 0").drop("misquoted", "overfull")
    return ParsedFiles(validation_df, semi_join(body_df, readable_ids_df))


def _validation_columns(
    key_column: str, *, hidden: str, misquoted: str, overfull: str, names_parts: str
) -> dict[str, Column]:
    """Build the ``status`` and ``reason`` columns from ``header`` and the given SQL predicates."""
    missing_column_reason = F.concat(
        F.lit(f"no column {key_column}; it has: "), F.array_join("header", ", ")
    )
    rules = [
        (
            F.expr(hidden),
            HIDDEN,
            "Spark reads no file whose name starts with _; rename it",
        ),
        (F.expr(misquoted), MALFORMED, "a quote is left open or is followed by text"),
        (F.isnull("header"), EMPTY, "it holds no record"),
        (F.expr(overfull), MALFORMED, "a record has more fields than the header"),
        (
            ~F.array_contains("header", key_column),
            MISSING_COLUMN,
            missing_column_reason,
        ),
        (~F.expr(names_parts), NO_PARTS, "no record names a part"),
    ]
    return {
        "status": F.coalesce(
            *(F.when(cond, status) for cond, status, _ in rules), F.lit(OK)
        ),
        "reason": F.coalesce(*(F.when(cond, reason) for cond, _, reason in rules)),
    }


def _field_value(record: Column, name: str) -> Column:
    """Return the record's value in the first column called ``name``; null if empty or missing."""
    index = F.array_position("header", name).cast("int") - 1
    return F.nullif(csv_text.unquote(F.get(record, index)), F.lit(""))


def _line_columns(key_column: str) -> list[Column]:
    record = F.col("record")
    column_mapping = {
        "part_number": key_column,
        "revision": "revision",
        "description": "description",
        "quantity_text": "quantity",
    }
    return [
        *(
            _field_value(record, source).alias(name)
            for name, source in column_mapping.items()
        ),
        csv_text.parse_quantity(_field_value(record, "quantity")).alias("quantity"),
    ]
