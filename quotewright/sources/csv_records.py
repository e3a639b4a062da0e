"""Read records from CSV files of any size in parallel blocks.

A quoted field may contain line breaks, so record boundaries cannot be found from one block alone.
However, a line starts in one of only two states: inside or outside quotes. Each block is evaluated
for both, a one-row summary per block resolves the actual state, and multiline records are then
reassembled. A file never has to fit in one row or be read by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quotewright.functions import csv_text
from quotewright.functions.columns import exprs
from quotewright.operators.joins import skew_join
from quotewright.sources import files, listing
from quotewright.sources.scratch import materialize

_BLOCK = ["path", "block"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, folder or glob, with a null ``line`` for each file Spark skips."""
    skipped = files_without_lines(spark, path)
    return _scan_lines(spark, [files.to_glob_pattern(spark, path)]).unionByName(skipped)


def read_listed(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Like ``read_lines``, but read the given URIs without listing their folder again."""
    patterns = [
        listing.uri_to_pattern(uri) for uri in uris if not listing.is_hidden(uri)
    ]
    skipped = _find_skipped_files(listing.create_listing(spark, list(uris)), patterns)
    return _scan_lines(spark, patterns).unionByName(skipped) if patterns else skipped


def files_without_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the files Spark skips: empty (``size`` 0) or named ``_...`` (``size`` null)."""
    return _find_skipped_files(
        listing.list_files(spark, path), [files.to_glob_pattern(spark, path)]
    )


def assemble_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return file metadata and CSV records for ``lines``, which must come directly from a scan.

    Each file has a ``path``, a ``size``, a content ``digest`` and a ``cut_off`` flag, set if it
    ends inside quotes. Such truncated files yield no records. Each record has a ``path``, a
    zero-based ``record_no`` and its ``text``. Empty lines between records are skipped.
    """
    block_window = Window.partitionBy(*_BLOCK).orderBy("place")
    content = F.regexp_replace("line", r"\r\z", "")
    end_states = F.array(
        *(csv_text.has_unclosed_quote(F.concat(F.lit(q), content)) for q in ("", '"'))
    )
    line_states = _with_quote_states(
        lines.withColumns(
            {"place": F.monotonically_increasing_id(), "ends_open": end_states}
        ),
        block_window,
    )
    starts_record = (~F.col("inside")[state] & (content != "") for state in (0, 1))
    line_states = materialize(
        line_states.withColumns(
            {
                "opened": F.array(
                    *(F.count_if(cond).over(block_window) for cond in starts_record)
                ),
                "place": F.row_number().over(block_window),
            }
        ).drop("ends_open")
    )
    block_states = materialize(_resolve_block_states(line_states))
    numbered_lines = skew_join(line_states, block_states, _BLOCK, "inner").selectExpr(
        "path",
        "size",
        "cut_off",
        "line",
        "lines_before + place AS line_no",
        "records_before + opened[state] - 1 AS record_no",
        "inside[state] OR after[state] AS is_fragment",
    )
    hash_exprs = (f"bit_xor(xxhash64({salt}, line_no, line))" for salt in (1, 2))
    file_metadata = numbered_lines.groupBy("path", "size", "cut_off").agg(
        F.expr(f"concat_ws('-', size, {', '.join(hash_exprs)}) AS digest")
    )
    valid_df = numbered_lines.filter("NOT cut_off AND line IS NOT NULL")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    fragments = valid_df.filter("is_fragment").groupBy("path", "record_no")
    multiline = fragments.agg(F.array_join(sorted_lines, "\n"))
    records = (
        valid_df.filter("NOT is_fragment")
        .select("path", "record_no", "line")
        .union(multiline)
    )
    return file_metadata, records.select(
        "path", "record_no", content.alias("text")
    ).filter("text <> ''")


def _scan_lines(spark: SparkSession, patterns: list[str]) -> DataFrame:
    return spark.read.text(patterns, lineSep="\n").selectExpr(
        "input_file_name() AS path",
        "_metadata.file_size AS size",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def _find_skipped_files(paths_df: DataFrame, patterns: list[str]) -> DataFrame:
    """Return the listed files that are missing from a metadata-only scan, which opens no files."""
    if patterns:
        scanned_df = paths_df.sparkSession.read.load(patterns, "binaryFile")
        paths_df = paths_df.subtract(scanned_df.select(F.input_file_name()))
    size = "if(startswith(substring_index(path, '/', -1), '_'), NULL, 0L) AS size"
    return paths_df.selectExpr("path", size, "-1L AS block", "string(NULL) AS line")


def _resolve_block_states(line_states: DataFrame) -> DataFrame:
    """Resolve each block's initial ``state`` (1 inside quotes) and its line and record offsets."""
    file_window = Window.partitionBy("path").orderBy("block")
    blocks = line_states.groupBy(*_BLOCK).agg(
        *exprs(
            "max_by(after, place) AS ends_open",
            "max_by(opened, place) AS opened",
            "count(*) n",
        )
    )
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    record_count = F.expr("opened[state]")
    return (
        _with_quote_states(blocks, file_window)
        .withColumn("state", F.expr("int(inside[0])"))
        .select(
            *_BLOCK,
            "state",
            (F.sum("n").over(file_window) - F.col("n")).alias("lines_before"),
            (F.sum(record_count).over(file_window) - record_count).alias(
                "records_before"
            ),
            F.last(F.col("after")[0]).over(full_window).alias("cut_off"),
        )
    )


def _with_quote_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the quote state before (``inside``) and ``after`` each row, for both initial states.

    ``ends_open`` holds the row's own end state for each start state. A row therefore preserves,
    toggles or sets the state, so the state after it is the last one set with later toggles applied.
    """
    is_toggle = F.expr("ends_open[0] AND NOT ends_open[1]")
    set_state = F.expr("if(ends_open[0] = ends_open[1], ends_open[0] <> flipped, NULL)")
    last_set = F.last(set_state, ignorenulls=True).over(window)
    after = (
        F.coalesce(last_set, F.lit(initial)) != F.col("flipped")
        for initial in (False, True)
    )
    return (
        df.withColumn("flipped", F.count_if(is_toggle).over(window) % 2 == 1)
        .withColumn("after", F.array(*after))
        .withColumn(
            "inside", F.coalesce(F.lag("after").over(window), F.lit([False, True]))
        )
    )
