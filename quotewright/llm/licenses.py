"""Detect licenses in documents by template similarity, using only built-in Spark functions.

Similarity is the Dice coefficient ``2 * |A & B| / (|A| + |B|)`` of two sets of word bigrams. A
license can be a one-sentence notice in a long document or an entire file, so every sentence,
paragraph, comment block and section is compared, as well as the full text.

To reach a coefficient of ``t``, the smaller set must be at least ``t / (2 - t)`` times the size of
the larger. This size filter prunes passages that cannot match any template before the bigram join,
and limits the rest to templates of similar size. Only hashes of shared bigrams are shuffled, never
text.

Versions of a license differ by only a few words, which barely affects the coefficient. A passage
must therefore also contain the template's marker (the license name and version), and must not
start by negating it.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.columns import exprs
from quotewright.llm.corpus import read_table
from quotewright.llm.license_templates import (
    LicenseTemplate,
    build_full_text_template,
    standard_templates,
)
from quotewright.sources.files import to_glob_pattern
from quotewright.sources.literals import literal_dataframe
from quotewright.sources.scratch import materialize

THRESHOLD = 0.8
# Limit on the total length of the template texts, because their bigrams are broadcast.
MAX_TEMPLATE_CHARS = 10_000_000

_PASSAGE_ENDS = {
    "sentence": r"[.!?]\s+|\n",
    # A hard-wrapped sentence can span lines, but not paragraphs or comments.
    "wrapped sentence": r"[.!?]\s+|\n[^\p{L}\p{N}\n]*+\n|\*/|-->",
    # A line of comment characters ends a paragraph, but only a blank line ends the comment block.
    "paragraph": r"\n[^\p{L}\p{N}\n]*+\n",
    "comment": r"\n[ \t\r]*+\n|\*/|-->",
    "section": r"\n#{1,6} ",
}

_SUBJECT = "(?:(?:[^ ]+ ){1,6}(?:is|are) )"
_VERBS = "licen[sc]ed|released|distributed|published|provided|available"
_NEGATION = "(?:not|never|longer|formerly|previously|cannot|t) (?:[^ ]+ ){0,2}"
# Non-alphanumeric characters separate words, except for the dot in a version number. Single spaces
# need no replacement, and listing a-z first avoids a Unicode category lookup for most letters.
_SEPARATOR = r"[^a-z\p{L}\p{N}](?:[^a-z\p{L}\p{N}]+|(?<! )(?<!\d\.(?=\d)))"
# Stop words that are optional in notices, and the "v" prefix of a version number.
_OPTIONAL_WORDS = (
    r" (?:(?:the|an?|licen[sc]e|version|v|either|international|unported) "
    r"|only (?<=\d only )|or later (?<=\d or later )|v(?=\d))++"
)
# Patterns for a negated notice and for the possible prefixes of an affirmative one.
_NEGATED_NOTICE = (
    rf"^ (?:[^ ]+ ){{0,8}}{_NEGATION}(?:{_VERBS}) under (?:[^ ]+ ){{0,12}}"
)
_NOTICE_PREFIX = rf"^ {_SUBJECT}?(?:{_VERBS}) under (?:terms of )?"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the best ``license``, its ``dice`` score and all ``licenses`` for each ``doc_id``.

    A passage matches only its most similar template, and must score at least ``threshold``. Ties
    are broken by longest template, then by identifier. Notices quoted in the text of a matched
    license are ignored. A document's best match is the one with the most matching text, so a
    license outranks an "All rights reserved" line above it. ``licenses`` holds the sorted
    identifiers joined by `` AND ``, or by `` OR `` if an SPDX tag lists the same number of
    alternatives.

    All three columns are null when nothing matches, including for null or empty text. Texts are
    never truncated. Rows with the same id, including null, are scanned as one document. Other
    columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    templates_df = _build_template_table(docs.sparkSession, templates)
    bigram_index = materialize(_build_bigram_index(templates_df, threshold))
    # Each template matches itself in full, so any other template it matches is quoted within it.
    quoted_templates = (
        _match_templates(
            templates_df.withColumnRenamed("template", "doc_id"),
            bigram_index,
            threshold,
        )
        .withColumn("own_size", F.expr("max(template_size) OVER (PARTITION BY doc_id)"))
        .groupBy(F.col("doc_id").alias("template"))
        .agg(
            F.expr(
                "collect_list(template) FILTER (WHERE template_size < own_size) AS quoted"
            )
        )
    )
    match_expr = "struct(-dice * template_size AS rank, -dice, -template_size, license, dice, template)"
    doc_matches = (
        _match_templates(docs, bigram_index, threshold)
        .join(F.broadcast(materialize(quoted_templates)), "template")
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(
            *exprs(
                f"collect_list({match_expr}) AS matches",
                "flatten(collect_list(quoted)) AS quoted",
                "max(choices) AS choices",
            )
        )
        .withColumn(
            "own",
            F.expr("filter(matches, m -> NOT array_contains(quoted, m.template))"),
        )
        .withColumn("names", F.expr("array_sort(array_distinct(own.license))"))
        .selectExpr(
            "found_id",
            "array_min(own) AS match",
            "array_join(names, if(size(names) = choices, ' OR ', ' AND ')) AS licenses",
        )
    )
    return (
        docs.select("doc_id")
        .distinct()
        .join(doc_matches, F.expr("doc_id <=> found_id"), "left")
        .select("doc_id", "match.license", "match.dice", "licenses")
    )


def read_templates(spark: SparkSession, template_dir: str) -> list[LicenseTemplate]:
    """Read one template per UTF-8 file in a directory, identified by file name without ``.txt``.

    This is the layout of the SPDX License List's full texts. Only the most common are built in.
    """
    files_df = spark.read.format("binaryFile").load(
        to_glob_pattern(spark, template_dir)
    )
    if (files_df.agg(F.sum("length")).first()[0] or 0) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates in {template_dir} may have {MAX_TEMPLATE_CHARS} bytes in all"
        )
    return sorted(
        build_full_text_template(
            unquote(name).removesuffix(".txt"), content.decode(errors="replace")
        )
        for name, content in files_df.select("_metadata.file_name", "content").collect()
    )


def license_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses of every document in ``data_dir``."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def _match_templates(
    docs: DataFrame, bigram_index: DataFrame, threshold: float
) -> DataFrame:
    """Find each passage's best ``template`` and return its highest ``dice`` per ``doc_id``."""
    min_size, max_size = bigram_index.agg(F.min("least"), F.max("most")).first()
    candidate_bigrams = F.when(
        F.size("bigrams").between(F.lit(min_size), F.lit(max_size)), F.col("bigrams")
    )
    template_cols = ["template", "template_size", "license"]
    best_match_expr = "min(struct(-dice, -template_size, license, template, template_size, dice)) AS match"
    return (
        _with_bigrams(_extract_passages(docs), "text", "bigrams")
        .select(
            "doc_id",
            "choices",
            *exprs(
                "xxhash64(bigrams) AS passage", "coalesce(size(bigrams), 0) AS size"
            ),
            F.explode(candidate_bigrams).alias("key"),
        )
        .join(
            F.broadcast(bigram_index),
            F.expr("key = bigram AND size BETWEEN least AND most"),
        )
        .groupBy("doc_id", "choices", "passage", "size", "all_marks", *template_cols)
        .agg(
            # Use a set to avoid double-counting duplicate rows. It is bounded by the template size.
            F.expr("2 * size(collect_set(key)) / (size + template_size) AS dice"),
            F.expr("bit_or(mark) AS marks"),
        )
        .filter((F.col("dice") >= threshold) & (F.col("marks") == F.col("all_marks")))
        .groupBy("doc_id", "choices", "passage")
        .agg(F.expr(best_match_expr))
        .groupBy("doc_id", *(f"match.{name}" for name in template_cols))
        .agg(*exprs("max(match.dice) AS dice", "max(choices) AS choices"))
    )


def _extract_passages(docs: DataFrame) -> DataFrame:
    """Split documents into distinct lowercase passages, adding a notice per license in an SPDX tag.

    ``choices`` is the number of tagged licenses when they are joined only by OR, otherwise null.
    """
    spdx_tags = F.regexp_extract_all(
        "text", F.lit(r"spdx-license-identifier:([^\n]*)"), 1
    )
    spdx_expr = F.regexp_replace(
        F.array_join(F.array_distinct(spdx_tags), " and "), r"\swith\s+\S+", ""
    )
    spdx_ids = F.array_remove(F.split("stated", r"\s(?:or|and)\s"), "")
    notices = F.transform(
        spdx_ids, lambda spdx_id: F.concat(F.lit("licensed under "), spdx_id)
    )
    passage_arrays = (
        F.split("text", delimiter) for delimiter in _PASSAGE_ENDS.values()
    )
    return (
        docs.select("doc_id", F.lower("text").alias("text"))
        .withColumn("stated", spdx_expr)
        .select(
            "doc_id",
            F.when(~F.col("stated").rlike(r"^$|\sand\s"), F.size(spdx_ids)).alias(
                "choices"
            ),
            F.explode(
                F.array_distinct(F.concat(*passage_arrays, F.array("text"), notices))
            ).alias("text"),
        )
    )


def _with_bigrams(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Replace a lowercase text column with an array of its distinct word bigram hashes.

    Punctuation is stripped and notice wording is normalized first.
    """
    cleaned_text = F.regexp_replace(
        F.concat(F.lit(" "), input_col, F.lit(" ")), _SEPARATOR, " "
    )
    for variant, replacement in ((".0 ", " "), ("gplv", "gpl ")):
        cleaned_text = F.replace(cleaned_text, F.lit(variant), F.lit(replacement))
    notice = F.regexp_replace(
        F.regexp_replace("words", _NEGATED_NOTICE, " "),
        _NOTICE_PREFIX,
        " licensed under ",
    )
    normalized_text = F.when(F.col("words").contains(" under "), notice).otherwise(
        F.col("words")
    )
    bigrams_expr = """zip_with(slice(words, 1, size(words) - 1), slice(words, 2, size(words)),
        (word, successor) -> xxhash64(word, successor))"""
    return (
        df.withColumn("words", F.regexp_replace(cleaned_text, _OPTIONAL_WORDS, " "))
        .withColumn("words", F.split(F.trim(normalized_text), " "))
        .withColumn(output_col, F.expr(f"array_distinct({bigrams_expr})"))
        .drop(input_col, "words")
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate] | None
) -> DataFrame:
    templates = standard_templates() if templates is None else templates
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates may have {MAX_TEMPLATE_CHARS} characters in all"
        )
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    schema = "template int, license string, text string, marker string"
    return materialize(literal_dataframe(spark, rows, schema))


def _build_bigram_index(templates: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index with one row per template and bigram.

    ``least`` and ``most`` bound the number of bigrams in a matching passage. Each marker bigram has
    its own bit flag in ``mark``, and ``all_marks`` is the template's combined bitmask.
    """
    lowercased = templates.withColumns(
        {name: F.lower(name) for name in ("text", "marker")}
    )
    hashed = _with_bigrams(
        _with_bigrams(lowercased, "text", "bigrams"), "marker", "marked"
    )
    min_size_ratio = threshold / (2 - threshold)
    position_expr = "int(array_position(marked, bigram))"
    bit_expr = f"if({position_expr} > 0, shiftleft(1L, {position_expr}), 0)"
    bitmask_expr = f"aggregate(array_intersect(marked, bigrams), 0L, (bits, bigram) -> bits | {bit_expr})"
    return (
        hashed.withColumn("all_marks", F.expr(bitmask_expr))
        .selectExpr(
            "template",
            "license",
            "marked",
            "all_marks",
            "size(bigrams) AS template_size",
            f"floor(size(bigrams) * {min_size_ratio}D) AS least",
            f"ceil(size(bigrams) / {min_size_ratio}D) AS most",
            "explode(bigrams) AS bigram",
        )
        .withColumn("mark", F.expr(bit_expr))
        .drop("marked")
    )
