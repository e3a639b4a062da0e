"""Load quality rules from a CSV file and report how much of a corpus each rule rejects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.columns import exprs
from quotewright.llm.quality_rules import BASE_RULES, RULES, ThresholdRule, apply_rules
from quotewright.sources.literals import literal_dataframe

# All rules compile into one expression, so a file with more than this is rejected as a mistake.
MAX_RULES = 1000

_COLUMN_TYPES = {
    "name": str,
    "count": str,
    "per": str,
    "least": float,
    "most": float,
    "from_words": int,
}
_METRIC_COLUMNS = ("n_docs", "n_words", "only_docs", "only_words")


def read_rules(spark: SparkSession, path: str) -> list[ThresholdRule]:
    """Read rules from a CSV file whose header lists ``ThresholdRule`` fields in any order.

    Empty cells use the field's default. An unknown column or a rule without a bound raises
    ``ValueError``, since either would silently let documents pass.
    """
    rules_df = spark.read.csv(
        path, header=True, ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True
    )
    if unknown := set(rules_df.columns) - _COLUMN_TYPES.keys():
        raise ValueError(
            f"Unknown columns {sorted(unknown)}; choose from {', '.join(_COLUMN_TYPES)}"
        )
    if len(rows := rules_df.take(MAX_RULES + 1)) > MAX_RULES:
        raise ValueError(f"{path} has more than {MAX_RULES} rules")
    return [_parse_rule(row.asDict()) for row in rows]


def rule_report(docs: DataFrame, rules: Sequence[ThresholdRule] = RULES) -> DataFrame:
    """Compute rejection metrics for each ``rule``, including base rules, in a single pass.

    ``n_docs`` and ``n_words`` count the documents that fail the rule and their words. ``only_docs``
    and ``only_words`` count those that fail no other rule, and so would be kept without it. Text
    handling and edge cases follow ``apply_rules``. A rule with no violations reports zeros, as do
    all rules for empty input.
    """
    names = [rule.name for rule in (*BASE_RULES, *rules)]
    if len(set(names)) < len(names) or any("," in name for name in names):
        raise ValueError(f"Rules need distinct names without commas, got {names}")
    # Use explode_outer: with explode, Spark infers a filter that reruns the rules several times.
    violations = (
        apply_rules(docs, rules)
        .selectExpr("n_words", "array_remove(split(failed_rules, ','), '') AS broken")
        .selectExpr(
            "explode_outer(broken) AS rule",
            "n_words",
            "bigint(size(broken) = 1) AS alone",
        )
        .filter("rule IS NOT NULL")
        .selectExpr("rule", "1L", "n_words", "alone", "alone * n_words")
        .toDF("rule", *_METRIC_COLUMNS)
    )
    all_rules = literal_dataframe(
        docs.sparkSession, [(name,) for name in names], "rule string"
    )
    return (
        violations.unionByName(all_rules, allowMissingColumns=True)
        .groupBy("rule")
        .agg(
            *exprs(
                *(
                    f"coalesce(sum({metric}), 0) AS {metric}"
                    for metric in _METRIC_COLUMNS
                )
            )
        )
    )


def _parse_rule(row: dict[str, str | None]) -> ThresholdRule:
    fields = {
        column: _COLUMN_TYPES[column](value) for column, value in row.items() if value
    }
    if not ({"name", "count"} <= fields.keys() and {"least", "most"} & fields.keys()):
        raise ValueError(f"A rule needs a name, a count and a bound, got {fields}")
    return ThresholdRule(**fields)
