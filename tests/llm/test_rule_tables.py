"""Tests for threshold rule files and the rule report. All low-quality text is synthetic."""

import pytest

from quotewright.llm.quality_rules import ThresholdRule, apply_rules
from quotewright.llm.rule_tables import read_rules, rule_report
from tests.comparison import first_plan, collect_sorted_rows
from tests.llm.builders import (
    TextGenerator,
    assert_built_in_only,
    make_documents,
    with_conflicting_columns,
)

SYMBOL_RATIO_RULE = ThresholdRule("marks", "n_symbols", per="n_words", most=0.1)
MAX_WORDS_RULE = ThresholdRule("long", "n_words", most=100)


def test_read_rules_accepts_reordered_and_omitted_columns(spark, tmp_path):
    lines = [
        "count, name, most, per",
        "n_symbols, marks, 0.1, n_words",
        "n_words,long,100,",
    ]
    (tmp_path / "rules.csv").write_text("\n".join(lines))
    assert read_rules(spark, str(tmp_path / "rules.csv")) == [
        SYMBOL_RATIO_RULE,
        MAX_WORDS_RULE,
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("name,count,max\nlong,n_words,9", "Unknown columns"),
        ("name,count,most\nlong,n_words,", "a bound"),
        ("name,count,most\nlong,n_words,many", "many"),
        ("name,count,most" + "\nlong,n_words,9" * 1001, "more than 1000"),
    ],
    ids=["column", "bound", "number", "length"],
)
def test_read_rules_rejects_invalid_file(spark, tmp_path, content, complaint):
    (tmp_path / "rules.csv").write_text(content)
    with pytest.raises(ValueError, match=complaint):
        read_rules(spark, str(tmp_path / "rules.csv"))


def test_report_counts_total_and_exclusive_rejections_per_rule(spark):
    text = TextGenerator(1).text(20)
    rows = [(1, text), (2, text + "###"), (2, text + "###"), (None, "# #"), (4, None)]
    docs = with_conflicting_columns(make_documents(spark, rows))
    report = rule_report(docs, [SYMBOL_RATIO_RULE, MAX_WORDS_RULE])
    rule_results = apply_rules(docs, [SYMBOL_RATIO_RULE, MAX_WORDS_RULE])
    assert_built_in_only(report)
    assert (
        first_plan(report).count("regexp_")
        == first_plan(rule_results).count("regexp_")
        == 2
    )
    assert collect_sorted_rows(report) == [
        ("long", 0, 0, 0, 0),
        ("marks", 3, 42, 2, 40),
        ("repeated_passages", 0, 0, 0, 0),
        ("too_short", 2, 2, 1, 0),
    ]


def test_empty_input_reports_zeros_and_duplicate_rule_names_raise(spark):
    assert (
        collect_sorted_rows(
            rule_report(make_documents(spark, []), [MAX_WORDS_RULE]), "n_docs"
        )
        == [(0,)] * 3
    )
    with pytest.raises(ValueError, match="distinct names"):
        rule_report(make_documents(spark, []), [MAX_WORDS_RULE, MAX_WORDS_RULE])
