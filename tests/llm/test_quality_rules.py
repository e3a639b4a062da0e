"""Tests for quality rules against examples, Python and SQL. All low-quality text is synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotewright.llm.corpus import read_table
from quotewright.llm.quality_rules import (
    ThresholdRule,
    apply_rules,
    filter_by_rules,
    quality_rules_query,
)
from quotewright.llm.quality_rules_sql import RULE_VERDICTS
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    first_plan,
    collect_sorted_rows,
)
from tests.llm.builders import (
    TextGenerator,
    assert_built_in_only,
    make_documents,
    with_conflicting_columns,
)


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    covered = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    chars = sum(map(len, words))
    repeated_lines = len(lines) - len(set(lines))
    return len(words), chars, symbols, repeated_lines, len(covered), failed


def make_sentences(gen, count):
    return [f"The {gen.text(4)} of {gen.text(4)}." for _ in range(count)]


def test_metrics_match_python_reference(spark):
    gen = TextGenerator(1)
    fragments = [
        "a",
        "b",
        "😀#",
        "<é>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\v",
        " ",
        " ",
        "\x00",
    ]
    texts = ["".join(gen.choices(fragments, k=gen.randrange(120))) for _ in range(200)]
    texts += [" ".join(gen.choices("ab", k=size)) for size in range(40)]
    long_text = gen.text(100_000)
    texts += [
        None,
        "",
        " \n ",
        "x " * 5,
        "x " * 6,
        f"{long_text} {long_text[:5000]}",
        "same\n" * 50_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    result = apply_rules(with_conflicting_columns(make_documents(spark, rows))).drop(
        "kept", "failed_rules"
    )
    assert_same_rows(
        result.collect(), [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    )


def test_each_violation_is_reported_under_its_rule_name(spark):
    gen = TextGenerator(2)
    clean = make_sentences(gen, 10)
    cases = {
        "": "\n".join(clean),
        "too_short": "The end of it.",
        "repeated_passages": " ".join(clean + clean[:2]),
        "word_length": " ".join(clean) + " " + "w" * 2000,
        "symbols": " ".join(clean) + " #" + "*" * 10,
        "few_letters": " ".join([*clean, *(str(10**9 + n) for n in range(60))]),
        "shouting": " ".join(f"the {gen.text(4).upper()}" for _ in range(20)),
        "few_stop_words": gen.text(50),
        "repeated_lines": "\n".join(f"{line}\nMore" for line in clean),
        "bullet_lines": "\n".join(f" - {line}" for line in clean),
        "ellipsis_lines": "\n".join(f"{line}.. " for line in clean),
    }
    result = apply_rules(make_documents(spark, enumerate(cases.values())))
    assert collect_sorted_rows(result, "doc_id", "failed_rules", "kept") == [
        (n, rule, not rule) for n, rule in enumerate(cases)
    ]


def test_custom_rules_use_inclusive_bounds_and_preserve_schema(spark):
    words = TextGenerator(3).words(30)
    texts = [" ".join(words) + "#" * count for count in (2, 3, 21, 22)] + ["#", None]
    rules = [ThresholdRule("marks", "n_symbols", per="n_words", least=0.1, most=0.7)]
    docs = with_conflicting_columns(make_documents(spark, enumerate(texts))).withColumn(
        "verdict", F.lit(1)
    )
    filtered = filter_by_rules(docs, rules)
    assert filtered.dtypes == docs.dtypes and collect_sorted_rows(
        filtered, "doc_id"
    ) == [(1,), (2,)]
    assert "p{Lu}" not in first_plan(filtered)
    with pytest.raises(ValueError, match="n_vowels"):
        apply_rules(docs, [ThresholdRule("vowels", "n_vowels", least=1)])


def test_empty_input_returns_no_rows(spark):
    assert apply_rules(make_documents(spark, [])).collect() == []


def test_realistic_corpus_matches_sql_in_single_pass_without_python_udfs(
    spark, data_dir
):
    result = quality_rules_query(spark, data_dir)
    assert assert_matches_sql(result, RULE_VERDICTS, data_dir)
    assert_built_in_only(result)
    plan = first_plan(result)
    assert "Exchange" not in plan and plan.count("split(") == 1


def test_default_rules_agree_with_labels(spark, data_dir):
    labels = read_table(spark, data_dir, "labels")
    predictions = quality_rules_query(spark, data_dir).join(labels, "doc_id")
    keep_rates = dict(
        collect_sorted_rows(
            predictions.groupBy("quality").agg(F.expr("avg(int(kept))"))
        )
    )
    keep_rate_after_base = predictions.filter("quality = 1 AND NOT base_failed").agg(
        F.expr("avg(int(kept))")
    )
    assert keep_rates[0] < 0.1 and keep_rate_after_base.first()[0] > 0.97
