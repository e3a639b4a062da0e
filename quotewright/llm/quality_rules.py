"""Rule-based document quality filtering, compiled into a single column expression.

Each rule sets thresholds on a text count or on the ratio of two counts (following Rae et al.,
2021). The expression splits the text into words and lines once, computes only the required counts
and compares them using integer arithmetic. It uses only built-in functions and needs no shuffle.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.llm.corpus import read_table

WINDOW_WORDS = 5

# The most common function words in English, French, German and Spanish.
STOP_WORDS = (
    """the of and to a in is that it for was on with as be by are this at from have
    de la le et les en des un du une que pour est par avec qui dans sur pas au
    der die und den von zu das sich mit auf für ist im nicht dem ein eine als
    el y los las se del por con no una su para es al lo""".split()
)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


class ThresholdRule(NamedTuple):
    """A named rule that fails when ``count``, optionally divided by ``per``, is out of bounds.

    The bounds are inclusive. The rule is skipped for texts with fewer than ``from_words`` words.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0


# Always enforced, regardless of the configured rules.
BASE_RULES = (
    ThresholdRule("too_short", "n_words", least=10),
    ThresholdRule("repeated_passages", "n_repeat_words", per="n_words", most=0.2),
)
RULES = (
    ThresholdRule("word_length", "word_chars", per="n_words", least=2, most=12),
    ThresholdRule("symbols", "n_symbols", per="n_words", most=0.1),
    ThresholdRule("few_letters", "n_non_letters", per="word_chars", most=0.4),
    ThresholdRule("shouting", "n_capitals", per="word_chars", most=0.5),
    ThresholdRule(
        "few_stop_words", "n_stop_words", per="n_words", least=0.05, from_words=50
    ),
    ThresholdRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.3),
    ThresholdRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    ThresholdRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


class _TextColumns(NamedTuple):
    whole: Column
    words: Column
    lines: Column

    def characters(self, pattern: str) -> Column:
        return F.regexp_count(self.whole, F.lit(pattern))

    def lines_like(self, pattern: str) -> Column:
        return F.size(F.filter(self.lines, lambda line: line.rlike(pattern)))

    def stop_words(self) -> Column:
        case_variants = sorted({*STOP_WORDS, *map(str.capitalize, STOP_WORDS)})
        return F.size(F.filter(self.words, lambda word: word.isin(case_variants)))


# Counts that rules can reference. Line counts exclude blank lines.
COUNT_EXPRESSIONS: dict[str, Callable[[_TextColumns], Column]] = {
    "n_words": lambda text: F.size(text.words),
    "word_chars": lambda text: F.length(F.array_join(text.words, "")),
    "n_symbols": lambda text: text.characters("[#*$%&|<>]"),
    "n_dup_lines": lambda text: F.size(text.lines)
    - F.size(F.array_distinct(text.lines)),
    "n_repeat_words": lambda text: _count_repeated_words(text.words),
    "n_non_letters": lambda text: text.characters(
        rf"[^\p{{L}}\p{{M}}{_WHITESPACE_CHARS}]"
    ),
    "n_capitals": lambda text: text.characters(r"\p{Lu}"),
    "n_stop_words": _TextColumns.stop_words,
    "n_lines": lambda text: F.size(text.lines),
    "n_bullet_lines": lambda text: text.lines_like(
        rf"^[{_WHITESPACE_CHARS}]*+[-*•‣◦▪] "
    ),
    "n_ellipsis_lines": lambda text: text.lines_like(
        rf"(\.\.\.|…)[{_WHITESPACE_CHARS}]*+\z"
    ),
}
_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compile_rules(text: Column, rules: Sequence[ThresholdRule] = RULES) -> Column:
    """Compile the rules into one struct column with the fields described in ``apply_rules``."""
    all_rules = [*BASE_RULES, *rules]
    required = {
        *_REPORTED_COUNTS,
        *(name for rule in all_rules for name in (rule.count, rule.per) if name),
    }
    if unknown := required - COUNT_EXPRESSIONS.keys():
        raise ValueError(
            f"Unknown counts {sorted(unknown)}; choose from {', '.join(COUNT_EXPRESSIONS)}"
        )

    def compute_counts(text_struct: Column) -> Column:
        text_cols = _TextColumns(*(text_struct[name] for name in _TextColumns._fields))
        return F.struct(
            *(
                COUNT_EXPRESSIONS[name](text_cols).cast("long").alias(name)
                for name in sorted(required)
            )
        )

    def evaluate_rules(counts: Column) -> Column:
        def get_failed_rules(rule_set: Sequence[ThresholdRule]) -> Column:
            return F.array_compact(
                F.array(*(F.when(_violates_rule(counts, r), r.name) for r in rule_set))
            )

        return F.struct(
            *(counts[name].alias(name) for name in _REPORTED_COUNTS),
            (F.size(get_failed_rules(BASE_RULES)) > 0).alias("base_failed"),
            (F.size(get_failed_rules(all_rules)) == 0).alias("kept"),
            F.array_join(get_failed_rules(all_rules), ",").alias("failed_rules"),
        )

    full_text = F.coalesce(text, F.lit(""))
    text_struct = F.struct(
        full_text.alias("whole"),
        F.regexp_extract_all(full_text, F.lit(f"[^{_WHITESPACE_CHARS}]+"), 0).alias(
            "words"
        ),
        F.filter(
            F.split(full_text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
        ).alias("lines"),
    )
    return _evaluate_once(_evaluate_once(text_struct, compute_counts), evaluate_rules)


def apply_rules(docs: DataFrame, rules: Sequence[ThresholdRule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, five counts computed from its ``text``, and the rule results.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (total word
    length), ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words``
    (words in a repeated 5-gram). ``base_failed`` is true if any of ``BASE_RULES`` fails, ``kept``
    is true if all rules pass, and ``failed_rules`` is a comma-separated list of the failed rules.

    A null or empty text has no words and fails. A ratio equal to its bound passes. Texts are never
    truncated. Rows are evaluated independently, so duplicates are preserved and ids may be null.
    Other columns are ignored, and empty input gives an empty result.
    """
    verdict = compile_rules(F.col("text"), rules).alias("verdict")
    return docs.select("doc_id", verdict).select("doc_id", "verdict.*")


def filter_by_rules(
    docs: DataFrame, rules: Sequence[ThresholdRule] = RULES
) -> DataFrame:
    """Return the rows that ``apply_rules`` marks as kept, preserving all columns."""
    return docs.filter(compile_rules(F.col("text"), rules)["kept"])


def quality_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and default rule results for every document in ``data_dir``."""
    return apply_rules(read_table(spark, data_dir, "documents"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _violates_rule(counts: Column, rule: ThresholdRule) -> Column:
    def compare_to_bound(bound: float) -> Column:
        fraction = Fraction(str(bound)).limit_denominator()
        total = counts[rule.per] if rule.per else F.lit(1)
        return counts[rule.count] * fraction.denominator - total * fraction.numerator

    too_low = F.lit(False) if rule.least is None else compare_to_bound(rule.least) < 0
    too_high = F.lit(False) if rule.most is None else compare_to_bound(rule.most) > 0
    return (counts["n_words"] >= rule.from_words) & (too_low | too_high)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Texts without any repeats skip the sort."""

    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["run"].isin(
                F.get(sorted_ngrams, i - 1)["run"], F.get(sorted_ngrams, i + 1)["run"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, count_non_overlapping), F.lit(0), lambda acc, n: acc + n
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("run"), i.alias("start"))
        )
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        starts = _evaluate_once(F.sort_array(indexed), find_duplicate_starts)
        return F.when(
            has_duplicates, _evaluate_once(starts, count_covered_words)
        ).otherwise(0)

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), build_ngram
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, _evaluate_once(ngrams, count_from_ngrams)
    ).otherwise(0)
