"""Tests for column functions: rounding, risk bands, codes, dates and text."""

import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from quotewright import Lookback, TrimRule
from quotewright.functions import codes, csv_text, dates, money, risk, text

AMOUNTS = st.decimals(-(10**11), 10**11, places=5)
QUANTITIES = st.decimals(-(10**9), 10**9, places=5)
batch_settings = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def round_half_up(value: Fraction, places: int) -> Fraction:
    unscaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(unscaled if value >= 0 else -unscaled, 10**places)


@batch_settings
@given(st.lists(st.tuples(AMOUNTS, QUANTITIES), min_size=40, max_size=40))
@example(
    [
        (Decimal("2.675"), Decimal(1)),
        (Decimal("-2.675"), Decimal(1)),
        (Decimal(1), Decimal(0)),
    ]
)
# These results fall just below a rounding midpoint, so double rounding would round them up.
@example(
    [
        (Decimal(4999), Decimal("9998000000.00001")),
        (Decimal("0.00001"), Decimal("0.49999")),
    ]
)
def test_quotients_and_products_are_rounded_once(spark, pairs):
    result_df = spark.createDataFrame(pairs, "a decimal(17,5), b decimal(15,5)").select(
        "a",
        "b",
        money.safe_divide("a", "b"),
        money.safe_divide("a", "b", 2),
        money.scaled_quantity("a", "b"),
    )
    for a, b, quotient_6dp, quotient_2dp, product in result_df.collect():
        a, b = Fraction(a), Fraction(b)
        assert quotient_6dp == (round_half_up(a / b, 6) if b else None)
        assert quotient_2dp == (round_half_up(a / b, 2) if b else None)
        assert product == round_half_up(a * b, 5)


def test_whole_units_truncates_toward_zero(spark):
    values = [Decimal("2.9"), Decimal("-2.9"), Decimal("0.5"), None]
    assert evaluate(spark, money.whole_units("x"), values, "decimal(15,5)") == [
        2,
        -2,
        0,
        0,
    ]


def test_risk_band_lower_bound_is_inclusive(spark):
    revenues = [*map(Decimal, ("-5", "999.99", "1000", "10000", "50000")), None]
    ratings = evaluate(
        spark, risk.potential_revenue_risk("x"), revenues, "decimal(28,2)"
    )
    assert ratings == ["Low", "Low", "Medium", "High", "Very High", None]


def test_annual_risk_uses_unrounded_average(spark):
    totals = [*map(Decimal, ("59999.99999", "60000", "300000", "1500000"))]
    ratings = evaluate(spark, risk.annual_revenue_risk("x", 6), totals, "decimal(28,5)")
    assert ratings == ["Low", "Medium", "High", "Very High"]


def test_normalize_code_uppercases_and_trims_only_trailing_spaces(spark):
    raw_codes = ["ø18-hülse  ", " 007", "a\t", "a\N{NO-BREAK SPACE}", "   ", None]
    expected = ["Ø18-HÜLSE", " 007", "A\t", "A\N{NO-BREAK SPACE}", "", None]
    assert evaluate(spark, codes.normalize_code("x"), raw_codes) == expected


def test_parse_quantity_accepts_plain_numbers_and_returns_null_otherwise(spark):
    valid = {" 16 ": 16, "007": 7, "-2.5": Decimal("-2.5"), "9999999999": 9999999999}
    invalid = [
        "TBD",
        "1,200",
        "5-10",
        "1.",
        ".5",
        "+1",
        "1e3",
        "1.123456",
        "12345678901",
        "1\n",
        "٣",
        "",
    ]
    parsed = evaluate(spark, csv_text.parse_quantity("x"), [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_words_returns_distinct_ascii_tokens(spark):
    texts = ["Shaft, SHAFT 10mm/left", "Hülse \N{KELVIN SIGN}", "--", None]
    assert evaluate(spark, text.words("x"), texts) == [
        ["shaft", "10mm", "left"],
        ["h", "lse"],
        [],
        [],
    ]


def test_sanitize_text_removes_control_characters_before_normalizing_newlines(spark):
    texts = ["a\r\x00\nb\rc", "\x07", " \N{GRINNING FACE}\t"]
    assert evaluate(spark, text.sanitize_text("x"), texts) == [
        "a\nb\nc",
        None,
        texts[2],
    ]


def test_weeks_start_on_monday_at_midnight(spark):
    timestamps = [datetime(2025, 6, 29, 23, 59, 59), datetime(2025, 6, 30)]
    weeks = evaluate(spark, dates.week_start("x"), timestamps, "timestamp_ntz")
    assert weeks == [date(2025, 6, 23), date(2025, 6, 30)]


def test_lookback_preserves_time_of_day_and_handles_leap_days():
    lookback = Lookback(datetime(2024, 2, 29, 12, 30), years=5)
    assert lookback.start == datetime(2019, 2, 28, 12, 30)
    assert list(lookback.calendar_years) == [2019, 2020, 2021, 2022, 2023, 2024]


def test_lookback_and_trim_rule_reject_invalid_arguments():
    with pytest.raises(ValueError, match="years"):
        Lookback(years=-1)
    with pytest.raises(ValueError, match="first_rank"):
        TrimRule(first_rank=5, last_rank=4)
