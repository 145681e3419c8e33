"""Tests for column functions, using explicit cases and exact arithmetic as a reference."""

import math
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from fundtally.functions import codes, dates, money
from fundtally.functions.text import normalize_text


def assert_column_function_results(
    spark, function, cases: dict, value_type: str = "string"
) -> None:
    input_df = spark.createDataFrame(zip(cases), f"value {value_type}")
    assert dict(input_df.select("value", function(col("value"))).collect()) == cases


def test_path_prefix_returns_shorter_codes_unchanged(spark):
    cases = {
        "1.22.333.4": "1.22",
        "1.22": "1.22",
        "1": "1",
        "": "",
        ".1.2": ".1",
        None: None,
    }
    assert_column_function_results(
        spark, lambda code: codes.path_prefix(code, 2), cases
    )


def test_parent_path(spark):
    assert_column_function_results(
        spark,
        codes.parent_path,
        {"1.22.333": "1.22", "1.": "1", ".1": "", "1": None, None: None},
    )


def test_code_length_ignores_only_trailing_spaces(spark):
    assert_column_function_results(
        spark, codes.code_length, {"abc  ": 3, " abc": 4, "abc\t": 4, None: None}
    )


def test_code_suffix_is_not_trimmed(spark):
    cases = {
        "3.1.1.01.0000001.0001.001": "0000001.0001.001",
        "0000001.0001.001 ": "000001.0001.001 ",
        "12": "12",
    }
    assert_column_function_results(spark, codes.code_suffix, cases)


def test_month_label_is_null_for_invalid_months(spark):
    assert_column_function_results(
        spark,
        dates.month_label,
        {2: "Fev", 12: "Dez", 0: None, -1: None, 13: None, None: None},
        "int",
    )


def test_label_matches_month_requires_slash_and_ignores_case(spark):
    cases = {
        "15/Fev": True,
        "2025/FEV": True,
        "1/fevereiro": True,
        "Fev": False,
        "15/Jan": False,
        None: None,
    }
    assert_column_function_results(
        spark, lambda label: dates.label_matches_month(label, 2), cases
    )
    assert_column_function_results(
        spark,
        lambda label: dates.label_matches_month(label, 99),
        dict.fromkeys(cases, False),
    )


def test_label_equals_treats_label_as_literal(spark):
    cases = {"VERSÃO 1.0 (A)": True, "Versão 1x0 (a)": False, "Versão 1.0 (a)\n": False}
    assert_column_function_results(
        spark, lambda label: dates.label_equals(label, "Versão 1.0 (a)"), cases
    )


def test_parse_timestamp_accepts_only_supported_formats(spark):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        " 01/06/2025 ": datetime(2025, 6, 1),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    invalid_inputs = [
        "2025-02-29",
        "31/06/2025",
        "2025-6-1",
        "2025-06-01T00:00:00",
        "2025-06-01\n",
        "2025",
        "",
        None,
    ]
    assert_column_function_results(
        spark, dates.parse_timestamp, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_timestamp_with_custom_pattern(spark):
    cases = {
        "09.03.2025 02h30": datetime(2025, 3, 9, 2, 30),
        "31.06.2025 00h00": None,
        "2025-03-09": None,
    }
    assert_column_function_results(
        spark,
        lambda text: dates.parse_timestamp(text, pattern="dd.MM.yyyy HH'h'mm"),
        cases,
    )


def test_strict_parsing_raises_on_invalid_date_but_allows_null(spark):
    def parse_strict(text):
        return dates.parse_timestamp(text, strict=True)

    assert_column_function_results(
        spark, parse_strict, {"2025-06-01": datetime(2025, 6, 1), None: None}
    )
    with pytest.raises(PySparkException, match="Unreadable date: 31/06/2025"):
        assert_column_function_results(spark, parse_strict, {"31/06/2025": None})


def test_parse_amount(spark):
    valid_cases = {
        "-0.5": Decimal("-0.50"),
        "9" * 16 + ".99": Decimal("9" * 16 + ".99"),
    }
    invalid_inputs = [
        "9" * 17,
        "1.234",
        "1,5",
        ".5",
        "+1",
        " 1",
        "1\n",
        "1e2",
        "NaN",
        "٣",
        "",
        None,
    ]
    assert_column_function_results(
        spark, money.parse_amount, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_safe_ratio_is_null_for_zero_or_null_divisor(spark):
    assert_column_function_results(
        spark,
        lambda divisor: money.safe_ratio(lit(1), divisor),
        {4: 0.25, 0: None, None: None},
        "int",
    )


def test_rounded_ratio_matches_exact_fractions(spark):
    rng = Random(7)
    cents = [
        [rng.randint(-bound, bound) for _ in range(3)]
        for bound in (10, 10**3, 10**15)
        for _ in range(300)
    ]
    # Exact rounding ties, and values that differ from a tie only at the seventh decimal place or later.
    cents += [
        [sign * (10**12 + offset), 1, 2 * 10**12]
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    cents += [
        [10**12, 1, sign * (2 * 10**12 + offset)]
        for sign in (1, -1)
        for offset in (-1, 1)
    ]
    amounts = [[Decimal(n).scaleb(-2) for n in row] for row in cents]
    amounts_df = spark.createDataFrame(
        amounts, "a decimal(38,2), b decimal(38,2), c decimal(38,2)"
    )
    for a, b, c, actual in amounts_df.withColumn(
        "found", money.rounded_ratio(col("a") * col("b"), "c")
    ).collect():
        if c == 0:
            assert actual is None
            continue
        exact = Fraction(a) * Fraction(b) / Fraction(c)
        rounded_abs = Fraction(math.floor(abs(exact) * 100 + Fraction(1, 2)), 100)
        assert Fraction(actual) == (rounded_abs if exact > 0 else -rounded_abs)


def test_rounded_ratio_rounds_down_just_below_half_cent(spark):
    def divide_125_by(denominator):
        return money.rounded_ratio(lit(125).cast(money.TOTAL_TYPE), denominator)

    assert_column_function_results(
        spark,
        divide_125_by,
        {Decimal("25000.00"): money.CENT, Decimal("25000.01"): 0},
        money.TOTAL_TYPE,
    )


def test_format_money(spark):
    cases = {
        "1234.5": "1,234.50",
        "-0.065": "-0.07",
        "0.125": "0.13",
        "-0.004": "0.00",
        "-1000000": "-1,000,000.00",
    }
    assert_column_function_results(
        spark,
        money.format_money,
        {Decimal(value): text for value, text in cases.items()},
        "decimal(18,3)",
    )


def test_normalize_text(spark):
    cases = {
        " 3º Núcleo, Sul.": "3o nucleo sul",
        "\tNúcleo ": "nucleo",
        "Oﬁcina  de AÇÃO": "oficina  de acao",
        "fim .": "fim ",
        "㎒": "MHz",
        None: "",
    }
    assert_column_function_results(spark, normalize_text, cases)
