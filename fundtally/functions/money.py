"""Sums, ratios, exact rounding and formatting for monetary amounts.

Amounts are kept as decimals, so totals never depend on partitioning. Ratios are doubles.
"""

import operator
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    signum,
    try_divide,
    when,
)

from fundtally.functions.columns import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"
CENT = Decimal("0.01")

_AMOUNT_PATTERN = r"\A-?\d{1,16}(\.\d{1,2})?\z"


def or_zero(amount: ColumnOrName) -> Column:
    """Return the amount, or 0 if it is null."""
    return coalesce(amount, lit(0))


def total(amount: ColumnOrName) -> Column:
    """Return the exact sum of a group, or null if it has no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Return the exact sum of a group, or 0 if it has no non-null values."""
    return or_zero(total(amount))


def row_total(amounts: Iterable[ColumnOrName]) -> Column:
    """Sum the given columns row-wise, treating nulls as 0."""
    return reduce(operator.add, map(or_zero, amounts), lit(0)).cast(TOTAL_TYPE)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0 or either operand is null."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Round the exact quotient of two decimals to two places, half away from zero; null if the denominator is 0.

    Decimal division itself rounds to six places, so 0.0049999 can become 0.005 and then round up to 0.01.
    Multiplying back by the denominator detects this double rounding exactly.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    rounded = try_divide(F.abs(numerator), F.abs(denominator)).cast(TOTAL_TYPE)
    # Subtraction preserves the scale, whereas comparing wide decimals directly would cast both to the smaller scale.
    needs_correction = (
        signum((rounded - CENT / 2) * F.abs(denominator) - F.abs(numerator)) > 0
    )
    magnitude = rounded - needs_correction.cast("int") * CENT
    return (
        magnitude * when((numerator < 0) == (denominator < 0), 1).otherwise(-1)
    ).cast(TOTAL_TYPE)


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount with an optional minus sign, up to 16 integer digits and up to two decimals; otherwise null."""
    text = as_column(text)
    return when(text.rlike(_AMOUNT_PATTERN), text).try_cast(AMOUNT_TYPE)


def format_money(amount: ColumnOrName) -> Column:
    """Format an amount like ``1,234.50``, rounding half away from zero. Values that round to zero are unsigned."""
    return format_number(as_column(amount).cast(TOTAL_TYPE), 2)


def format_percent(percentage: ColumnOrName) -> Column:
    """Format a value already expressed in percent, e.g. 1250 as ``1250.00%``."""
    return concat(as_column(percentage).cast(TOTAL_TYPE).cast("string"), lit("%"))
