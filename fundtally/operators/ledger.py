"""Ledger filters and expense aggregations by day, month and cost centre."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    inline,
    lit,
    struct,
    when,
)

from fundtally.functions.codes import code_suffix
from fundtally.functions.columns import month_column_name
from fundtally.functions.dates import timestamp_ntz_literal, month_start
from fundtally.functions.money import row_total, total, sum_or_zero
from fundtally.operators.filters import filter_not_null

# Values of the ledger's ``kind`` column.
EXPENSE = "DESPESA"
REVENUE = "RECEITA"
TRANSFER = "TRANSFERÊNCIA"

# Optional partition column of a stored ledger, holding ``posted_at`` as yyyymm.
POSTED_MONTH_COLUMN = "posted_month"


def filter_posted_between(
    ledger: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Filter postings to ``[start, end)``, pruning partitions where possible. Both bounds must be month starts."""
    if POSTED_MONTH_COLUMN in ledger.columns:
        start_month, end_month = (
            bound.year * 100 + bound.month for bound in (start, end)
        )
        ledger = ledger.filter(
            col(POSTED_MONTH_COLUMN).between(start_month, end_month - 1)
        )
    return ledger.filter(
        (col("posted_at") >= timestamp_ntz_literal(start))
        & (col("posted_at") < timestamp_ntz_literal(end))
    )


def posted_in(
    ledger: DataFrame, first_year: int, last_year: int, through_month: int = 12
) -> DataFrame:
    """Return postings from January of ``first_year`` to ``through_month`` of ``last_year``, inclusive."""
    return filter_posted_between(
        ledger, month_start(first_year, 1), month_start(last_year, through_month + 1)
    )


def filter_ledger_scope(
    ledger: DataFrame,
    year: int | None = None,
    through_month: int = 12,
    kind: str = EXPENSE,
) -> DataFrame:
    """Filter postings by ``kind`` and, if ``year`` is given, to that year up to and including ``through_month``."""
    ledger = ledger.filter(col("kind") == kind)
    return ledger if year is None else posted_in(ledger, year, year, through_month)


def get_expense_postings(
    ledger: DataFrame, year: int | None = None, through_month: int = 12
) -> DataFrame:
    """Return the period's expense postings, with ``cost_center`` derived from the account code suffix."""
    return filter_ledger_scope(ledger, year, through_month).withColumn(
        "cost_center", code_suffix("account_code")
    )


def once_per_entry(postings: DataFrame, *columns: str) -> DataFrame:
    """Select ``entry_id`` and ``columns``, removing duplicates caused by repeated ledger loads."""
    return postings.select("entry_id", *columns).distinct()


def daily_expense(ledger: DataFrame, year: int) -> DataFrame:
    """Sum a year's expenses by posting date and cost centre."""
    return (
        get_expense_postings(ledger, year)
        .groupBy("posted_at", "cost_center")
        .agg(total("amount").alias("amount"))
    )


def monthly_expense(ledger: DataFrame, year: int | None = None) -> DataFrame:
    """Sum expenses by fiscal year, month and cost centre."""
    return (
        get_expense_postings(ledger, year)
        .groupBy(
            F.year("posted_at").alias("fiscal_year"),
            F.month("posted_at").alias("month_no"),
            "cost_center",
        )
        .agg(total("amount").alias("amount"))
    )


def export_order() -> list[Column]:
    """Return the sort order for the daily expense export."""
    return [asc_nulls_last("posted_at"), desc_nulls_last("cost_center")]


def yearly_spend(ledger: DataFrame, year: int) -> DataFrame:
    """Sum each cost centre's expenses for the full year as ``spent``."""
    return (
        get_expense_postings(ledger, year)
        .groupBy("cost_center")
        .agg(sum_or_zero("amount").alias("spent"))
    )


def sum_month_and_ytd(amount: Column, month: int, prefix: str) -> list[Column]:
    """Build aggregates that compute ``<prefix>_month`` and ``<prefix>_ytd`` in one pass over year-to-date postings."""
    month_amount = when(F.month("posted_at") == month, amount)
    return [
        sum_or_zero(month_amount).alias(f"{prefix}_month"),
        sum_or_zero(amount).alias(f"{prefix}_ytd"),
    ]


def spend_by_cost_center(ledger: DataFrame, year: int, month: int) -> DataFrame:
    """Compute ``spent_month`` and ``spent_ytd`` for each cost centre."""
    postings = filter_not_null(
        get_expense_postings(ledger, year, month), "account_code"
    )
    return postings.groupBy("cost_center").agg(
        *sum_month_and_ytd(col("amount"), month, "spent")
    )


def spend_by_closing_month(
    ledger: DataFrame, year: int, months: Sequence[int], side_by_side: bool = False
) -> DataFrame:
    """Compute ``spend_by_cost_center`` for several months, keyed by ``month_no``, in a single ledger scan.

    ``side_by_side`` returns wide format: one row per cost centre, with a column for each month and measure, named
    by ``month_column_name``.
    """
    month_cols = {month: f"in_{month}" for month in range(1, max(months) + 1)}
    monthly_spend = (
        filter_not_null(get_expense_postings(ledger, year, max(months)), "account_code")
        .groupBy("cost_center", F.month("posted_at").alias("month_no"))
        .agg(total("amount").alias("amount"))
        .groupBy("cost_center")
        .agg(
            *(
                sum_or_zero(when(col("month_no") == m, col("amount"))).alias(
                    month_cols[m]
                )
                for m in month_cols
            )
        )
    )

    def build_spend_columns(month: int) -> list[Column]:
        amounts = {
            "spent_month": col(month_cols[month]),
            "spent_ytd": row_total(month_cols[m] for m in range(1, month + 1)),
        }
        return [
            amount.alias(month_column_name(name, month) if side_by_side else name)
            for name, amount in amounts.items()
        ]

    if side_by_side:
        return monthly_spend.select(
            "cost_center",
            *(amount for month in months for amount in build_spend_columns(month)),
        )
    month_structs = [
        struct(lit(month).alias("month_no"), *build_spend_columns(month))
        for month in months
    ]
    return monthly_spend.select("cost_center", inline(array(*month_structs)))
