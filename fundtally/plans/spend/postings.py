"""Audit checks on the ledger's expense postings. All checks deduplicate copies of the same entry."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from fundtally.operators import postings
from fundtally.operators.ledger import get_expense_postings
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate expenses entered under different entry ids and report the overstated amount."""
    return postings.find_duplicates(
        get_expense_postings(JobContext(spark, data_dir).ledger)
    )


def reversal_matching(
    spark: SparkSession, data_dir: str, within_days: int = 60
) -> DataFrame:
    """Match each negative expense to the posting it reverses and flag whether it affects an earlier month."""
    return postings.match_reversals(
        get_expense_postings(JobContext(spark, data_dir).ledger), within_days
    )


def spend_outliers(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    min_entries: int = 20,
    deviations: int = 10,
) -> DataFrame:
    """Find the year's unusually large postings within each cost centre that has enough entries for a baseline."""
    return postings.find_outliers(
        get_expense_postings(JobContext(spark, data_dir).ledger, period.year),
        min_entries,
        deviations,
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    interval: Decimal = Decimal(50_000),
    start: Decimal = Decimal(25_000),
) -> DataFrame:
    """Return a deterministic sample of the year's postings, with selection probability proportional to amount."""
    return postings.monetary_unit_sample(
        get_expense_postings(JobContext(spark, data_dir).ledger, period.year),
        interval,
        start,
    )
