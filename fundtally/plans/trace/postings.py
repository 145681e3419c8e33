"""Trace queries that derive monthly spend from ledger postings and the cost centre master."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fundtally.functions.codes import (
    extract_nature_code,
    code_length,
    code_suffix,
    path_prefix,
)
from fundtally.functions.dates import month_start, parse_timestamp
from fundtally.operators import hierarchy, ledger
from fundtally.operators.filters import filter_date_month, filter_year_to_date
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext


def expense_postings(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the unaggregated expense postings for the year."""
    return ledger.filter_ledger_scope(JobContext(spark, data_dir).ledger, period.year)


def accounts_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ledger rows per account code and extract the nature and cost centre from each code."""
    accounts_df = (
        JobContext(spark, data_dir)
        .ledger.groupBy("account_code")
        .agg(count("*").alias("n_rows"))
    )
    code = col("account_code")
    return accounts_df.withColumns(
        {"nature_code": extract_nature_code(code), "cost_center": code_suffix(code)}
    )


def ordered_daily_expense(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the year's daily expense, sorted in export order."""
    return ledger.daily_expense(
        JobContext(spark, data_dir).ledger, period.year
    ).orderBy(ledger.export_order())


def _get_daily_expense_since(ctx: JobContext, first_month: int) -> DataFrame:
    """Aggregate daily expense, filtering by date range first because a month-number filter cannot prune the scan."""
    year = ctx.period.year
    last_month = ctx.period.month
    postings_df = ledger.filter_posted_between(
        ctx.ledger, month_start(year, first_month), month_start(year, last_month + 1)
    )
    return ledger.daily_expense(postings_df, year)


def daily_expense_in_month(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the daily expense used for the report's monthly figures."""
    return filter_date_month(
        _get_daily_expense_since(JobContext(spark, data_dir, period), period.month),
        period.month,
    )


def daily_expense_to_date(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the daily expense used for the report's year-to-date figures."""
    return filter_year_to_date(
        _get_daily_expense_since(JobContext(spark, data_dir, period), 1), period.month
    )


def monthly_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all ledger expense by year, month and cost centre. Undated postings have a null year and month."""
    return ledger.monthly_expense(JobContext(spark, data_dir).ledger)


def feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count correction feed rows per date string and add the parsed timestamp, or null if parsing fails."""
    dates_df = (
        JobContext(spark, data_dir)
        .table("ledger_feed")
        .groupBy("posted_text")
        .agg(count("*").alias("n_rows"))
    )
    return dates_df.withColumn("posted_at", parse_timestamp("posted_text"))


def code_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count master rows by company, active flag and code length, the criteria that identify a cost centre."""
    grouped = JobContext(spark, data_dir).master.groupBy(
        "company_id", "active", code_length("code").alias("code_length")
    )
    return grouped.agg(count("*").alias("n_rows"))


def live_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master rows that qualify as cost centres (active leaf nodes)."""
    return hierarchy.filter_active_leaves(JobContext(spark, data_dir).master)


def ancestor_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join keys used to look up each master row's project and action."""
    ancestor_columns = [
        path_prefix("code", 1).alias("project_code"),
        path_prefix("code", 2).alias("action_code"),
    ]
    return JobContext(spark, data_dir).master.select(
        "company_id", "code", *ancestor_columns
    )


def centers_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's cost centres with their project and action, before merging across companies."""
    master_df = JobContext(spark, data_dir).master
    return hierarchy.with_ancestors(
        hierarchy.filter_active_leaves(master_df).select(
            "company_id", "code", "caption"
        ),
        master_df,
    )
