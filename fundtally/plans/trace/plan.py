"""Trace queries that derive monthly budget and revenue from the cube's fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundtally.functions.dates import month_label
from fundtally.functions.money import row_total, safe_ratio
from fundtally.operators import cube
from fundtally.operators.filters import filter_watchlist
from fundtally.operators.pivot import MAIN_SOURCES, pivot_revenue
from fundtally.operators.sets import union_by_name
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext


def facts_in_scope(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the unaggregated fact rows for the entity and year."""
    return JobContext(spark, data_dir, period).plan


def project_measures(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate every cube measure by snapshot and project."""
    return cube.aggregate_cube(
        JobContext(spark, data_dir, period).plan,
        ["snapshot_label", "project"],
        cube.MEASURES,
    )


def project_margins(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the budgeted surplus and the unplanned expense budget by snapshot and project."""
    return project_measures(spark, data_dir, period).select(
        "snapshot_label",
        "project",
        (col("revenue_budget") - col("expense_budget")).alias("surplus"),
        (col("expense_budget") - col("expense_planned")).alias("unplanned"),
    )


def project_coverage(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the ratio of full-year budgeted revenue to planned expense by snapshot and project."""
    coverage = safe_ratio("revenue_budget", "expense_planned").alias("coverage")
    return project_measures(spark, data_dir, period).select(
        "snapshot_label", "project", coverage
    )


def plan_lines(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the union of budgeted revenue and budgeted expense."""
    plan_df = JobContext(spark, data_dir, period).plan
    return union_by_name(
        [cube.budgeted_revenue(plan_df), cube.budgeted_expense(plan_df)]
    )


def budgeted_natures(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the natures that have an expense budget in the year."""
    ctx = JobContext(spark, data_dir, period)
    return cube.filter_nonempty_members(
        ctx.table("budget_natures"), ctx.plan, "nature_code", "expense_budget"
    )


def watched_budgets(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the budgeted expense for projects on the watchlist."""
    ctx = JobContext(spark, data_dir, period)
    return filter_watchlist(
        cube.budgeted_expense(ctx.plan), ctx.table("watched_projects")
    )


def month_budget(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the budgeted expense for each snapshot included in the monthly close."""
    return cube.budgeted_expense(JobContext(spark, data_dir, period).month_plan)


def month_budget_by_nature(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the (project, action, nature) cells with budgeted or planned expense in the month's snapshots."""
    plan_df = JobContext(spark, data_dir, period).month_plan
    return cube.get_nonempty_cells(
        plan_df,
        ["project", "action_name", "nature"],
        ["expense_budget", "expense_planned"],
    )


def month_budget_calendar(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate the budget in the month's snapshots by project and scheduled spending month."""
    plan_df = cube.with_month_no(JobContext(spark, data_dir, period).month_plan)
    cells_df = cube.get_nonempty_cells(
        plan_df, ["project", "month_no"], ["expense_budget"]
    )
    return cells_df.withColumn("month_label", month_label("month_no"))


def month_funding(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the revenue cells used in the monthly close: those with a project, a nature and a positive total."""
    return JobContext(spark, data_dir, period).revenue


def main_source_funding(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Pivot each project's revenue for the month on the three main sources and add their total."""
    pivoted_df = pivot_revenue(
        JobContext(spark, data_dir, period).revenue, MAIN_SOURCES
    )
    return pivoted_df.withColumn("revenue_main", row_total(MAIN_SOURCES))
