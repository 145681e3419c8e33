"""Trace queries that derive report rows from monthly budget, revenue and spend."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fundtally.functions.money import total
from fundtally.operators import anchors, projects, report
from fundtally.operators.groups import flag_first_row, with_group_totals
from fundtally.operators.joins import lookup
from fundtally.operators.report import REPORT_FIGURES, ROW_KEY
from fundtally.operators.rules import (
    AMOUNTS,
    FULL_LABELS,
    PROPORTIONAL_LABELS,
    STANDARD_RULES,
)
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext


def classified_actions(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the month's budget by project, action and rule label."""
    return JobContext(spark, data_dir, period).actions


def labels_in_use(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the distinct (project, rule label) pairs for the month."""
    return (
        JobContext(spark, data_dir, period)
        .actions.select("project", "rule_label")
        .distinct()
    )


def project_labels(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Resolve one rule label per budgeted project, falling back to the default if the rule list has none."""
    ctx = JobContext(spark, data_dir, period)
    return projects.with_single_rule(
        projects.aggregate_project_plans(ctx.month_plan).select("project"), ctx.rules
    )


def project_coefficients(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each project's revenue-to-budget ratio."""
    return projects.aggregate_project_plans(
        JobContext(spark, data_dir, period).month_plan
    )


def actions_with_project_budget(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Add the project's total budget to each action row."""
    actions_df = JobContext(spark, data_dir, period).actions
    return with_group_totals(
        actions_df, ["project"], project_budget=total("expense_budget")
    )


def actions_with_project_revenue(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Join each action's budget to its project's revenue by source, which is null if the project has none."""
    ctx = JobContext(spark, data_dir, period)
    return lookup(
        ctx.actions,
        report.aggregate_project_revenues(ctx.revenue, ctx.rules),
        ["project"],
    )


def action_center_rows(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Expand each action to one row per cost centre."""
    return JobContext(spark, data_dir, period).lines


def rows_with_spend(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Join each report row to its cost centre's spend."""
    ctx = JobContext(spark, data_dir, period)
    return report.with_spend(ctx.lines.select(*ROW_KEY), ctx.spend)


def rows_with_project_spend(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each report row's spend with its project's monthly and year-to-date totals."""
    totals = {
        "project_spent_month": total("spent_month"),
        "project_spent_ytd": total("spent_ytd"),
    }
    return with_group_totals(
        rows_with_spend(spark, data_dir, period), ["project"], **totals
    )


def first_rows(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Flag the first row of each project, which is its anchor unless overridden."""
    return flag_first_row(
        JobContext(spark, data_dir, period).lines.select(*ROW_KEY),
        ["project"],
        anchors.ROW_ORDER,
    )


def anchor_rows(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Flag the anchor rows after applying overrides."""
    ctx = JobContext(spark, data_dir, period)
    keys_df = ctx.lines.select(*ROW_KEY)
    return anchors.flag_anchor_rows(
        keys_df, anchors.find_anchors(keys_df, ctx.overrides)
    )


def masked_totals(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the seven project totals as reported: populated on anchor rows and 0 elsewhere."""
    return (
        JobContext(spark, data_dir, period)
        .base()
        .select(*ROW_KEY, "is_anchor", *report.MASKED_COLUMNS)
    )


def calculated_rows(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return every row with the amounts calculated by its rule, before the report filter is applied."""
    return STANDARD_RULES.apply(
        JobContext(spark, data_dir, period).base(), REPORT_FIGURES
    )


def _select_calculation_details(
    df: DataFrame, condition: Column, *input_columns: str
) -> DataFrame:
    return df.filter(condition).select(*ROW_KEY, *input_columns, *AMOUNTS)


def proportional_workings(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the rows under the proportional rule, with the spend and coefficient used to calculate their amounts."""
    matches_rule = col("rule_label").isin(*PROPORTIONAL_LABELS)
    input_columns = ("project_spent_month", "project_spent_ytd", "coefficient")
    return _select_calculation_details(
        calculated_rows(spark, data_dir, period), matches_rule, *input_columns
    )


def full_workings(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the rows whose rule recognises all revenue at once, with their project revenue."""
    matches_rule = col("rule_label").isin(*FULL_LABELS)
    return _select_calculation_details(
        calculated_rows(spark, data_dir, period), matches_rule, "project_revenue"
    )


def rows_without_rule(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the rows that match no calculation rule, with the spend for which no revenue is recognised."""
    is_unmatched = ~col("rule_label").isin(STANDARD_RULES.labels)
    return _select_calculation_details(
        calculated_rows(spark, data_dir, period), is_unmatched, "project_spent_ytd"
    )


def reportable_rows(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Preview the rows and amounts of the monthly close without writing a report."""
    return report.filter_reportable(calculated_rows(spark, data_dir, period)).select(
        *ROW_KEY, *AMOUNTS
    )
