"""Spend aggregations by cost centre, project, unit and hierarchy level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc

from fundtally.functions.codes import path_depth
from fundtally.functions.columns import sort_key
from fundtally.functions.money import safe_ratio, total, sum_or_zero
from fundtally.operators import ledger
from fundtally.operators.groups import top_n_per_group
from fundtally.operators.hierarchy import (
    get_cost_centers_by_owner,
    roll_up_tree,
    with_direct_spend,
)
from fundtally.operators.joins import lookup
from fundtally.operators.rules import add_rule_labels, deduplicate_rules
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext


def spend_by_cost_center(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly and year-to-date booked expense per cost centre, including those missing from the master data."""
    return JobContext(spark, data_dir, period).spend


def top_centers_per_project(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, n: int = 3
) -> DataFrame:
    """Return each project's top ``n`` cost centres by yearly spend, with their share of the project's spend."""
    ctx = JobContext(spark, data_dir, period)
    spend_df = ledger.yearly_spend(ctx.ledger, period.year).filter(col("spent") > 0)
    centers_df = lookup(
        get_cost_centers_by_owner(ctx.master, "project"),
        spend_df,
        ["cost_center"],
        "inner",
    )
    project_totals_df = centers_df.groupBy("project").agg(
        total("spent").alias("project_spent")
    )
    top_centers_df = top_n_per_group(
        centers_df, ["project"], [desc("spent"), asc("cost_center")], n, "rank_no"
    )
    percent_share = (100 * safe_ratio("spent", "project_spent")).alias("percent_share")
    return top_centers_df.join(project_totals_df, "project").select(
        "project", "rank_no", "cost_center", "spent", percent_share
    )


def unit_spend_by_rule(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate spend by unit, funding rule and month.

    A cost centre with multiple captions uses the first in sort order, so totals reconcile with the ledger's expense.
    """
    ctx = JobContext(spark, data_dir, period)
    owners_df = (
        ctx.centers.groupBy("cost_center")
        .agg(F.min(sort_key("project", "unit_name")).alias("owner"))
        .select("cost_center", "owner.project", "owner.unit_name")
    )
    project_spend_df = (
        lookup(
            ledger.monthly_expense(ctx.ledger, period.year), owners_df, ["cost_center"]
        )
        .groupBy("unit_name", "project", "month_no")
        .agg(total("amount").alias("amount"))
    )
    return (
        add_rule_labels(project_spend_df, deduplicate_rules(ctx.rules))
        .groupBy("unit_name", "rule_label", "month_no")
        .agg(sum_or_zero("amount").alias("spent"), count("project").alias("n_projects"))
    )


def cost_center_tree_rollup(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the year's direct and rolled-up expense for each node in the cost centre hierarchy."""
    ctx = JobContext(spark, data_dir, period)
    nodes_df = with_direct_spend(
        ctx.master, ledger.yearly_spend(ctx.ledger, period.year), "own_spent"
    )
    depth = path_depth("code").alias("tree_depth")
    rollup_df = roll_up_tree(nodes_df, "own_spent", "total_spent")
    return rollup_df.select(
        "company_id",
        "code",
        "caption",
        depth,
        "n_descendants",
        "own_spent",
        "total_spent",
    )
