"""Allocation of project revenue to funding sources, cost centres, actions and individual postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, lit

from fundtally.functions.money import safe_ratio, total
from fundtally.operators import cube, ledger, projects
from fundtally.operators.allocation import allocate_with_caps, prorate_to_the_cent
from fundtally.operators.filters import filter_not_null
from fundtally.operators.hierarchy import get_cost_centers_by_owner
from fundtally.operators.joins import lookup
from fundtally.operators.report import get_funding_revenue, with_spend
from fundtally.operators.rules import (
    AMOUNTS,
    PROPORTIONAL_LABELS,
    STANDARD_RULES,
    Figures,
)
from fundtally.operators.versions import build_plan_versions, join_effective_plan
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext
from fundtally.scratch import materialize


def appropriation_by_source(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Split each project's amounts by funding source and compute the balance to book net of executed revenue."""
    ctx = JobContext(spark, data_dir, period)
    measures = cube.REVENUE_MEASURES
    sources_df = (
        cube.get_nonempty_cells(
            filter_not_null(ctx.month_plan, "project", "nature"),
            cube.REVENUE_GRAIN,
            measures,
        )
        .groupBy("project", "nature")
        .agg(*(total(greatest(name, lit(0))).alias(name) for name in measures))
        .filter(col("revenue_budget") > 0)
    )
    # Apply the project's rule to each funding source as if it were the project's only revenue.
    figures = Figures(revenue="revenue_budget")
    amounts_df = lookup(sources_df, ctx.figures, ["project"], "inner")
    amounts_df = STANDARD_RULES.apply(
        amounts_df.withColumn("coefficient", safe_ratio("revenue_budget", "budget")),
        figures,
    )
    _, rounded_ytd = STANDARD_RULES.amounts(figures.rounded())
    left_to_book = (rounded_ytd - col("revenue_actual")).alias("left_to_book")
    return filter_not_null(amounts_df, "appropriated_ytd").select(
        "project", "nature", *measures, *AMOUNTS, left_to_book
    )


def appropriation_by_center(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Allocate each proportional project's year-to-date revenue to its cost centres, rounded to the cent.

    The rounding remainder goes to the centre with the largest spend, so allocations sum exactly to the project total.
    """
    ctx = JobContext(spark, data_dir, period)
    plans_df = projects.with_single_rule(
        projects.aggregate_project_plans(ctx.month_plan), ctx.rules
    )
    plans_df = plans_df.filter(
        col("rule_label").isin(*PROPORTIONAL_LABELS) & isnotnull("coefficient")
    )
    centers_df = lookup(
        projects.get_budgeted_cost_centers(ctx.month_plan, ctx.master),
        plans_df,
        ["project"],
        "inner",
    )
    centers_df = with_spend(centers_df, ctx.spend).select(
        "project", "cost_center", "spent_ytd", "revenue", "budget"
    )
    allocations_df = prorate_to_the_cent(
        materialize(centers_df),
        ["project"],
        "cost_center",
        "spent_ytd",
        "revenue",
        "budget",
    )
    return allocations_df.drop("revenue", "budget")


def capped_action_allocation(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Allocate each project's revenue to its actions, weighted by spend and capped at each action's budget."""
    ctx = JobContext(spark, data_dir, period)
    budgets_df = projects.aggregate_action_budgets(ctx.snapshot_plan)
    center_spend_df = ledger.yearly_spend(ctx.ledger, period.year)
    action_spend_df = projects.spend_by_owner(
        get_cost_centers_by_owner(ctx.master, *projects.ACTION_KEY), center_spend_df
    )
    actions_df = budgets_df.join(action_spend_df, list(projects.ACTION_KEY)).filter(
        (col("budget") > 0) & (col("spent") > 0)
    )
    project_revenue_df = (
        get_funding_revenue(ctx.snapshot_plan)
        .groupBy("project")
        .agg(total("revenue_budget").alias("pot"))
    )
    return allocate_with_caps(
        actions_df,
        project_revenue_df,
        ["project"],
        "action_name",
        weight="spent",
        cap="budget",
    )


def postings_at_plan_in_force(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each expense posting's funded amount using the coefficient of the plan snapshot effective on its date."""
    ctx = JobContext(spark, data_dir, period)
    postings_df = filter_not_null(
        ledger.get_expense_postings(ctx.ledger, period.year), "amount"
    )
    deduplicated_df = ledger.once_per_entry(
        postings_df, "posted_at", "cost_center", "amount"
    )
    project_postings_df = lookup(
        deduplicated_df,
        get_cost_centers_by_owner(ctx.master, "project"),
        ["cost_center"],
        "inner",
    )
    postings_with_plan_df = join_effective_plan(
        project_postings_df, build_plan_versions(ctx.plan, ctx.snapshots), period.year
    )
    funded_amount = (col("amount") * col("coefficient")).alias("funded_amount")
    return postings_with_plan_df.select(
        "entry_id", "project", "amount", "snapshot_label", "coefficient", funded_amount
    )
