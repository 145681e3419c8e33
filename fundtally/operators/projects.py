"""Project-level aggregations, with cost centres and rules deduplicated to avoid double counting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, isnotnull, posexplode, when

from fundtally.functions.money import or_zero, safe_ratio, total
from fundtally.operators.filters import filter_not_null
from fundtally.operators.hierarchy import build_leaf_paths
from fundtally.operators.joins import lookup
from fundtally.operators.rules import AMOUNTS, DEFAULT_LABEL, deduplicate_rules

ACTION_KEY = ("project", "action_name")
PROJECT_COLUMNS = (
    "project",
    "rule_label",
    "revenue",
    "budget",
    "coefficient",
    "spent_month",
    "spent_ytd",
    *AMOUNTS,
)


def _filter_budget_rows(plan: DataFrame) -> DataFrame:
    return filter_not_null(plan, "project", "action_name", "expense_budget")


def aggregate_action_budgets(plan: DataFrame) -> DataFrame:
    """Sum the expense ``budget`` for each action."""
    return (
        _filter_budget_rows(plan)
        .groupBy(*ACTION_KEY)
        .agg(total("expense_budget").alias("budget"))
    )


def _aggregate_plan_cells(plan: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum ``amount`` per action budget and per revenue cell. Revenue rows have a null ``action_name``.

    Unpivoting both measures into one column lets all consumers share an aggregation that Spark computes once.
    """
    budget = when(isnotnull("action_name"), col("expense_budget"))
    revenue = when(isnotnull("nature"), col("revenue_budget"))
    is_revenue = col("measure") == 1
    revenue_keys = [
        when(is_revenue, col(name))
        for name in ("snapshot_label", "nature_code", "nature")
    ]
    return (
        filter_not_null(plan, "project", *by)
        .select("*", posexplode(array(budget, revenue)).alias("measure", "amount"))
        .filter(isnotnull("amount"))
        .groupBy(
            *by,
            "project",
            when(~is_revenue, col("action_name")).alias("action_name"),
            *revenue_keys
        )
        .agg(total("amount").alias("amount"))
    )


def aggregate_project_plans(plan: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``budget``, ``revenue`` and ``coefficient`` for each project with an expense budget, in one scan.

    Only positive revenue cells are included. Facts with a null in any extra grouping key in ``by`` are excluded.
    """
    amount = col("amount")
    is_budget = isnotnull("action_name")
    return (
        _aggregate_plan_cells(plan, by)
        .groupBy(*by, "project")
        .agg(
            total(when(is_budget, amount)).alias("budget"),
            total(when(~is_budget & (amount > 0), amount)).alias("revenue"),
        )
        .filter(isnotnull("budget"))
        .withColumn("coefficient", safe_ratio("revenue", "budget"))
    )


def with_single_rule(projects: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each project's ``rule_label`` from the deduplicated rules, defaulting to ``DEFAULT_LABEL``."""
    return projects.join(deduplicate_rules(rules), "project", "left").fillna(
        {"rule_label": DEFAULT_LABEL}
    )


def get_budgeted_cost_centers(
    plan: DataFrame, master: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct cost centres under each project's budgeted actions."""
    # Making the join key depend on the amount stops the join's null filter from being pushed below the
    # aggregation shared with ``aggregate_project_plans``.
    action = when(isnotnull("amount"), col("action_name")).alias("action_name")
    actions = _aggregate_plan_cells(plan, by).select(*by, "project", action)
    centers = lookup(build_leaf_paths(master), actions, ACTION_KEY, "inner")
    return centers.select(*by, "project", "cost_center").distinct()


def spend_by_owner(centers: DataFrame, spend: DataFrame) -> DataFrame:
    """Sum the amounts in ``spend`` for each project or action in ``centers``, joining on their common columns."""
    join_keys = [name for name in spend.columns if name in centers.columns]
    totals = [
        total(name).alias(name) for name in spend.columns if name not in join_keys
    ]
    return (
        lookup(centers, spend, join_keys, "inner")
        .groupBy(centers.drop("cost_center").columns)
        .agg(*totals)
    )


def build_project_figures(
    plan: DataFrame,
    master: DataFrame,
    spend: DataFrame,
    rules: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the rule inputs for each budgeted project: its label, plan figures and the total of each spend column."""
    join_keys = [*by, "project"]
    project_spend = spend_by_owner(get_budgeted_cost_centers(plan, master, by), spend)
    figures = with_single_rule(
        aggregate_project_plans(plan, by).join(project_spend, join_keys, "left"), rules
    )
    return figures.withColumns(
        {name: or_zero(name) for name in project_spend.columns if name not in join_keys}
    )
