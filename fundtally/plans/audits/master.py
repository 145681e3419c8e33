"""Audit the cost centre master for data quality issues that cause spend to be dropped or double-counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    when,
)

from fundtally.functions.codes import CENTER_CODE_LENGTH, parent_path, path_depth
from fundtally.functions.money import or_zero, sum_or_zero
from fundtally.operators.filters import filter_snapshot
from fundtally.operators.graphs import connected_components
from fundtally.operators.groups import with_group_totals
from fundtally.operators.hierarchy import (
    ACTIVE,
    CLOSED,
    get_cost_centers_by_owner,
    resolve_active_successors,
    with_direct_spend,
)
from fundtally.operators.joins import lookup
from fundtally.operators.ledger import yearly_spend
from fundtally.operators.projects import ACTION_KEY, aggregate_action_budgets
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext
from fundtally.scratch import materialize


def hierarchy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the cost centre hierarchy, returning one row per master record and failed check."""
    master_df = JobContext(spark, data_dir).master
    active = col("active")
    caption = col("caption")
    parents_df = master_df.select(
        "company_id",
        col("code").alias("parent"),
        active.eqNullSafe(ACTIVE).alias("parent_active"),
    )
    conflicts_df = (
        master_df.groupBy("code")
        .agg((F.min(caption) != F.max(caption)).alias("disputed"))
        .filter("disputed")
    )
    checks = {
        "missing_parent": isnotnull("parent") & isnull("parent_active"),
        "inactive_parent": (active == ACTIVE) & ~col("parent_active"),
        "no_caption": caption.isNull() | (caption == ""),
        "odd_flag": active.isNull() | ~active.isin(ACTIVE, CLOSED),
        "odd_length": (path_depth("code") == 3)
        & (length("code") != CENTER_CODE_LENGTH),
        "caption_conflict": caption.isNotNull() & col("disputed"),
    }
    issues = array_compact(
        array(*(when(condition, issue) for issue, condition in checks.items()))
    )
    return (
        master_df.withColumn("parent", parent_path("code"))
        .transform(lookup, parents_df, ["company_id", "parent"])
        .transform(lookup, conflicts_df, ["code"])
        .select("company_id", "code", explode(issues).alias("issue"))
    )


def plan_master_mismatches(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find budgeted actions of any entity with no cost centre, and cost centre actions with no budget.

    ``project_known`` distinguishes a misspelt action, whose project exists in both sources, from a missing project.
    """
    ctx = JobContext(spark, data_dir, period)
    budgets_df = aggregate_action_budgets(
        filter_snapshot(ctx.all_plans, ctx.plan_label)
    )
    center_counts_df = (
        get_cost_centers_by_owner(ctx.master, *ACTION_KEY).groupBy(*ACTION_KEY).count()
    )
    in_plan = isnotnull("budget")
    in_master = isnotnull("count")
    actions_df = budgets_df.join(center_counts_df, list(ACTION_KEY), "full")
    return (
        with_group_totals(
            actions_df, ["project"], project_known=bool_or(in_plan) & bool_or(in_master)
        )
        .filter(in_plan != in_master)
        .select(
            *ACTION_KEY,
            when(in_plan, "no_cost_center").otherwise("no_budget").alias("problem"),
            col("budget").alias("expense_budget"),
            or_zero("count").alias("n_centers"),
            "project_known",
        )
    )


def closed_center_rerouting(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Map each closed cost centre to the active successor that its ``stranded`` spend could be reassigned to."""
    ctx = JobContext(spark, data_dir, period)
    return with_direct_spend(
        resolve_active_successors(ctx.master),
        yearly_spend(ctx.ledger, period.year),
        "stranded",
    )


def shared_center_groups(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find groups of projects connected by shared cost centre codes, whose spend is counted more than once."""
    ctx = JobContext(spark, data_dir, period)
    # An edge from each owner of a centre to its first owner (the hub) connects them without generating all pairs.
    shared_centers_df = materialize(
        get_cost_centers_by_owner(ctx.master, "project")
        .transform(
            with_group_totals,
            ["cost_center"],
            hub=F.min("project"),
            n_owners=count("*"),
        )
        .filter(col("n_owners") > 1)
    )
    components_df = connected_components(shared_centers_df, "project", "hub").toDF(
        "project", "group_name"
    )
    shared_spend_df = (
        lookup(
            shared_centers_df, yearly_spend(ctx.ledger, period.year), ["cost_center"]
        )
        .groupBy("project")
        .agg(
            count("*").alias("n_shared_centers"),
            sum_or_zero("spent").alias("shared_spent"),
        )
    )
    return with_group_totals(components_df, ["group_name"], group_size=count("*")).join(
        shared_spend_df, "project"
    )
