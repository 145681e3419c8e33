"""Budget breakdowns by action, funding source, rule and nature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, col, count, lit, size

from fundtally.functions.columns import quoted
from fundtally.functions.money import row_total, sum_or_zero
from fundtally.operators import cube, rules
from fundtally.operators.filters import filter_snapshot, filter_not_null
from fundtally.operators.graphs import build_ancestor_pairs
from fundtally.operators.groups import percent_of_group
from fundtally.operators.joins import lookup
from fundtally.operators.pivot import (
    MAIN_SOURCES,
    build_nature_column_map,
    collect_natures,
    pivot_revenue,
)
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext
from fundtally.scratch import materialize
from fundtally.sources.sinks import write_dataset


def action_budget_shares(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Calculate each action's percentage of its project's expense budget, per snapshot."""
    actions_df = cube.budgeted_expense(
        filter_not_null(JobContext(spark, data_dir, period).plan, *cube.EXPENSE_GRAIN)
    )
    return percent_of_group(
        actions_df, ["snapshot_label", "project"], "expense_budget", "project_budget"
    )


def revenue_pivot(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Write each project's revenue for the month pivoted by nature, and return a summary by main funding source."""
    ctx = JobContext(spark, data_dir, period)
    revenue_df = materialize(ctx.revenue)
    column_map = build_nature_column_map(
        collect_natures(revenue_df), taken=["project", "revenue_total"]
    )
    pivoted_df = write_dataset(
        pivot_revenue(revenue_df, column_map), ctx.period_path(out_dir, "revenue_pivot")
    )
    cols_by_nature = {nature: quoted(name) for name, nature in column_map.items()}
    n_natures = size(array_remove(array(lit(0), *cols_by_nature.values()), 0))
    main_source_cols = {
        name: cols_by_nature.get(nature, lit(0))
        for name, nature in MAIN_SOURCES.items()
    }
    return pivoted_df.select(
        "project",
        *(row_total([amount]).alias(name) for name, amount in main_source_cols.items()),
        (col("revenue_total") - row_total(main_source_cols.values())).alias(
            "revenue_other"
        ),
        "revenue_total",
        n_natures.alias("n_natures"),
    )


def classify_projects(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Label the year's budget rows with their funding rule. Rows fan out if a project has multiple rule rows."""
    ctx = JobContext(spark, data_dir, period)
    return rules.add_rule_labels(cube.budgeted_expense(ctx.plan), ctx.rules)


def nature_rollup(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Roll up each entity's budget through all levels of the nature hierarchy."""
    ctx = JobContext(spark, data_dir, period)
    natures_df = ctx.table("budget_natures")
    sum_exprs = [
        sum_or_zero(name).alias(name) for name in ("revenue_budget", "expense_budget")
    ]
    facts_df = filter_not_null(
        filter_snapshot(ctx.all_plans, ctx.plan_label), "entity_id"
    )
    node_totals_df = facts_df.groupBy(
        "entity_id", col("nature_code").alias("node")
    ).agg(count("*").alias("n_facts"), *sum_exprs)
    rollup_df = (
        lookup(
            node_totals_df,
            build_ancestor_pairs(natures_df, "nature_code", "parent_code"),
            ["node"],
            "inner",
        )
        .groupBy("entity_id", col("ancestor").alias("nature_code"))
        .agg(F.sum("n_facts").alias("n_facts"), *sum_exprs)
    )
    enriched_df = lookup(rollup_df, natures_df, ["nature_code"], "inner")
    return enriched_df.select(
        "entity_id",
        "nature_code",
        "caption",
        "n_facts",
        "revenue_budget",
        "expense_budget",
    )
