"""Track plan revisions across snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    count,
    count_distinct,
    isnotnull,
    lag,
    max_by,
    month,
    transform,
    when,
    year,
)

from fundtally.functions.dates import label_equals, month_number, extract_label_months
from fundtally.functions.money import safe_ratio, total
from fundtally.operators.filters import filter_not_null
from fundtally.operators.versions import build_plan_versions
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext


def budgeted_snapshots(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """List the snapshots that have an expense budget for the entity and year, with their reporting month."""
    ctx = JobContext(spark, data_dir, period)
    budgets_df = (
        filter_not_null(ctx.plan, "expense_budget")
        .groupBy("snapshot_label")
        .agg(
            count_distinct("project").alias("n_projects"),
            total("expense_budget").alias("expense_budget"),
        )
    )
    month_no = array_min(
        transform(extract_label_months("snapshot_label"), month_number)
    ).alias("month_no")
    snapshots_df = ctx.snapshots.join(budgets_df, "snapshot_label")
    return snapshots_df.select(
        "snapshot_label", "taken_on", month_no, "n_projects", "expense_budget"
    )


def plan_revision_history(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each project's plan versions for the year, with revenue and budget changes from the previous version."""
    ctx = JobContext(spark, data_dir, period)
    version_window = Window.partitionBy("project").orderBy("taken_on", "snapshot_label")
    changes = {
        f"{name}_change": col(name) - lag(name).over(version_window)
        for name in ("revenue", "budget")
    }
    return build_plan_versions(ctx.plan, ctx.snapshots).withColumns(changes)


def snapshot_overlap_audit(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find months where the close sums multiple snapshots of a project, and compare with the latest snapshot alone."""
    ctx = JobContext(spark, data_dir, period)
    latest_cols = {
        "label": "snapshot_label",
        "budget": "budget",
        "revenue": "revenue",
        "coefficient": "coefficient",
    }
    return (
        build_plan_versions(
            ctx.plan, ctx.snapshots.filter(year("taken_on") == period.year)
        )
        .groupBy("project", month("taken_on").alias("month_no"))
        .agg(
            count("*").alias("n_snapshots"),
            total("budget").alias("summed_budget"),
            total("revenue").alias("summed_revenue"),
            safe_ratio(total("revenue"), total("budget")).alias("summed_coefficient"),
            *(
                max_by(column, "version_no").alias(f"latest_{name}")
                for name, column in latest_cols.items()
            ),
        )
        .filter(col("n_snapshots") > 1)
    )


def snapshot_diff(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return budget lines added, removed or changed since the period's previous snapshot, across all entities."""
    ctx = JobContext(spark, data_dir, period)
    in_snapshot = {
        "old": label_equals("snapshot_label", ctx.previous_plan_label),
        "new": label_equals("snapshot_label", ctx.plan_label),
    }
    sum_exprs = {
        f"{version}_{measure}": total(when(condition, col(f"{measure}_budget")))
        for measure in ("revenue", "expense")
        for version, condition in in_snapshot.items()
    }
    same_revenue = sum_exprs["old_revenue"].eqNullSafe(sum_exprs["new_revenue"])
    same_expense = sum_exprs["old_expense"].eqNullSafe(sum_exprs["new_expense"])
    change_type = (
        when(~bool_or(in_snapshot["old"]), "added")
        .when(~bool_or(in_snapshot["new"]), "removed")
        .when(~(same_revenue & same_expense), "changed")
    )
    return (
        ctx.all_plans.filter(in_snapshot["old"] | in_snapshot["new"])
        .groupBy("entity_id", "project", "action_name", "nature_code")
        .agg(
            change_type.alias("outcome"),
            *(amount.alias(name) for name, amount in sum_exprs.items()),
        )
        .filter(isnotnull("outcome"))
    )
