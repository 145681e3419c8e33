"""The six source datasets of the monthly close, and the denormalized view of the cube."""

from pyspark.sql import DataFrame, SparkSession

from fundtally.operators import cube, ledger
from fundtally.operators.groups import preview_rows
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext
from fundtally.scratch import resolve_output_path
from fundtally.sources.sinks import write_dataset


def budgeted_revenue(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the year's positive budgeted revenue by plan snapshot, project and revenue nature."""
    return cube.budgeted_revenue(JobContext(spark, data_dir, period).plan)


def executed_revenue(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the year's positive executed revenue by plan snapshot, project and revenue nature."""
    return cube.executed_revenue(JobContext(spark, data_dir, period).plan)


def budgeted_expense(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the year's budgeted expense by plan snapshot, project and action."""
    return cube.budgeted_expense(JobContext(spark, data_dir, period).plan)


def monthly_plan_ratio(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the ratio of budgeted revenue to planned expense by snapshot, project and month."""
    return cube.monthly_plan_ratio(JobContext(spark, data_dir, period).plan)


def cost_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active cost centres with their unit, action and project names."""
    return JobContext(spark, data_dir).centers


def daily_expense(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the year's booked expense per posting date and cost centre.

    When the files are read in filename order, rows are sorted by date ascending, then by cost centre descending.
    """
    daily_df = ledger.daily_expense(JobContext(spark, data_dir).ledger, period.year)
    path = resolve_output_path(
        spark, out_dir, f"daily_expense/fiscal_year={period.year}"
    )
    return write_dataset(daily_df.orderBy(ledger.export_order()), path)


def daily_expense_preview(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, rows: int = 5
) -> DataFrame:
    """Preview the first rows of the daily expense export."""
    daily_df = ledger.daily_expense(JobContext(spark, data_dir).ledger, period.year)
    return preview_rows(daily_df, ledger.export_order(), rows)


def star_fact_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the entire planning cube into one table of captions and measures."""
    ctx = JobContext(spark, data_dir)
    flattened_df = cube.flatten_star(
        ctx.facts, *map(ctx.table, ["entities", "budget_natures", "plan_snapshots"])
    )
    return flattened_df.select(
        *(
            "entity_id",
            "entity_name",
            "zone_name",
            "year_month",
            "snapshot_label",
            "taken_on",
        ),
        *("project", "action_name", "nature_code", "nature", "nature_group"),
        *cube.MEASURES,
    )
