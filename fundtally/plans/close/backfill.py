"""Backfill multiple monthly closes into one partitioned table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import StructType

from fundtally.functions.dates import MONTHS
from fundtally.operators import cube, report
from fundtally.operators.filters import explode_snapshot_months
from fundtally.operators.ledger import spend_by_closing_month
from fundtally.operators.rules import STANDARD_RULES
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext
from fundtally.scratch import materialize, resolve_output_path, scratch_scope
from fundtally.session import run_concurrently
from fundtally.sources.sinks import is_write_complete, read_dataset, write_dataset
from fundtally.storage import HadoopPath

_SCHEMA = """
    fiscal_year int, month_no int, project string, action_name string, rule_label string, cost_center string,
    unit_name string, project_revenue decimal(38,2), project_budget decimal(38,2), coefficient double,
    project_spent_month decimal(38,2), project_spent_ytd decimal(38,2), appropriated_month double,
    appropriated_ytd double"""
_PARTITION_COLUMNS = ("fiscal_year", "month_no")
_MAX_CONCURRENT_MONTHS = 4

# The completion marker is stored inside the output directory, so overwriting the directory also removes the marker.
_FINISHED = "_FINISHED"


def _get_completion_marker(spark: SparkSession, path: str) -> HadoopPath:
    return HadoopPath(spark, f"{path}/{_FINISHED}")


def _load_or_compute_monthly_spend(ctx: JobContext, checkpoint_path: str) -> DataFrame:
    """Load monthly spend from an interrupted backfill's checkpoint, or compute and write it in one ledger scan."""
    spend_df = spend_by_closing_month(
        ctx.ledger, ctx.period.year, MONTHS, side_by_side=True
    )
    if (
        is_write_complete(ctx.spark, checkpoint_path)
        and not _get_completion_marker(ctx.spark, checkpoint_path).exists()
    ):
        return read_dataset(ctx.spark, checkpoint_path, spend_df.schema)
    return write_dataset(spend_df, checkpoint_path)


def _materialize_monthly_plan(ctx: JobContext, months: Sequence[int]) -> DataFrame:
    """Materialize expense by action and revenue by nature in one fact scan, sorted by month within partitions."""
    measure_by_dimension = {
        "action_name": "expense_budget",
        "nature_code": "revenue_budget",
        "nature": "revenue_budget",
    }
    facts_df = explode_snapshot_months(ctx.plan, months).withColumns(
        {
            dimension: when(isnotnull(measure), col(dimension))
            for dimension, measure in measure_by_dimension.items()
        }
    )
    grain = ["month_no", "action_name", *cube.REVENUE_GRAIN]
    cells_df = cube.get_nonempty_cells(
        facts_df, grain, ["revenue_budget", "expense_budget"]
    )
    return materialize(cells_df.sortWithinPartitions("month_no", "project"))


def _build_month_report(
    ctx: JobContext, plan_df: DataFrame, lines_df: DataFrame, month: int
) -> DataFrame:
    # Repartition by project so that the cell aggregation and the revenue pivot share a single shuffle.
    revenue_df = report.get_funding_revenue(
        plan_df.filter(col("month_no") == month).repartition("project")
    )
    month_lines_df = report.select_month_lines(lines_df, month)
    base_df = report.with_project_totals(
        month_lines_df, revenue_df, ctx.rules, ctx.overrides, sources={}
    )
    return report.filter_reportable(
        STANDARD_RULES.apply(report.mask_project_totals(base_df), report.REPORT_FIGURES)
    )


def appropriation_backfill(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
    months: Sequence[int] = MONTHS,
    rerun: bool = False,
) -> DataFrame:
    """Backfill monthly closes into a per-entity table partitioned by year and month, and return the year's rows.

    The ledger is scanned once, and plan, cost centres and spend are joined once. Each month is then computed, written
    and marked complete independently. An interrupted run resumes the missing months from the same spend checkpoint.
    ``rerun`` rescans the ledger and also overwrites completed months. Partitions outside ``months`` are left unchanged.
    """
    ctx = JobContext(spark, data_dir, period)
    schema = StructType.fromDDL(_SCHEMA)
    table_path = resolve_output_path(
        spark, out_dir, f"report_history/entity_id={period.entity}"
    )
    partition_paths = {
        month: f"{table_path}/fiscal_year={period.year}/month_no={month}"
        for month in months
        if month in MONTHS
    }
    checkpoint_path = resolve_output_path(
        spark,
        out_dir,
        f"backfill_totals/entity_id={period.entity}/fiscal_year={period.year}",
    )

    def invalidate_spend_checkpoint() -> None:
        if (
            is_write_complete(spark, checkpoint_path)
            and not _get_completion_marker(spark, checkpoint_path).exists()
        ):
            _get_completion_marker(spark, checkpoint_path).create_text("")

    def write_month_partition(
        plan_df: DataFrame, lines_df: DataFrame, month: int
    ) -> None:
        write_dataset(
            _build_month_report(ctx, plan_df, lines_df, month).select(
                schema.names[len(_PARTITION_COLUMNS) :]
            ),
            partition_paths[month],
        )
        _get_completion_marker(spark, partition_paths[month]).create_text("")

    if rerun:
        invalidate_spend_checkpoint()
    if pending_months := [
        month
        for month in partition_paths
        if rerun or not _get_completion_marker(spark, partition_paths[month]).exists()
    ]:
        with scratch_scope():
            plan_df, spend_df = run_concurrently(
                spark,
                lambda: _materialize_monthly_plan(ctx, pending_months),
                lambda: _load_or_compute_monthly_spend(ctx, checkpoint_path),
            )
            lines_df = report.build_report_lines(
                plan_df, ctx.centers, spend_df, ctx.rules, pending_months
            )
            run_concurrently(
                spark,
                *(
                    partial(write_month_partition, plan_df, lines_df, month)
                    for month in pending_months
                ),
                at_once=_MAX_CONCURRENT_MONTHS,
            )
    invalidate_spend_checkpoint()
    return (
        read_dataset(spark, table_path, schema)
        .filter(col("fiscal_year") == period.year)
        .drop("fiscal_year")
    )
