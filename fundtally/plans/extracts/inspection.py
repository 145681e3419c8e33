"""Source data profiling and readiness checks to run before a close."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, month

from fundtally.functions.dates import explode_months
from fundtally.operators import cube, ledger
from fundtally.operators.filters import explode_snapshot_months, filter_not_null
from fundtally.operators.hierarchy import filter_active_leaves
from fundtally.operators.sets import create_literal_df, create_empty_df, union_by_name
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext
from fundtally.session import run_concurrently
from fundtally.sources import catalog
from fundtally.sources.tables import read_table

# Sample user input with inconsistent case and whitespace, duplicates and unknown names.
SAMPLE_REQUEST = (
    "budgeted_revenue, COST_CENTERS, budgeted_expense , Daily_Expense, daily_expense, missing, "
    "Executed_Revenue, MONTHLY_PLAN_RATIO, Daily_Expense"
)
PROFILED_TABLES = (
    "ledger_entries",
    "budget_facts",
    "cost_center_master",
    "project_rules",
)


def build_source_catalog(ctx: JobContext) -> catalog.Catalog:
    """Map user-facing source dataset names to their loaders."""
    return {
        "BUDGETED_REVENUE": lambda: cube.budgeted_revenue(ctx.plan),
        "EXECUTED_REVENUE": lambda: cube.executed_revenue(ctx.plan),
        "MONTHLY_PLAN_RATIO": lambda: cube.monthly_plan_ratio(ctx.plan),
        "budgeted_expense": lambda: cube.budgeted_expense(ctx.plan),
        "cost_centers": lambda: ctx.centers,
        "Daily_Expense": lambda: ledger.daily_expense(ctx.ledger, ctx.period.year),
    }


def get_required_datasets(ctx: JobContext) -> dict[str, DataFrame]:
    """Return the datasets required to close a month. Plan ratios are excluded because no amount depends on them."""
    return {
        name.lower(): loader()
        for name, loader in build_source_catalog(ctx).items()
        if name != "MONTHLY_PLAN_RATIO"
    }


def _has_positive_cell(facts_df: DataFrame, measure: str) -> bool:
    """Return whether any cell has a positive total for ``measure``.

    The cell of one positive fact is checked first. All cells are aggregated only if negative facts offset it.
    """
    if (
        positive_fact := facts_df.filter(col(measure) > 0)
        .select(*cube.REVENUE_GRAIN)
        .first()
    ) is None:
        return False
    cell_facts_df = facts_df
    for name, value in positive_fact.asDict().items():
        cell_facts_df = cell_facts_df.filter(col(name).eqNullSafe(value))
    return any(
        not cube.get_positive_cells(df, cube.REVENUE_GRAIN, measure).isEmpty()
        for df in (cell_facts_df, facts_df)
    )


def check_required_inputs(
    ctx: JobContext, precomputed_cells_df: DataFrame | None = None
) -> dict[str, bool]:
    """Check whether each dataset from ``get_required_datasets`` is non-empty, without computing it.

    If a dataset does not filter its aggregated groups, one source row is enough to show that it is non-empty.
    ``precomputed_cells_df`` holds revenue cells that have already been aggregated.
    """

    def has_revenue(measure: str) -> bool:
        has_precomputed_revenue = (
            precomputed_cells_df is not None
            and not precomputed_cells_df.filter(col(measure) > 0).isEmpty()
        )
        return has_precomputed_revenue or _has_positive_cell(ctx.plan, measure)

    checks = {
        "budgeted_revenue": lambda: has_revenue("revenue_budget"),
        "executed_revenue": lambda: has_revenue("revenue_actual"),
        "budgeted_expense": lambda: not filter_not_null(
            ctx.plan, "expense_budget"
        ).isEmpty(),
        "cost_centers": lambda: not filter_active_leaves(ctx.master).isEmpty(),
        "daily_expense": lambda: not ledger.get_expense_postings(
            ctx.ledger, ctx.period.year
        ).isEmpty(),
    }
    return dict(zip(checks, run_concurrently(ctx.spark, *checks.values())))


def load_named_datasets(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    names: str | Sequence[str] = SAMPLE_REQUEST,
) -> DataFrame:
    """Load the named source datasets as views and report their sizes, with zeros for unknown names."""
    source_catalog = build_source_catalog(JobContext(spark, data_dir, period))
    datasets = catalog.load_datasets(source_catalog, names)
    resolved_names = {
        name: None if df is None else catalog.resolve_name(name, source_catalog)
        for name, df in datasets.items()
    }
    requests_df = create_literal_df(
        spark, resolved_names.items(), "requested_name string, dataset_name string"
    )
    if matched_datasets := {
        resolved_names[name]: df for name, df in datasets.items() if df is not None
    }:
        sizes_df = catalog.profile_datasets(matched_datasets)
    else:
        sizes_df = create_empty_df(
            spark,
            "dataset_name string, n_rows bigint, n_columns int, approx_bytes bigint",
        )
    return (
        requests_df.join(sizes_df, "dataset_name", "left")
        .select("requested_name", *sizes_df.columns)
        .fillna(0)
    )


def source_table_sizes(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Return the row count, column count and uncompressed size of each raw table."""
    return catalog.profile_datasets(
        {name: read_table(spark, data_dir, name) for name in tables}
    )


def source_column_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Return the row, null and distinct counts and the text size of each column in the raw tables."""
    return catalog.profile_columns(
        {name: read_table(spark, data_dir, name) for name in tables}
    )


def required_inputs(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report whether each dataset required by the close has any rows for the year."""
    check_results = check_required_inputs(JobContext(spark, data_dir, period))
    return create_literal_df(
        spark, check_results.items(), "dataset_name string, ok boolean"
    )


def _count_rows_by_close_month(df: DataFrame) -> DataFrame:
    """Count the rows of a dataset that each monthly close would use."""
    if "posted_at" in df.columns:
        return df.groupBy(month("posted_at").alias("month_no")).count()
    if "snapshot_label" in df.columns:
        return explode_snapshot_months(df.groupBy("snapshot_label").count()).drop(
            "snapshot_label"
        )
    return df.groupBy().count().withColumn("month_no", explode_months())


def close_readiness(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report each required dataset's row count per month, and whether the month can be closed."""
    datasets = get_required_datasets(JobContext(spark, data_dir, period))
    names_df = create_literal_df(spark, zip(datasets), "dataset_name string")
    zero_counts_df = names_df.select(
        "dataset_name", explode_months().alias("month_no"), lit(0).alias("count")
    )
    count_dfs = [
        _count_rows_by_close_month(df).withColumn("dataset_name", lit(name))
        for name, df in datasets.items()
    ]
    return (
        union_by_name([zero_counts_df, *count_dfs])
        .groupBy("month_no", "dataset_name")
        .agg(F.sum("count").alias("n_rows"))
        .withColumn("ok", col("n_rows") > 0)
        .withColumn("month_ready", bool_and("ok").over(Window.partitionBy("month_no")))
    )
