"""Recognisable revenue per project: for a single entity, across all entities and by month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, isnotnull, lag, struct, when

from fundtally.functions.dates import MONTHS
from fundtally.functions.money import or_zero, safe_ratio, sum_or_zero
from fundtally.operators.filters import (
    filter_snapshot_month,
    explode_snapshot_months,
    filter_not_null,
)
from fundtally.operators.joins import lookup
from fundtally.operators.ledger import spend_by_closing_month
from fundtally.operators.projects import PROJECT_COLUMNS, build_project_figures
from fundtally.operators.rules import (
    AMOUNTS,
    PROPORTIONAL_LABELS,
    STANDARD_RULES,
    Figures,
)
from fundtally.operators.sets import create_literal_df, union_by_name
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext
from fundtally.scratch import resolve_output_path
from fundtally.sources.sinks import write_dataset


def project_appropriation(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return one row of recognisable revenue per project, counting each cost centre and rule once."""
    return STANDARD_RULES.apply(JobContext(spark, data_dir, period).figures).select(
        *PROJECT_COLUMNS
    )


def _compute_all_entity_amounts(ctx: JobContext) -> DataFrame:
    plan_df = filter_not_null(
        filter_snapshot_month(ctx.all_plans, ctx.period.month), "entity_id"
    )
    figures_df = build_project_figures(
        plan_df, ctx.master, ctx.spend, ctx.rules, by=["entity_id"]
    )
    return lookup(
        STANDARD_RULES.apply(figures_df), ctx.table("entities"), ["entity_id"]
    )


def all_entities_appropriation(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute the month's amounts for all entities in one run and write them partitioned by entity.

    The ledger has no entity column, so a project budgeted by two entities can show the same spend under both.
    """
    amounts_df = _compute_all_entity_amounts(
        JobContext(spark, data_dir, period)
    ).select("entity_id", "entity_name", *PROJECT_COLUMNS)
    relative_path = (
        f"entity_reports/fiscal_year={period.year}/closing_month={period.month}"
    )
    return write_dataset(
        amounts_df, resolve_output_path(spark, out_dir, relative_path), ["entity_id"]
    )


def appropriation_totals(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Roll up all entities' amounts by zone, entity and rule, with subtotals and a grand total."""
    rollup_columns = ["zone_name", "entity_id", "rule_label"]
    total_level = (
        when(grouping("zone_name") == 1, "all")
        .when(grouping("entity_id") == 1, "zone")
        .when(grouping("rule_label") == 1, "entity")
        .otherwise("rule")
    )
    # A rollup of empty input has no grand total. This placeholder row guarantees one without affecting the aggregates.
    placeholder_df = create_literal_df(spark, [(None,)], "project string")
    totals_df = (
        union_by_name(
            [
                _compute_all_entity_amounts(JobContext(spark, data_dir, period)),
                placeholder_df,
            ]
        )
        .rollup(*rollup_columns)
        .agg(
            total_level.alias("total_level"),
            count("project").alias("n_rows"),
            (count("project") - count("appropriated_ytd")).alias("n_without_amount"),
            *(
                sum_or_zero(name).alias(name)
                for name in ("revenue", "budget", "spent_ytd")
            ),
            *(or_zero(F.sum(name)).alias(name) for name in AMOUNTS),
        )
        .filter((col("n_rows") > 0) | (col("total_level") == "all"))
    )
    return totals_df.select("total_level", *totals_df.drop("total_level").columns)


def compute_monthly_figures(ctx: JobContext) -> DataFrame:
    """Compute each project's figures at every monthly close, keyed by ``month_no``."""
    spend_df = spend_by_closing_month(ctx.ledger, ctx.period.year, MONTHS)
    return build_project_figures(
        explode_snapshot_months(ctx.plan),
        ctx.master,
        spend_df,
        ctx.rules,
        by=["month_no"],
    )


def appropriation_true_up(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the amount to book each month so booked revenue matches the year-to-date amount as plans are revised.

    ``catch_up`` is the part of ``to_book`` that corrects earlier months.
    """
    month_amount, ytd_amount = STANDARD_RULES.amounts(Figures().rounded())
    previous_ytd = lag("ytd_amount").over(
        Window.partitionBy("project").orderBy("month_no")
    )
    return (
        compute_monthly_figures(JobContext(spark, data_dir, period))
        .select(
            "project",
            "month_no",
            "rule_label",
            month_amount.alias("month_amount"),
            ytd_amount.alias("ytd_amount"),
        )
        .filter(isnotnull("ytd_amount"))
        .withColumn("to_book", col("ytd_amount") - or_zero(previous_ytd))
        .withColumn("catch_up", col("to_book") - col("month_amount"))
    )


def appropriation_bridge(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Decompose the change in each proportional project's year-to-date amount between consecutive closes.

    The change is the sum of three effects, applied in order: new spend at the previous coefficient, revised revenue
    and revised budget.
    """
    figure_columns = [
        "month_no",
        "spent_ytd",
        "revenue",
        "budget",
        "coefficient",
        "appropriated_ytd",
    ]
    lagged_figures = lag(struct(*figure_columns)).over(
        Window.partitionBy("project").orderBy("month_no")
    )
    previous = col("before")
    spent_ytd = col("spent_ytd")
    coefficient_at_previous_budget = safe_ratio("revenue", previous["budget"])
    return (
        STANDARD_RULES.apply(
            compute_monthly_figures(JobContext(spark, data_dir, period))
        )
        .filter(col("rule_label").isin(*PROPORTIONAL_LABELS) & isnotnull("coefficient"))
        .withColumn("before", lagged_figures)
        .filter(previous.isNotNull())
        .select(
            "project",
            previous["month_no"].alias("from_month"),
            col("month_no").alias("to_month"),
            previous["appropriated_ytd"].alias("opening_ytd"),
            ((spent_ytd - previous["spent_ytd"]) * previous["coefficient"]).alias(
                "from_spend"
            ),
            (
                spent_ytd * (coefficient_at_previous_budget - previous["coefficient"])
            ).alias("from_revenue"),
            (spent_ytd * (col("coefficient") - coefficient_at_previous_budget)).alias(
                "from_budget"
            ),
            col("appropriated_ytd").alias("closing_ytd"),
        )
    )


def excess_appropriation(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the projects whose year-to-date amount, rounded to the cent, exceeds their revenue.

    The proportional rule is uncapped, so this happens as soon as a project's spend exceeds its budget.
    """
    _, ytd_amount = STANDARD_RULES.amounts(Figures().rounded())
    return (
        JobContext(spark, data_dir, period)
        .figures.select(
            "project",
            "rule_label",
            "revenue",
            "budget",
            "spent_ytd",
            ytd_amount.alias("ytd_amount"),
        )
        .withColumn("excess", col("ytd_amount") - col("revenue"))
        .filter(col("excess") > 0)
    )
