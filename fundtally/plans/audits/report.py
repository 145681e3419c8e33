"""Reconcile the monthly report with its source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, isnull, when

from fundtally.functions.money import or_zero, total, sum_or_zero
from fundtally.operators import ledger
from fundtally.operators.anchors import best_anchor_row, is_anchor_unit
from fundtally.operators.hierarchy import get_known_codes
from fundtally.operators.joins import lookup
from fundtally.operators.projects import aggregate_project_plans, with_single_rule
from fundtally.operators.report import REPORT_FIGURES
from fundtally.operators.rules import DEFAULT_LABEL, STANDARD_RULES
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext

HALF_CENT = 0.005


def report_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each project's reported amount with the expected amount when every input is counted exactly once.

    The three count columns explain discrepancies: duplicate rules, multiple or missing anchors, duplicate centres.
    """
    ctx = JobContext(spark, data_dir, period)
    reported_df = (
        STANDARD_RULES.apply(ctx.base(sources={}), REPORT_FIGURES)
        .groupBy("project", "cost_center", "spent_ytd")
        .agg(
            count("*").alias("n_rows"),
            count_if("is_anchor").alias("n_anchors"),
            F.sum("appropriated_ytd").alias("reported_ytd"),
        )
        .groupBy("project")
        .agg(
            total("spent_ytd").alias("spent_ytd"),
            or_zero(F.sum("reported_ytd")).alias("reported_ytd"),
            F.sum("n_anchors").alias("n_anchors"),
            count_if(isnotnull("cost_center") & (col("n_rows") > 1)).alias(
                "n_repeated_centers"
            ),
        )
    )
    _, expected_ytd = STANDARD_RULES.amounts()
    return (
        with_single_rule(aggregate_project_plans(ctx.month_plan), ctx.rules)
        .join(reported_df, "project")
        .join(ctx.rules.groupBy("project").count(), "project", "left")
        .filter(expected_ytd.isNotNull())
        .select(
            "project",
            expected_ytd.alias("expected_ytd"),
            "reported_ytd",
            (F.abs(expected_ytd - col("reported_ytd")) < HALF_CENT).alias("agrees"),
            or_zero("count").alias("n_rule_rows"),
            "n_anchors",
            "n_repeated_centers",
        )
    )


def ledger_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Sum all year-to-date expense by cost centre. ``fate`` marks it as reported or gives the exclusion reason."""
    ctx = JobContext(spark, data_dir, period)
    postings_df = ledger.get_expense_postings(ctx.ledger, period.year, period.month)
    spend_df = postings_df.groupBy("cost_center").agg(
        sum_or_zero("amount").alias("spent_ytd")
    )
    report_centers_df = ctx.lines.groupBy("cost_center").agg(
        count("*").alias("n_rows"),
        bool_or(col("rule_label") != DEFAULT_LABEL).alias("classified"),
    )
    status = (
        when(isnull("cost_center"), "no_code")
        .when(isnull("is_live"), "unknown")
        .when(~col("is_live"), "not_active_leaf")
        .when(isnull("n_rows"), "unbudgeted")
        .when(~col("classified"), "unclassified")
        .otherwise("counted")
    )
    return (
        spend_df.join(get_known_codes(ctx.master), "cost_center", "left")
        .join(report_centers_df, "cost_center", "left")
        .select(
            "cost_center",
            "spent_ytd",
            status.alias("fate"),
            or_zero("n_rows").alias("n_base_rows"),
        )
    )


def anchor_override_audit(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Check that each anchor override matches exactly one report row, and suggest a single anchor row."""
    ctx = JobContext(spark, data_dir, period)
    anchor_stats_df = (
        lookup(ctx.lines, ctx.overrides, ["project"], "inner")
        .groupBy("project")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_anchor_unit()).alias("n_anchors"),
            best_anchor_row()["action_name"].alias("single_action"),
            best_anchor_row()["cost_center"].alias("single_center"),
        )
    )
    status = (
        when(col("n_rows") == 0, "not_in_report")
        .when(col("n_anchors") == 0, "lost")
        .when(col("n_anchors") == 1, "ok")
        .otherwise("multiplied")
    )
    return (
        ctx.overrides.join(anchor_stats_df, "project", "left")
        .fillna(0)
        .withColumn("status", status)
        .select(
            "project",
            "anchor_unit",
            "n_rows",
            "n_anchors",
            "status",
            "single_action",
            "single_center",
        )
    )
