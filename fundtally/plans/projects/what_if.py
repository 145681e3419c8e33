"""What-if analysis of how input changes affect appropriated amounts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, min_by, when

from fundtally.functions.dates import closing_time, timestamp_ntz_literal
from fundtally.functions.money import total
from fundtally.operators import ledger
from fundtally.operators.cube import get_distinct_projects
from fundtally.operators.filters import filter_not_null
from fundtally.operators.hierarchy import get_known_codes, resolve_active_successors
from fundtally.operators.names import match_rules
from fundtally.operators.projects import build_project_figures
from fundtally.operators.quarantine import filter_accepted
from fundtally.operators.rule_changes import get_latest_rule_labels
from fundtally.operators.rules import DEFAULT_LABEL, STANDARD_RULES, Figures
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext
from fundtally.sources.rule_files import parse_rule_lines


def late_posting_restatement(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the impact of postings loaded after the monthly close on each project's spend and revenue."""
    ctx = JobContext(spark, data_dir, period)
    amount = col("amount")
    late_amount = when(
        col("loaded_at")
        >= closing_time(timestamp_ntz_literal(datetime(period.year, period.month, 1))),
        amount,
    )
    spend_df = (
        ledger.get_expense_postings(ctx.ledger, period.year, period.month)
        .groupBy("cost_center")
        .agg(
            *ledger.sum_month_and_ytd(amount, period.month, "spent"),
            *ledger.sum_month_and_ytd(late_amount, period.month, "late"),
        )
    )
    _, closed_ytd = STANDARD_RULES.amounts(Figures(spent_ytd="spent_at_close"))
    _, current_ytd = STANDARD_RULES.amounts()
    return (
        build_project_figures(ctx.month_plan, ctx.master, spend_df, ctx.rules)
        .filter((col("late_month") != 0) | (col("late_ytd") != 0))
        .withColumn("spent_at_close", col("spent_ytd") - col("late_ytd"))
        .withColumns({"closed_ytd": closed_ytd, "current_ytd": current_ytd})
        .select(
            "project",
            "rule_label",
            "late_month",
            "late_ytd",
            "closed_ytd",
            "current_ytd",
        )
    )


def _compare_relabeled_amounts(
    figures_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Return the old and new amounts for projects whose ``rule_label`` differs in ``labels_df``."""
    new_labels_df = labels_df.select(
        "project", coalesce("rule_label", lit(DEFAULT_LABEL)).alias("new_label")
    )
    amount_columns = [
        amount.alias(f"{version}_{suffix}")
        for version in ("old", "new")
        for suffix, amount in zip(
            ("month", "ytd"), STANDARD_RULES.amounts(label=f"{version}_label")
        )
    ]
    return (
        figures_df.withColumnRenamed("rule_label", "old_label")
        .join(new_labels_df, "project")
        .filter(col("old_label") != col("new_label"))
        .select("project", "old_label", "new_label", *amount_columns)
    )


def rule_change_impact(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Preview the impact of the submitted rule files on each project's revenue without applying them."""
    ctx = JobContext(spark, data_dir, period)
    return _compare_relabeled_amounts(
        ctx.figures,
        get_latest_rule_labels(
            filter_accepted(parse_rule_lines(ctx.table("rule_file_lines")))
        ),
    )


def name_repair_impact(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    max_edits: int = 2,
) -> DataFrame:
    """Preview the revenue impact of correcting misspelt project names in the rule list."""
    ctx = JobContext(spark, data_dir, period)
    return _compare_relabeled_amounts(
        ctx.figures, match_rules(get_distinct_projects(ctx.facts), ctx.rules, max_edits)
    )


def rerouting_impact(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Preview the impact on project spend and revenue of remapping closed cost centres to their active successors.

    A code that is active in another company is already counted and is not remapped. A code closed in multiple
    companies uses the mapping of the lowest ``company_id`` that has an active successor.
    """
    ctx = JobContext(spark, data_dir, period)
    successors_df = (
        filter_not_null(resolve_active_successors(ctx.master), "final_code")
        .groupBy(col("code").alias("cost_center"))
        .agg(min_by("final_code", "company_id").alias("successor"))
        .join(get_known_codes(ctx.master).filter("is_live"), "cost_center", "anti")
    )
    rerouted_spend = when(isnotnull("successor"), col("spent_ytd"))
    spend_df = (
        ctx.spend.join(successors_df, "cost_center", "left")
        .groupBy(coalesce("successor", "cost_center").alias("cost_center"))
        .agg(
            *(total(name).alias(name) for name in ("spent_month", "spent_ytd")),
            total(rerouted_spend).alias("moved_ytd"),
        )
    )
    _, current_ytd = STANDARD_RULES.amounts(Figures(spent_ytd="own_ytd"))
    _, rerouted_ytd = STANDARD_RULES.amounts()
    return (
        build_project_figures(ctx.month_plan, ctx.master, spend_df, ctx.rules)
        .filter(col("moved_ytd") != 0)
        .withColumn("own_ytd", col("spent_ytd") - col("moved_ytd"))
        .withColumns({"current_ytd": current_ytd, "rerouted_ytd": rerouted_ytd})
        .select(
            "project",
            "rule_label",
            "own_ytd",
            "moved_ytd",
            "current_ytd",
            "rerouted_ytd",
        )
    )
