"""CSV exports for finance staff."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fundtally.functions.money import rounded_ratio
from fundtally.operators import cube, report
from fundtally.operators.formatting import format_report_columns
from fundtally.operators.quarantine import filter_accepted
from fundtally.operators.rule_changes import get_latest_rule_labels, upsert_rules
from fundtally.operators.rules import (
    STANDARD_RULES,
    Figures,
    RuleBook,
    deduplicate_rules,
)
from fundtally.operators.sets import create_empty_df
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext
from fundtally.plans.close.monthly import (
    AGREED_SHARE,
    AGREEMENT_LABELS,
    close_month,
    report_of,
)
from fundtally.scratch import materialize, create_scratch_dir
from fundtally.sources.rule_files import parse_rule_lines
from fundtally.sources.sinks import export_csv, read_csv_export


def _agreed_share_formula(figures: Figures) -> tuple[Column, Column]:
    return (
        col(figures.spent_month) * AGREED_SHARE,
        col(figures.spent_ytd) * AGREED_SHARE,
    )


RULES_WITH_AGREEMENTS = STANDARD_RULES.with_formula(
    _agreed_share_formula, *AGREEMENT_LABELS
)


def formatted_report_export(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the monthly report under the standard rules as currency-formatted CSV, without closing the month."""
    ctx = JobContext(spark, data_dir, period)
    report_df = report.filter_reportable(
        report.calculate_report(ctx.unmasked_base(), STANDARD_RULES, to_format=True)
    )
    return export_csv(
        report.format_report(report_df, STANDARD_RULES),
        ctx.period_path(out_dir, "draft_report_csv"),
    )


def close_with_formatted_report(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
    rule_list: DataFrame | None = None,
    rules: RuleBook = RULES_WITH_AGREEMENTS,
    single_anchor: bool = True,
    must_close: bool = False,
) -> DataFrame:
    """Close the month with the given rule list, rules and anchor setting, and return that run's CSV export.

    By default, the submitted rule files are upserted into the rule list in ``data_dir``, and agreements recognise a
    share of spend.
    """
    ctx = JobContext(spark, data_dir, period)
    out_dir = out_dir or create_scratch_dir(spark)
    if rule_list is None:
        submitted_rules_df = get_latest_rule_labels(
            filter_accepted(parse_rule_lines(ctx.table("rule_file_lines")))
        )
        rule_list = materialize(
            upsert_rules(deduplicate_rules(ctx.rules), submitted_rules_df)
        )
    close_options = {
        "tables": {"project_rules": rule_list},
        "csv": True,
        "watched_plans": False,
    }
    run_close = partial(
        close_month,
        spark,
        data_dir,
        period,
        out_dir,
        rules,
        single_anchor,
        **close_options,
    )
    schema_ddl = ", ".join(f"{name} string" for name in report.FORMATTED_COLUMNS)
    if report_of(spark, run_close, must_close).isEmpty():
        return create_empty_df(spark, schema_ddl)
    return read_csv_export(spark, ctx.period_path(out_dir, "report_csv"), schema_ddl)


def formatted_plan_export(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the monthly plan ratios as CSV with currency and percentage formatting."""
    ctx = JobContext(spark, data_dir, period)
    ratio_percent = rounded_ratio(col("revenue_budget") * 100, "expense_planned")
    ratios_df = (
        cube.monthly_plan_ratio(ctx.plan)
        .drop("plan_ratio")
        .withColumn("plan_ratio_percent", ratio_percent)
    )
    formatted_df = format_report_columns(ratios_df, percentages=["plan_ratio_percent"])
    return export_csv(formatted_df, ctx.period_path(out_dir, "plan_ratios_csv"))
