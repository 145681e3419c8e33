"""Audit the manually maintained funding rules table and resolve its misspelt project names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    get,
    isnotnull,
    lit,
    size,
    sort_array,
    when,
)

from fundtally.functions.money import or_zero
from fundtally.functions.text import normalize_text
from fundtally.operators.cube import get_distinct_projects
from fundtally.operators.filters import filter_not_null
from fundtally.operators.names import match_rules
from fundtally.operators.rules import KNOWN_LABELS
from fundtally.operators.sets import union_by_name
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext


def rule_table_audit(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Check the rules table against the year's plan for missing, stale, duplicate, conflicting and unknown rules."""
    ctx = JobContext(spark, data_dir, period)
    rule_stats_df = (
        filter_not_null(ctx.rules, "project")
        .groupBy("project")
        .agg(
            count("*").alias("n_rule_rows"),
            sort_array(collect_set("rule_label")).alias("rule_labels"),
        )
    )
    projects_df = (
        get_distinct_projects(ctx.all_plans)
        .withColumn("in_plan", lit(True))
        .join(rule_stats_df, "project", "full")
    )
    n_rows = col("n_rule_rows")
    n_labels = size("rule_labels")
    status = (
        when(n_rows == 0, "unlisted")
        .when(~col("in_plan"), "not_in_plan")
        .when(n_labels > 1, "conflict")
        .when(n_rows > 1, "repeated")
        .when(n_labels == 0, "no_label")
        .when(~get("rule_labels", 0).isin(*KNOWN_LABELS), "unknown_label")
        .otherwise("ok")
    )
    return projects_df.select(
        "project",
        isnotnull("in_plan").alias("in_plan"),
        or_zero("n_rule_rows").alias("n_rule_rows"),
        coalesce("rule_labels", array()).alias("rule_labels"),
    ).withColumn("status", status)


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct project and cost centre name with a match key that ignores case, accents and punctuation."""
    ctx = JobContext(spark, data_dir)
    name_dfs = [
        ctx.facts.select("project"),
        ctx.rules.select("project"),
        ctx.master.select("caption"),
    ]
    counts_df = (
        union_by_name(df.toDF("raw_name") for df in name_dfs)
        .groupBy("raw_name")
        .count()
    )
    return counts_df.select(
        "raw_name",
        normalize_text("raw_name").alias("clean_name"),
        col("count").alias("n_rows"),
    )


def classify_with_name_repair(
    spark: SparkSession, data_dir: str, max_edit_distance: int = 2
) -> DataFrame:
    """Match each planned project to its rule, falling back to normalized or fuzzy matching for misspelt names."""
    ctx = JobContext(spark, data_dir)
    return match_rules(get_distinct_projects(ctx.facts), ctx.rules, max_edit_distance)
