"""Jobs that ingest submitted funding rule files."""

from pyspark.sql import DataFrame, SparkSession

from fundtally.operators.quarantine import filter_accepted, filter_rejected
from fundtally.operators.rule_changes import (
    get_latest_rule_labels,
    build_rule_history,
    upsert_rules,
)
from fundtally.operators.rules import deduplicate_rules
from fundtally.scratch import materialize, resolve_output_path
from fundtally.session import run_concurrently
from fundtally.sources.rule_files import flag_repeated_projects, parse_rule_lines
from fundtally.sources.sinks import write_dataset
from fundtally.sources.stored_table import MergeTable
from fundtally.sources.tables import read_table


def _read_submitted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_rule_lines(read_table(spark, data_dir, "rule_file_lines"))


def _write_quarantine(lines_df: DataFrame, out_dir: str | None) -> None:
    rejected_df = filter_rejected(lines_df).select(
        "file_id", "line_no", "received_at", "line_text", "status"
    )
    write_dataset(
        rejected_df,
        resolve_output_path(lines_df.sparkSession, out_dir, "rules/quarantine"),
    )


def rules_csv_read(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the submitted files, and quarantine invalid lines with their raw text and rejection reason."""
    lines_df = materialize(_read_submitted_lines(spark, data_dir))
    _write_quarantine(lines_df, out_dir)
    return flag_repeated_projects(lines_df.drop("line_text"))


def rules_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the submitted rules into a table with one rule per project, seeded from the rule list."""
    lines_df = materialize(_read_submitted_lines(spark, data_dir))
    table = MergeTable(spark, resolve_output_path(spark, out_dir, "rules/current"))
    run_concurrently(
        spark,
        lambda: table.create(
            deduplicate_rules(read_table(spark, data_dir, "project_rules")), step=0
        ),
        lambda: _write_quarantine(lines_df, out_dir),
    )
    table.update(get_latest_rule_labels(filter_accepted(lines_df)), upsert_rules)
    return table.read()


def rule_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each project's effective-dated rule history from the submitted files; null means no rule."""
    history_df = build_rule_history(
        filter_accepted(_read_submitted_lines(spark, data_dir))
    )
    return write_dataset(
        history_df, resolve_output_path(spark, out_dir, "rules/history")
    )
