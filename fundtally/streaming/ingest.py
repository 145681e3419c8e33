"""Streaming ledger ingestion and late-arrival monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, when, window

from fundtally.functions.dates import closing_time
from fundtally.functions.money import sum_or_zero
from fundtally.operators.postings import validate_postings
from fundtally.operators.quarantine import filter_accepted, filter_rejected
from fundtally.scratch import resolve_output_path
from fundtally.session import run_concurrently
from fundtally.sources.batch_log import BatchLog
from fundtally.sources.stored_table import MergeTable
from fundtally.sources.tables import stream_table
from fundtally.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

# Windows are aligned to 1 January 1970, a Thursday, so offset them to start on Monday.
_WEEK_START_OFFSET = "4 days"


def stream_ledger_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest entries, dropping duplicates however late they arrive, and quarantine those invalid for the period close.

    Returns the union of accepted and quarantined entries.
    """
    job_dir = resolve_output_path(spark, out_dir, "landed_ledger")
    validated_df = validate_postings(
        stream_table(spark, data_dir, "ledger_entries", pace.files_per_batch)
    )
    entry_log, quarantine_log = (
        BatchLog(f"{job_dir}/{name}", validated_df, ["entry_id"])
        for name in ("entries", "quarantine")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: entry_log.append_new(filter_accepted(batch_df), batch_id),
            lambda: quarantine_log.append_new(filter_rejected(batch_df), batch_id),
        )

    run_stream(validated_df, process_batch, job_dir, pace)
    return entry_log.read().unionByName(quarantine_log.read())


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count postings that arrive after their month was closed, in four-week sliding windows starting each Monday.

    The streaming state holds one row per week.
    """
    job_dir = resolve_output_path(spark, out_dir, "load_monitor")
    is_late = col("loaded_at") >= closing_time("posted_at")
    window_metrics = (
        stream_table(spark, data_dir, "ledger_entries", pace.files_per_batch)
        .withColumn("is_late", is_late)
        .groupBy(window("loaded_at", "28 days", "7 days", _WEEK_START_OFFSET))
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull("posted_at")).alias("n_undated"),
            count_if("is_late").alias("n_late"),
            sum_or_zero(when(col("is_late"), col("amount"))).alias("late_amount"),
        )
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "*",
        )
        .drop("window")
    )
    table = MergeTable(spark, f"{job_dir}/windows")
    run_stream(
        window_metrics,
        table.replace,
        job_dir,
        pace,
        mode="complete",
        state_partitions=8,
    )
    return table.read(schema_if_absent=window_metrics.schema)
