"""Streaming jobs that consume the ledger corrections feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, month, when

from fundtally.functions.money import sum_or_zero
from fundtally.operators import ledger
from fundtally.operators.corrections import (
    DELETE,
    UPDATE,
    ledger_to_versions,
    changes_to_versions,
)
from fundtally.operators.joins import lookup
from fundtally.operators.quarantine import filter_accepted, filter_rejected
from fundtally.operators.sets import union_by_name
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.scratch import materialize, resolve_output_path
from fundtally.session import run_concurrently
from fundtally.sources.batch_log import BatchLog
from fundtally.sources.feed import parse_feed
from fundtally.sources.stored_ledger import VersionedLedger
from fundtally.sources.tables import stream_table
from fundtally.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def _aggregate_monthly_totals(signed_entries: DataFrame, year: int) -> DataFrame:
    signed_amount = when(col("sign") > 0, col("amount")).otherwise(-col("amount"))
    return (
        ledger.get_expense_postings(signed_entries, year)
        .groupBy(month("posted_at").alias("month_no"), "cost_center")
        .agg(
            sum_or_zero(signed_amount).alias("amount"), F.sum("sign").alias("n_entries")
        )
    )


def _merge_monthly_totals(movements: DataFrame) -> DataFrame:
    return (
        movements.groupBy("month_no", "cost_center")
        .agg(
            sum_or_zero("amount").alias("amount"), F.sum("n_entries").alias("n_entries")
        )
        .filter((col("n_entries") != 0) | (col("amount") != 0))
    )


def stream_corrected_expense(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the year's expense totals per month and cost centre as corrections insert, update and delete postings.

    New postings and corrections are merged into a ``VersionedLedger`` as they arrive, in any order, and the
    resulting deltas are applied to the totals.
    """
    job_dir = resolve_output_path(spark, out_dir, f"corrected_expense/{period.year}")
    ledger_versions = ledger_to_versions(
        stream_table(spark, data_dir, "ledger_entries", pace.files_per_batch)
    )
    feed = stream_table(spark, data_dir, "ledger_feed", pace.files_per_batch)
    ledger_store = VersionedLedger(spark, f"{job_dir}/ledger")
    movements = _aggregate_monthly_totals(
        ledger_versions.withColumn("sign", lit(1)), period.year
    )
    totals_log = BatchLog(f"{job_dir}/totals", movements, fold=_merge_monthly_totals)
    quarantine_log = BatchLog(f"{job_dir}/quarantine", parse_feed(feed), ["feed_id"])

    def merge_versions(versions: DataFrame, batch_id: int) -> None:
        deltas = ledger_store.effect_of(
            ledger_store.merge(versions, batch_id), batch_id
        )
        totals_log.append(_aggregate_monthly_totals(deltas, period.year), batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_feed = materialize(
            parse_feed(batch_df.filter(isnull("deleted")).select(feed.columns))
        )
        postings = batch_df.filter(isnotnull("deleted")).select(ledger_versions.columns)
        run_concurrently(
            spark,
            lambda: merge_versions(
                postings.unionByName(changes_to_versions(filter_accepted(parsed_feed))),
                batch_id,
            ),
            lambda: quarantine_log.append_new(filter_rejected(parsed_feed), batch_id),
        )

    run_stream(union_by_name([ledger_versions, feed]), process_batch, job_dir, pace)
    return totals_log.read()


def _join_quick_corrections(
    changes: DataFrame, entries: DataFrame, max_delay: timedelta
) -> DataFrame:
    delay = col("received_at") - col("loaded_at")
    return (
        lookup(changes, entries, ["entry_id"], "inner")
        .filter(delay.between(timedelta(0), max_delay))
        .select(
            "feed_id",
            "entry_id",
            "change_type",
            "original_amount",
            delay.cast("bigint").alias("delay_seconds"),
        )
    )


def stream_quick_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    within_days: int = 30,
) -> DataFrame:
    """Join the posting and correction streams to find postings updated or deleted soon after they were loaded.

    Either side may arrive first, with unbounded delay. Each match is appended once, by the batch that completes it.
    """
    job_dir = resolve_output_path(spark, out_dir, "quick_corrections")
    max_delay = timedelta(days=within_days)
    postings = stream_table(spark, data_dir, "ledger_entries", pace.files_per_batch)
    postings = postings.select(
        "entry_id", "loaded_at", col("amount").alias("original_amount")
    )
    feed = (
        stream_table(spark, data_dir, "ledger_feed", pace.files_per_batch)
        .filter(col("change_type").isin(UPDATE, DELETE) & isnotnull("entry_id"))
        .select("feed_id", "entry_id", "change_type", "received_at")
    )
    entry_log = BatchLog(f"{job_dir}/entries", postings, ["entry_id"])
    change_log = BatchLog(f"{job_dir}/changes", feed, ["entry_id", "feed_id"])
    match_log = BatchLog(
        f"{job_dir}/pairs", _join_quick_corrections(feed, postings, max_delay)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_entries, new_changes = run_concurrently(
            spark,
            lambda: entry_log.append_new(batch_df.filter(isnull("feed_id")), batch_id),
            lambda: change_log.append_new(
                batch_df.filter(isnotnull("feed_id")), batch_id
            ),
        )
        candidate_changes = new_changes.unionByName(
            change_log.recall(new_entries, batch_id)
        )
        candidate_entries = new_entries.unionByName(
            entry_log.recall(new_changes, batch_id)
        )
        match_log.append(
            _join_quick_corrections(candidate_changes, candidate_entries, max_delay),
            batch_id,
        )

    run_stream(union_by_name([postings, feed]), process_batch, job_dir, pace)
    return match_log.read()
