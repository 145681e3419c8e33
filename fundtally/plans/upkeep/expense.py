"""Jobs that refresh and publish expense aggregates."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month

from fundtally.functions.dates import timestamp_ntz_literal
from fundtally.functions.money import total
from fundtally.operators import ledger
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext
from fundtally.scratch import materialize, resolve_output_path, scratch_scope
from fundtally.sources.arrivals import TableFiles
from fundtally.sources.sinks import replace_table, write_dataset
from fundtally.sources.stored_table import MergeTable

log = logging.getLogger(__name__)

# Each step records a file listing ID and a load-time watermark, or this sentinel once the listing is fully merged.
_ALL_MERGED = "all"


def _aggregate_daily_totals(df: DataFrame, *group_columns: str) -> DataFrame:
    return df.groupBy(*group_columns, "posted_at", "cost_center").agg(
        total("amount").alias("amount"),
        F.sum("n_rows").alias("n_rows"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def _merge_incrementally(
    table: MergeTable,
    postings_df: DataFrame,
    listing_id: int,
    cutoffs: Sequence[datetime],
    afresh: bool = False,
) -> None:
    """Scan the postings once and merge them in steps: one per load-time cutoff, then one for the remainder."""
    loaded_at, cutoffs = col("loaded_at"), sorted(set(cutoffs))
    step_no = sum(
        (
            (loaded_at >= timestamp_ntz_literal(cutoff)).cast("int")
            for cutoff in cutoffs
        ),
        lit(0),
    )
    staged_df = postings_df.withColumns(
        {"n_rows": lit(1), "last_loaded_at": loaded_at, "step_no": step_no}
    )
    with scratch_scope():
        step_totals_df = materialize(_aggregate_daily_totals(staged_df, "step_no"))
        for index, watermark in enumerate(
            [*map(datetime.isoformat, cutoffs), _ALL_MERGED]
        ):
            totals_df, step = (
                step_totals_df.filter(col("step_no") == index).drop("step_no"),
                f"{listing_id:012} {watermark}",
            )
            if afresh and index == 0:
                table.replace(totals_df, step)
            else:
                table.merge(
                    totals_df,
                    lambda target_df, source_df: _aggregate_daily_totals(
                        target_df.unionByName(source_df)
                    ),
                    step,
                )


def daily_expense_refresh(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] | None = None,
    repair: bool = False,
) -> DataFrame:
    """Incrementally refresh the daily expense table from the ledger files added since the last run.

    Only new files are read, regardless of their load times, and only the affected month partitions are rewritten. The
    watermark is committed atomically with the totals, so no posting is counted twice.

    The initial load is merged in steps, one per cutoff and one for the remainder. By default the first half of the
    year is one step and the third quarter another. The year is fully reloaded in the same way if ``repair`` is set,
    or if a previously merged file has been modified or deleted.
    """
    if cutoffs is None:
        cutoffs = [datetime(period.year, 7, 1), datetime(period.year, 10, 1)]
    output_path = resolve_output_path(
        spark, out_dir, f"refreshed_expense/{period.year}"
    )
    table = MergeTable(spark, output_path, month("posted_at"))
    files = TableFiles(spark, data_dir, "ledger_entries")

    def get_listing_path(listing_id: int) -> str:
        # Alternate between two directories to preserve the committed listing while the next one is merged.
        return f"{output_path}/_files/{listing_id % 2}"

    def read_postings(listing_df: DataFrame) -> DataFrame:
        return ledger.get_expense_postings(files.read(listing_df), period.year)

    raw_listing_id, watermark = (table.step or f"0 {_ALL_MERGED}").split()
    last_listing_id = int(raw_listing_id)
    current_files_df = files.listing()
    full_refresh = repair or table.step is None
    merged_files_df = files.saved_listing(get_listing_path(last_listing_id))
    if not full_refresh and (
        full_refresh := not merged_files_df.subtract(current_files_df).isEmpty()
    ):
        log.warning(
            "Ledger files that were merged have changed or gone, so %s is totalled afresh",
            period.year,
        )
    if full_refresh:
        write_dataset(current_files_df, get_listing_path(last_listing_id + 1))
        _merge_incrementally(
            table,
            read_postings(current_files_df),
            last_listing_id + 1,
            cutoffs,
            afresh=True,
        )
        return table.read()

    if watermark != _ALL_MERGED:
        resume_from = datetime.fromisoformat(watermark)
        remaining_df = read_postings(merged_files_df).filter(
            col("loaded_at") >= timestamp_ntz_literal(resume_from)
        )
        _merge_incrementally(
            table,
            remaining_df,
            last_listing_id,
            [cutoff for cutoff in cutoffs if cutoff > resume_from],
        )
    if not (new_files_df := current_files_df.subtract(merged_files_df)).isEmpty():
        write_dataset(current_files_df, get_listing_path(last_listing_id + 1))
        _merge_incrementally(
            table, read_postings(new_files_df), last_listing_id + 1, cutoffs=()
        )
    return table.read()


def publish_monthly_expense(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
    table: str = "monthly_expense",
) -> DataFrame:
    """Overwrite a catalog table with the year's expense by month and cost centre, and return the table.

    The table is left unchanged if the year has no expense. Without ``out_dir`` it is stored in the Spark warehouse.
    """
    expense_df = ledger.monthly_expense(JobContext(spark, data_dir).ledger, period.year)
    replace_table(expense_df, table, out_dir and f"{out_dir}/{table}")
    return (
        spark.table(table) if spark.catalog.tableExists(table) else expense_df.limit(0)
    )
