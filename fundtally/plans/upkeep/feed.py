"""Jobs that validate and apply the ledger correction feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from fundtally.functions.dates import closing_time
from fundtally.operators.corrections import (
    ENTRY_STATE_COLUMNS,
    ledger_to_versions,
    changes_to_versions,
    build_journal_lines,
)
from fundtally.operators.filters import filter_date_month
from fundtally.operators.quarantine import filter_accepted, filter_rejected
from fundtally.operators.sets import union_by_name
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.scratch import materialize, resolve_output_path
from fundtally.session import run_concurrently
from fundtally.sources.arrivals import TableFiles
from fundtally.sources.feed import parse_feed
from fundtally.sources.sinks import write_dataset
from fundtally.sources.stored_ledger import VersionedLedger
from fundtally.sources.tables import read_table

TYPED_COLUMNS = ("feed_id", "change_type", "entry_id", *ENTRY_STATE_COLUMNS, "status")


def text_date_month_filter(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the feed rows whose date string falls in the month, in any year. Unparseable dates are excluded."""
    feed_df = read_table(spark, data_dir, "ledger_feed")
    dated_df = feed_df.select(
        "feed_id", "entry_id", "posted_text", col("posted_text").alias("posted_at")
    )
    return filter_date_month(dated_df, period.month)


def ledger_feed_validate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write valid feed changes as typed rows, and quarantine invalid ones with their raw text and rejection reason.

    With ``strict``, an unparseable date fails the job before any output is written.
    """
    output_path = resolve_output_path(spark, out_dir, "ledger_feed")
    parsed_df = materialize(parse_feed(read_table(spark, data_dir, "ledger_feed")))
    if strict and (
        invalid_row := parsed_df.filter(col("status") == "bad_date").first()
    ):
        raise ValueError(
            f"Change {invalid_row.feed_id} has the unreadable date {invalid_row.posted_text!r}"
        )
    written_dfs = run_concurrently(
        spark,
        lambda: write_dataset(
            filter_accepted(parsed_df).select(*TYPED_COLUMNS), f"{output_path}/accepted"
        ),
        lambda: write_dataset(filter_rejected(parsed_df), f"{output_path}/quarantine"),
    )
    return union_by_name(written_dfs).select(*TYPED_COLUMNS)


def ledger_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the feed's inserts, updates and deletes to a stored copy of the ledger.

    Each run also ingests the ledger files added since the last run. The change with the highest feed ID takes
    precedence, so reapplying a feed or a file is idempotent.
    """
    output_path = resolve_output_path(spark, out_dir, "merged_ledger")
    files = TableFiles(spark, data_dir, "ledger_entries")
    ledger_table = VersionedLedger(spark, f"{output_path}/ledger")
    listing_df = files.listing()
    new_entries_df = files.read(
        listing_df.subtract(files.saved_listing(f"{output_path}/files"))
    )
    parsed_df = materialize(parse_feed(read_table(spark, data_dir, "ledger_feed")))
    run_concurrently(
        spark,
        lambda: ledger_table.merge(
            ledger_to_versions(new_entries_df).unionByName(
                changes_to_versions(filter_accepted(parsed_df))
            )
        ),
        lambda: write_dataset(filter_rejected(parsed_df), f"{output_path}/quarantine"),
    )
    write_dataset(listing_df, f"{output_path}/files")
    return ledger_table.read()


def correction_journal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feed's corrections as reversal and rebooking lines, flagging those that affect a closed month.

    Unlike the merged ledger, the journal keeps every intermediate state. Each run fully overwrites it.
    """
    changes_df = materialize(
        filter_accepted(parse_feed(read_table(spark, data_dir, "ledger_feed")))
    )
    lines_df = build_journal_lines(
        read_table(spark, data_dir, "ledger_entries"), changes_df
    )
    is_after_close = coalesce(
        col("received_at") >= closing_time("posted_at"), lit(False)
    )
    journal_df = lines_df.withColumn("after_close", is_after_close)
    return write_dataset(
        journal_df, resolve_output_path(spark, out_dir, "correction_journal")
    )
