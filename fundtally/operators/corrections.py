"""Change data capture (CDC) operators for applying corrections to ledger entries.

Booked entries and changes are both modelled as *versions* of an entry: its full state, the ``last_feed_id`` that
produced it, and a ``deleted`` flag. The highest feed id takes precedence, so duplicate and out-of-order changes are
safe. Deleted versions are kept as tombstones so that a late-arriving older change cannot restore the entry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from fundtally.operators.joins import lookup
from fundtally.operators.ledger import once_per_entry
from fundtally.operators.ordered import OrderedGroups
from fundtally.operators.sets import union_by_name

# Change type codes used by the feed.
INSERT, UPDATE, DELETE = "I", "U", "D"

ENTRY_STATE_COLUMNS = ("posted_at", "account_code", "kind", "amount")
VERSION_SCHEMA = """
    entry_id bigint, posted_at timestamp_ntz, account_code string, kind string, amount decimal(18,2),
    last_feed_id bigint, deleted boolean"""


def ledger_to_versions(ledger: DataFrame) -> DataFrame:
    """Convert booked entries to versions with a null feed id, so that any change supersedes them."""
    version_defaults = {"last_feed_id": lit(None).cast("bigint"), "deleted": lit(False)}
    return ledger.select("entry_id", *ENTRY_STATE_COLUMNS).withColumns(version_defaults)


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert accepted change feed records to versions."""
    is_deleted = col("change_type") == DELETE
    return changes.select(
        "entry_id",
        *ENTRY_STATE_COLUMNS,
        col("feed_id").alias("last_feed_id"),
        is_deleted.alias("deleted")
    )


def _version_struct() -> Column:
    return struct("last_feed_id", "deleted", *ENTRY_STATE_COLUMNS)


def deciding_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each entry by feed id."""
    latest = versions.groupBy("entry_id").agg(F.max(_version_struct()).alias("version"))
    return latest.select("entry_id", "version.*").select(versions.columns)


def filter_newer_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep incoming versions that add an entry or supersede its existing one. Inputs must be unique by entry."""
    existing_feed_ids = existing.select(
        "entry_id", struct("last_feed_id").alias("held")
    )
    return lookup(
        incoming,
        existing_feed_ids,
        ["entry_id"],
        "anti",
        also=col("held") >= struct("last_feed_id"),
    )


def apply_changes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each entry. Existing entries without an update pass through without ranking."""
    unchanged = existing.join(updates.select("entry_id").distinct(), "entry_id", "anti")
    return union_by_name([unchanged, deciding_versions(updates)])


def get_active_entries(versions: DataFrame) -> DataFrame:
    """Filter out tombstones and drop the ``deleted`` flag."""
    return versions.filter(~col("deleted")).drop("deleted")


def compute_ledger_deltas(
    old_versions: DataFrame, new_versions: DataFrame
) -> DataFrame:
    """Return ledger deltas: old versions with ``sign`` -1 and new versions with +1, excluding tombstones."""
    return get_active_entries(
        union_by_name(
            [
                old_versions.withColumn("sign", lit(-1)),
                new_versions.withColumn("sign", lit(1)),
            ]
        )
    )


def build_journal_lines(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Build journal lines for each change: one ``side`` reverses the old state and the other books the new one.

    Changes apply in feed id order, and no-ops are skipped. If the entry does not exist before or after a change,
    the corresponding line is omitted.
    """
    state = struct(*ENTRY_STATE_COLUMNS)
    after_state = when(col("change_type") != DELETE, state).alias("after")
    ordered_changes = OrderedGroups.by_id(
        changes.select("feed_id", "entry_id", "received_at", after_state),
        ["entry_id"],
        "feed_id",
    )
    affected_entries = lookup(
        ledger, changes.select("entry_id").distinct(), ["entry_id"], "semi"
    )
    booked_states = once_per_entry(affected_entries, *ENTRY_STATE_COLUMNS).select(
        "entry_id", state.alias("booked")
    )
    sides = explode(create_map(lit("reverse"), "before", lit("book"), "after")).alias(
        "side", "state"
    )
    return (
        lookup(ordered_changes.with_previous_row("after"), booked_states, ["entry_id"])
        .withColumn(
            "before",
            when(isnull("previous"), col("booked")).otherwise(col("previous.after")),
        )
        .filter(~col("before").eqNullSafe(col("after")))
        .select("feed_id", sides, "entry_id", "received_at")
        .filter(isnotnull("state"))
        .select("feed_id", "side", "entry_id", "received_at", "state.*")
        .withColumn(
            "amount",
            when(col("side") == "book", col("amount")).otherwise(-col("amount")),
        )
    )
