"""A persisted, versioned copy of the ledger that new postings and corrections are merged into."""

from pyspark.sql import DataFrame, SparkSession

from fundtally.operators import corrections
from fundtally.operators.sets import create_empty_df, union_by_name
from fundtally.scratch import materialize, scratch_scope
from fundtally.sources.batch_log import BatchLog


class VersionedLedger:
    """A merge-on-read store of original and corrected entry versions, keyed by ``entry_id``.

    Corrections are few but scattered, so copy-on-write would rewrite nearly the whole ledger on every merge.
    Instead, a merge appends only the versions that supersede the stored ones. These override the older versions
    at read time and are periodically compacted with them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._nothing = create_empty_df(spark, corrections.VERSION_SCHEMA)
        self._versions = BatchLog(
            path, self._nothing, ["entry_id"], corrections.deciding_versions
        )

    def merge(self, versions: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Merge versions as one batch and return those that were applied. ``batch_id`` defaults to the next ID.

        Previously merged versions are skipped, and an interrupted merge is not visible to readers.
        """
        if batch_id is None:
            batch_id = self._versions.next_batch_id()
        incoming = corrections.deciding_versions(versions)
        if batch_id == 0:
            return self._versions.append(incoming, batch_id)
        with scratch_scope():
            incoming = materialize(incoming)
            newer_versions = corrections.filter_newer_versions(
                incoming, self._versions.recall(incoming, batch_id)
            )
            return self._versions.append(newer_versions, batch_id)

    def effect_of(self, versions: DataFrame, batch_id: int) -> DataFrame:
        """Return the deltas of a merged batch: the entry states it removed and added, distinguished by ``sign``."""
        return corrections.compute_ledger_deltas(
            self._versions.recall(versions, batch_id), versions
        )

    def read(self) -> DataFrame:
        """Return the current entries. ``last_feed_id`` identifies the applied correction, or is null if none."""
        base, *updates = self._versions.parts() or [self._nothing]
        return corrections.get_active_entries(
            corrections.apply_changes(base, union_by_name(updates)) if updates else base
        )
