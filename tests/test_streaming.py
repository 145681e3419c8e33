"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fundtally.jobs import discover_jobs
from fundtally.streaming.runner import TriggerConfig
from tests.books import to_arrow_table, generate_edge_case_tables, write_source_tables
from tests.compare import assert_matches_reference_sql

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
N_FILES = 3


class OutOfOrderSource:
    """Edge-case source tables whose postings and corrections arrive out of order, one file at a time."""

    def __init__(self, source_dir: Path):
        source_tables = generate_edge_case_tables()
        self._folder = source_dir
        self._rows = {
            name: source_tables[name] for name in ("ledger_entries", "ledger_feed")
        }
        for name in self._rows:
            (source_dir / f"{name}.parquet").mkdir(parents=True)
        self.data_dir = write_source_tables(source_dir, **source_tables)

    def deliver(self, file_index: int, written_at: int = 1) -> None:
        for name, rows in self._rows.items():
            file_rows = rows[
                len(rows)
                * file_index
                // N_FILES : len(rows)
                * (file_index + 1)
                // N_FILES
            ]
            staging_path = self._folder / "draft"
            pq.write_table(to_arrow_table(name, file_rows), staging_path)
            os.utime(staging_path, (written_at + file_index,) * 2)
            staging_path.rename(
                self._folder / f"{name}.parquet" / f"{file_index}.parquet"
            )


def fail_after_write(write_fn, from_batch: int | None = None):
    """Wrap a writer to raise after a successful write, before Spark can commit the batch."""

    def write_then_fail(*args):
        result = write_fn(*args)
        if from_batch is None or args[-1] >= from_batch:
            raise InterruptedError("stopped by the test")
        return result

    return write_then_fail


@pytest.mark.parametrize(
    "name", ["stream_daily_expense", "stream_load_monitor", "stream_ledger_ingest"]
)
def test_stream_starts_with_no_input_files(spark, tmp_path, name):
    assert STREAMING_JOBS[name](
        spark, OutOfOrderSource(tmp_path / "data").data_dir
    ).isEmpty()


def test_late_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    name = "stream_daily_expense"
    seconds_per_year = 365 * 24 * 3600
    source = OutOfOrderSource(tmp_path / "data")
    for file_index in range(N_FILES):
        source.deliver(file_index, written_at=(N_FILES - file_index) * seconds_per_year)
        totals_df = STREAMING_JOBS[name](
            spark, source.data_dir, out_dir=str(tmp_path / "out")
        )
    assert_matches_reference_sql(totals_df, name, source.data_dir)


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    name = "stream_load_monitor"
    source = OutOfOrderSource(tmp_path / "data")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            STREAMING_JOBS[name],
            spark,
            source.data_dir,
            pace=TriggerConfig(interval="100 milliseconds"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for file_index in range(N_FILES):
                source.deliver(file_index)
                query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_reference_sql(future.result(), name, source.data_dir)
