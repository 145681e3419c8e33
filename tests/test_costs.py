"""Check that incremental job I/O scales with new data rather than the full history. All postings are synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from fundtally.plans.budget.structure import revenue_pivot
from fundtally.plans.close.backfill import appropriation_backfill
from fundtally.plans.extracts.inspection import required_inputs
from fundtally.plans.projects.amounts import project_appropriation
from fundtally.plans.upkeep.expense import daily_expense_refresh
from fundtally.sources.batch_log import FAN_IN, BatchLog
from tests.books import to_arrow_table, write_source_tables
from tests.compare import assert_matches_reference_sql, executed_plan
from tests.metering import metered

N_PROJECTS, NEW_YEAR = 20, datetime(2025, 1, 1)


def make_center_code(number: int) -> str:
    return f"{number % N_PROJECTS:07}.0001.001"


class IncrementalSource:
    def __init__(self, base_dir: Path):
        for table_name in ("ledger_entries", "ledger_feed"):
            (base_dir / f"{table_name}.parquet").mkdir(parents=True)
        project_ids = range(N_PROJECTS)
        amount = Decimal(500)
        self._folder = base_dir
        self.out_dir = str(base_dir / "out")
        self.data_dir = write_source_tables(
            base_dir,
            budget_facts=[
                (
                    26,
                    202501,
                    "30/Jun",
                    f"P{n}",
                    f"P{n}",
                    None,
                    "Own",
                    amount,
                    None,
                    amount,
                )
                for n in project_ids
            ],
            cost_center_master=[
                (1, make_center_code(n)[:length], f"P{n}", "t")
                for n in project_ids
                for length in (7, 12, 16)
            ],
        )

    def deliver(
        self, entry_ids: list[int], corrected_ids: tuple[int, ...] = ()
    ) -> None:
        entries = [
            (
                i,
                datetime(2025, 1 + i % 6, 1),
                make_center_code(i),
                "DESPESA",
                Decimal(1),
                None,
                NEW_YEAR + timedelta(minutes=i),
            )
            for i in entry_ids
        ]
        changes = [
            (
                i,
                "U",
                i,
                "2025-02-02",
                make_center_code(i),
                "DESPESA",
                "7",
                NEW_YEAR + timedelta(9),
            )
            for i in corrected_ids
        ]
        for table_name, rows in {
            "ledger_entries": entries,
            "ledger_feed": changes,
        }.items():
            pq.write_table(
                to_arrow_table(table_name, rows),
                self._folder / f"{table_name}.parquet" / f"to {entry_ids[-1]}.parquet",
            )


def test_batch_log_compaction_limits_directories_and_preserves_rows(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    batch_df = sum_by_id(spark.range(3).withColumn("n", lit(1)))
    n_batches = FAN_IN**2 + 2
    log = BatchLog(str(tmp_path), batch_df, ["id"], sum_by_id)
    for batch_id in range(n_batches):
        for _ in range(2):
            log.append(batch_df, batch_id)
        assert len(list(tmp_path.iterdir())) <= 2 * FAN_IN + 1
    assert {batch_dir.name for batch_dir in tmp_path.iterdir()} == {
        "batches-0-15",
        "batches-16-16",
        "batches-17-17",
    }
    reopened_log = BatchLog(str(tmp_path), batch_df, ["id"], sum_by_id)
    assert reopened_log.next_batch_id() == n_batches
    assert sorted(reopened_log.read().collect()) == [
        (key, n_batches) for key in range(3)
    ]
    assert reopened_log.recall(spark.range(2, 9), n_batches - 1).collect() == [
        (2, n_batches - 1)
    ]


def test_refresh_reads_only_new_files_and_counts_late_arriving_row_once(
    spark, tmp_path
):
    def refresh_and_count_rows_read():
        with metered(spark, tmp_path) as row_counts:
            result_df = daily_expense_refresh(
                spark, source.data_dir, out_dir=source.out_dir
            )
        assert_matches_reference_sql(
            result_df, "daily_expense_refresh", source.data_dir
        )
        return row_counts["read"]

    source = IncrementalSource(tmp_path / "data")
    source.deliver(list(range(1, 50_000)))
    assert 50_000 < refresh_and_count_rows_read() < 51_000
    # Apart from new rows, later runs read only a few file listing entries and then the stored totals.
    assert refresh_and_count_rows_read() < 10
    source.deliver([0, *range(50_000, 52_000)])
    assert 2000 < refresh_and_count_rows_read() < 2300


def test_fact_table_is_scanned_once(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    source = IncrementalSource(tmp_path / "data")
    source.deliver(list(range(100)))
    facts = pq.read_table(path := f"{source.data_dir}/budget_facts.parquet")
    pq.write_table(facts.take([row % N_PROJECTS for row in range(30_000)]), path)
    for job in (revenue_pivot, project_appropriation):
        with metered(spark, tmp_path) as row_counts:
            (result_df := job(spark, source.data_dir)).collect()
        assert 30_000 < row_counts["read"] < 31_000, executed_plan(result_df)
