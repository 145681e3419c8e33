"""Tests for failure recovery and idempotency of table maintenance jobs."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from fundtally import Period
from fundtally.plans.upkeep.expense import (
    daily_expense_refresh,
    publish_monthly_expense,
)
from fundtally.plans.upkeep.feed import ledger_feed_validate, ledger_merge
from fundtally.plans.upkeep.rules import rules_upsert
from fundtally.sources.stored_table import MergeTable
from fundtally.storage import HadoopPath, find_first_missing_index
from tests.books import generate_edge_case_tables, write_source_tables
from tests.compare import assert_matches_reference_sql, assert_same_rows


def append(stored, changes):
    return stored.unionByName(changes)


def stop(*_):
    raise InterruptedError


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def read_ids():
        return sorted(row.id for row in table.read().collect())

    table = MergeTable(spark, str(tmp_path), part=col("id") % 2)
    table.create(spark.range(2), step=0)
    odd_partition_files = {
        file for file in table.read().inputFiles() if "part=1" in file
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "create_text", stop)
        table.merge(spark.range(2, 3), append, step=1)
    assert (table.step, read_ids()) == (0, [0, 1])
    for step in (1, 1, 2, 3, 2):
        table.merge(spark.range(2 * step, 2 * step + 1), append, step)
    assert (table.step, read_ids()) == (3, [0, 1, 2, 4, 6])
    assert odd_partition_files < set(table.read().inputFiles())
    assert sorted(version_dir.name[:2] for version_dir in tmp_path.glob("v*")) == [
        "v0",
        "v2",
        "v3",
    ]


def test_find_first_missing_index_from_any_start():
    assert all(
        find_first_missing_index(range(end).__contains__, start) == end
        for end in range(70)
        for start in range(end + 1)
    )


def test_commit_file_is_never_overwritten(spark, tmp_path):
    commit_path = HadoopPath(spark, str(tmp_path / "commit"))
    commit_path.create_text("primeiro")
    with pytest.raises(FileExistsError):
        commit_path.create_text("segundo")
    assert commit_path.read_text() == "primeiro"


def test_refresh_rebuilds_when_ledger_files_are_replaced(spark, awkward_dir, tmp_path):
    early_rows = [
        row
        for row in generate_edge_case_tables()["ledger_entries"]
        if row[-1] < datetime(2025, 4, 1)
    ]
    # Three of the early entries arrive late, after the first run.
    late_rows = [
        row
        for row in early_rows
        if row[3] == "DESPESA" and row[1] and row[1].year == 2025
    ][:3]
    out_dir = str(tmp_path / "out")
    on_time_rows = [row for row in early_rows if row not in late_rows]
    daily_expense_refresh(
        spark,
        write_source_tables(tmp_path / "early", ledger_entries=on_time_rows),
        out_dir=out_dir,
    )
    for _ in range(2):
        assert_matches_reference_sql(
            daily_expense_refresh(spark, awkward_dir, out_dir=out_dir),
            "daily_expense_refresh",
            awkward_dir,
        )


def test_initial_load_resumes_after_interruption_between_steps(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergeTable, "merge", stop)
        daily_expense_refresh(spark, awkward_dir, out_dir=str(tmp_path))
    assert MergeTable(spark, str(tmp_path / "refreshed_expense/2025")).step.endswith(
        "2025-07-01T00:00:00"
    )
    for options in (
        {"cutoffs": [datetime(2025, 3, 1), datetime(2025, 8, 1)]},
        {"repair": True},
    ):
        refreshed_df = daily_expense_refresh(
            spark, awkward_dir, out_dir=str(tmp_path), **options
        )
        assert_matches_reference_sql(refreshed_df, "daily_expense_refresh", awkward_dir)


def test_ledger_merge_handles_out_of_order_input_reruns_and_partial_writes(
    spark, awkward_dir, tmp_path
):
    source_tables = generate_edge_case_tables()
    out_dir = tmp_path / "out"
    newer_changes = [row for row in source_tables["ledger_feed"] if row[0] >= 250]
    initial_dir = write_source_tables(
        tmp_path / "newer",
        ledger_entries=source_tables["ledger_entries"][::2],
        ledger_feed=newer_changes,
    )
    ledger_merge(spark, initial_dir, str(out_dir))
    incomplete_dir = out_dir / "merged_ledger/ledger/batches-1-1"
    incomplete_dir.mkdir()
    (incomplete_dir / "part-0.parquet").write_text(
        "cut short"
    )  # Simulate a partial file left by an interrupted write
    for _ in range(2):
        assert_matches_reference_sql(
            ledger_merge(spark, awkward_dir, str(out_dir)), "ledger_merge", awkward_dir
        )


def test_invalid_changes_are_quarantined_with_raw_text_or_raise_in_strict_mode(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(ValueError, match="unreadable date"):
        ledger_feed_validate(spark, awkward_dir, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())
    ledger_feed_validate(spark, awkward_dir, str(tmp_path))
    quarantined_rows = (
        spark.read.parquet(str(tmp_path / "ledger_feed/quarantine"))
        .select("status", "posted_text")
        .collect()
    )
    assert {row.status for row in quarantined_rows} == {
        "bad_type",
        "no_entry",
        "bad_date",
        "bad_amount",
    }
    assert ("bad_date", "31/06/2025") in quarantined_rows


def test_rules_upsert_rerun_leaves_labels_unchanged(spark, awkward_dir, tmp_path):
    initial_labels = (
        rules_upsert(spark, awkward_dir, str(tmp_path))
        .select("project", "rule_label")
        .toArrow()
    )
    assert_same_rows(
        rules_upsert(spark, awkward_dir, str(tmp_path)).select("project", "rule_label"),
        initial_labels,
    )
    quarantined_rows = (
        spark.read.parquet(str(tmp_path / "rules/quarantine"))
        .select("status", "line_text")
        .collect()
    )
    assert {row.status for row in quarantined_rows} == {"malformed", "no_project"}


def test_year_without_expenses_leaves_published_table_unchanged(
    spark, awkward_dir, tmp_path
):
    for year, expected_year in [(2024, 2024), (2025, 2025), (1999, 2025)]:
        published_df = publish_monthly_expense(
            spark, awkward_dir, Period(year=year), str(tmp_path)
        )
        assert {row.fiscal_year for row in published_df.collect()} == {expected_year}
