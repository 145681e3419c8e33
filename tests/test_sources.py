"""Tests for readers, writers and named datasets."""

import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from fundtally import scratch
from fundtally.operators.filters import filter_watchlist
from fundtally.plans.extracts.inspection import load_named_datasets, source_table_sizes
from fundtally.plans.projects.amounts import project_appropriation
from fundtally.plans.spend.totals import spend_by_cost_center
from fundtally.plans.trace.plan import facts_in_scope
from fundtally.plans.trace.postings import daily_expense_in_month, daily_expense_to_date
from fundtally.session import run_concurrently
from fundtally.sources import catalog, sinks
from fundtally.sources.cell_sets import CUBE_HEADERS, rename_columns
from fundtally.sources.rule_files import read_rules_csv
from fundtally.sources.tables import read_table
from fundtally.streaming.totals import stream_daily_expense
from tests.books import generate_edge_case_tables
from tests.compare import assert_same_rows


def test_replace_table_creates_overwrites_and_skips_empty_input(spark, tmp_path):
    for id_range, expected in [((0, 3), [0, 1, 2]), ((7, 9), [7, 8]), ((5, 5), [7, 8])]:
        sinks.replace_table(
            spark.range(*id_range), "published", str(tmp_path / "published")
        )
        assert sorted(row.id for row in spark.table("published").collect()) == expected


def test_csv_round_trip(spark, tmp_path):
    names = [" a ", 'b,"c"', '"', "d\r\ne", "f\\", "#g", "Ação", "", " ", "null", None]
    df = spark.createDataFrame(
        [(name, name) for name in names], "first string, last string"
    )
    assert_same_rows(sinks.export_csv(df, str(tmp_path / "names")), df)
    assert (
        next(tmp_path.rglob("part-*"))
        .read_text(encoding="utf-8")
        .startswith("first,last\n")
    )


def test_read_rules_csv_handles_quotes_and_accents(spark, tmp_path):
    path = tmp_path / "rules.csv"
    path.write_bytes('﻿projeto,regra\r\n"Rede, ""Sul""",CI Único\r\nPolo,\r\n'.encode())
    assert read_rules_csv(spark, str(path)).collect() == [
        ('Rede, "Sul"', "CI Único"),
        ("Polo", None),
    ]
    path.write_text("projeto,regra\nPolo,CCTF\nPolo,100% EB\n")
    with pytest.raises(ValueError, match="'Polo' is listed 2 times"):
        read_rules_csv(spark, str(path))
    with pytest.raises(AnalysisException):
        read_rules_csv(spark, str(tmp_path / "missing.csv"))


def test_rename_columns_maps_cube_headers_and_preserves_unknown_columns(spark):
    cell_set_df = spark.createDataFrame(
        [("A", 1)], [CUBE_HEADERS["project"], "[Measures].[Outra]"]
    )
    assert rename_columns(cell_set_df).columns == ["project", "[Measures].[Outra]"]
    assert filter_watchlist(rename_columns(cell_set_df), ["A", "A", "B"]).count() == 1


@pytest.mark.parametrize("request_", [123, None, {"a"}, ["a", 1]])
def test_parse_dataset_names_rejects_invalid_types(request_):
    with pytest.raises(ValueError):
        catalog.parse_dataset_names(request_)


def test_load_datasets_continues_after_dataset_failure(spark, tmp_path):
    loaders = {
        "broken": lambda: spark.read.parquet(str(tmp_path / "missing")),
        "NUMBERS": lambda: spark.range(2),
    }
    datasets = catalog.load_datasets(loaders, ["broken", "unknown", " numbers "])
    assert [name for name, df in datasets.items() if df is None] == [
        "broken",
        "unknown",
    ]
    assert spark.sql("SELECT count(*) FROM numbers").first()[0] == 2


def test_source_table_sizes(spark, awkward_dir):
    rules = generate_edge_case_tables()["project_rules"]
    expected_bytes = sum(
        8 + len((value or "").encode()) for row in rules for value in row
    )
    sizes_df = source_table_sizes(spark, awkward_dir, ["project_rules"])
    assert sizes_df.collect() == [("project_rules", len(rules), 2, expected_bytes)]


def test_scratch_uses_checkpoint_dir_and_scope_removes_only_its_own_dirs(spark):
    def to_local_path(path: str) -> Path:
        return Path(path.removeprefix("file:"))

    outer_dir = to_local_path(scratch.create_scratch_dir(spark))
    with scratch.scratch_scope():
        [inner_dir] = run_concurrently(
            spark, lambda: to_local_path(scratch.create_scratch_dir(spark))
        )
        assert inner_dir.is_dir()
    assert outer_dir.is_dir() and not inner_dir.exists()
    assert outer_dir.parent == to_local_path(spark.conf.get("spark.checkpoint.dir"))
