"""Test the monthly close on a synthetic agency small enough to verify by hand."""

import csv
import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from fundtally import Period, cli
from fundtally.plans.books import JobContext
from fundtally.plans.budget.structure import revenue_pivot
from fundtally.plans.close.backfill import appropriation_backfill
from fundtally.plans.close.exports import (
    close_with_formatted_report,
    formatted_plan_export,
)
from fundtally.plans.extracts.cell_sets import revenue_mix
from fundtally.plans.extracts.datasets import daily_expense
from fundtally.plans.projects.amounts import project_appropriation
from fundtally.plans.projects.what_if import name_repair_impact
from fundtally.plans.trace.postings import ordered_daily_expense
from tests.books import write_source_tables
from tests.compare import executed_plan

FEBRUARY = Period(month=2)
NATIONAL = "Repasse Nacional"
GRANTS = "Acordos, Doações e Apoios"

# Project -> (rule, revenue by nature, {action: (budget, *cost center units)}).
AGENCY = {
    "Alpha": (
        "100% CSN",
        {NATIONAL: 600, "Rend. Próprios": 200},
        {"A1": (300, "U1", "U2"), "A2": (600, "U1")},
    ),
    "Beta": ("100% CSN Total", {NATIONAL: 500}, {"B1": (250, "U1")}),
    "Gamma": (
        "CCTF",
        {GRANTS: 250, "Rend. Próprios": 50},
        {"G1": (100, "U1"), "G2": (200,)},
    ),
    "Delta": (None, {NATIONAL: 50}, {"D1": (50, "U1")}),
    "Omega": (
        "CI Único",
        {NATIONAL: 100},
        {"O1": (100, "U1"), "O2": (100, "HQ"), "O3": (200, "HQ")},
    ),
    "NoRev": ("100% CSN", {}, {"N1": (40, "U1"), "N2": (60, "U1")}),
    "Zero": ("100% CSN", {NATIONAL: 70}, {"Z1": (0, "U1")}),
    "Idle": ("100% CSN", {NATIONAL: 10}, {"I1": (20, "U1")}),
}
# Month -> spend by cost center. Each cost center name is its action followed by its unit.
SPEND = {
    1: {"A1U1": 100, "O1U1": 80, "X9U9": 9},
    2: {
        "A1U1": 50,
        "A1U2": 30,
        "A2U1": 20,
        "B1U1": 40,
        "G1U1": 10,
        "D1U1": 5,
        "O2HQ": 40,
        "N1U1": 7,
        "Z1U1": 3,
    },
    3: {"A1U1": 999},
}


def make_center_code(name: str) -> str:
    return f"{name[0]:0>7}.{name[:2]:0>4}.{name[2:]:0>3}"


def build_agency_tables() -> dict[str, list[tuple]]:
    def make_fact(
        snapshot, project, action=None, nature=None, revenue=None, expense=None
    ):
        amounts = [
            None if amount is None else Decimal(amount)
            for amount in (revenue, revenue, expense)
        ]
        return (26, 202501, snapshot, project, action, None, nature, *amounts)

    facts = [
        make_fact("31/Jan", "Alpha", nature=NATIONAL, revenue=999),
        make_fact("15/Fev", "Alpha", "A1", expense=100),
    ]
    captions = {}
    for project, (_, revenue, actions) in AGENCY.items():
        facts += [
            make_fact("28/Fev", project, nature=nature, revenue=amount)
            for nature, amount in revenue.items()
        ]
        for action, (budget, *units) in actions.items():
            facts.append(make_fact("28/Fev", project, action, expense=budget))
            for unit in units:
                code = make_center_code(action + unit)
                captions |= {code[:7]: project, code[:12]: action, code: unit}
    postings = [
        (datetime(2025, month, 9), name, amount)
        for month in SPEND
        for name, amount in SPEND[month].items()
    ]
    return {
        "budget_facts": facts,
        "cost_center_master": [
            (1, code, caption, "t") for code, caption in captions.items()
        ],
        "ledger_entries": [
            (
                entry_id,
                day,
                f"3.1.1.01.{make_center_code(name)}",
                "DESPESA",
                Decimal(amount),
                None,
                day,
            )
            for entry_id, (day, name, amount) in enumerate(postings)
        ],
        "project_rules": [
            (project, rule) for project, (rule, _, _) in AGENCY.items() if rule
        ],
        "anchor_overrides": [("Omega", "HQ")],
        "watched_projects": [("Beta",)],
    }


@pytest.fixture(scope="module")
def agency(spark, tmp_path_factory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("agency"), **build_agency_tables()
    )


def list_part_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def assert_matches_february_report(report_df):
    actual_df = report_df.select(
        *(
            "action_name",
            "unit_name",
            "project_revenue",
            "project_budget",
            "project_spent_month",
            "project_spent_ytd",
        ),
        *("coefficient", "appropriated_month", "appropriated_ytd"),
    )
    assert sorted(actual_df.collect()) == [
        (
            "A1",
            "U1",
            800,
            1000,
            100,
            200,
            0.8,
            80,
            160,
        ),  # both February snapshots are summed
        ("B1", "U1", 500, 250, 40, 40, 2, 0, 500),  # revenue is appropriated in full
        (
            "G1",
            "U1",
            300,
            300,
            10,
            10,
            1,
            None,
            None,
        ),  # no calculation rule, so all rows are retained
        ("G2", None, 0, 0, 0, 0, 1, None, None),  # action without a cost center
        ("N1", "U1", None, 100, 7, 7, None, None, None),  # no revenue
        ("N2", "U1", 0, 0, 0, 0, None, None, None),
        (
            "O2",
            "HQ",
            100,
            400,
            40,
            120,
            0.25,
            10,
            30,
        ),  # the override unit matches two rows
        ("O3", "HQ", 100, 400, 40, 120, 0.25, 10, 30),
        ("Z1", "U1", 70, 0, 3, 3, None, None, None),  # zero budget
    ]


def read_csv_amounts(out_dir: Path) -> list[tuple[str, str]]:
    files = (
        file.read_text("utf-8").splitlines()
        for file in list_part_files(out_dir / "report_csv")
    )
    rows = (row for lines in files for row in csv.DictReader(lines))
    return sorted(
        (row["action_name"], row["appropriated_ytd"])
        for row in rows
        if row["appropriated_ytd"]
    )


def test_parses_string_dates_and_rejects_invalid_dates(spark, agency):
    def collect_spend(posted_at):
        columns = ["posted_at", "account_code", "kind", "amount"]
        ledger_df = spark.createDataFrame([(posted_at, "a", "DESPESA", 5)], columns)
        return JobContext(
            spark, agency, FEBRUARY, {"ledger_entries": ledger_df}
        ).spend.collect()

    assert collect_spend("28/02/2025") == [("a", 5, 5)]
    with pytest.raises(PySparkException, match="Unreadable date: 30/02/2025"):
        collect_spend("30/02/2025")


def test_name_repair_recovers_project_revenue(spark, tmp_path):
    rules = [
        ("ALPHA.", "100% CSN"),
        ("Omeda", "CI Único"),
        ("Gamma", "CCTF"),
        ("Unrelated", "100% CSN"),
        (None, None),
    ]
    data_dir = write_source_tables(
        tmp_path, **{**build_agency_tables(), "project_rules": rules}
    )
    assert sorted(name_repair_impact(spark, data_dir, FEBRUARY).collect()) == [
        ("Alpha", "Outra Regra", "100% CSN", None, None, 80, 160),
        ("Omega", "Outra Regra", "CI Único", None, None, 10, 30),
    ]


def test_pivot_output_has_one_column_per_nature_in_order(spark, awkward_dir, tmp_path):
    revenue_pivot(spark, awkward_dir, out_dir=str(tmp_path))
    assert pq.read_schema(list_part_files(tmp_path).pop()).names == [
        *(
            "project",
            " (2)",
            GRANTS,
            "Empresas Atendidas",
            "Rend. de `Aplicações`",
            NATIONAL,
        ),
        *("project (2)", "repasse nacional (2)", "revenue_total"),
    ]


def test_daily_expense_output_is_globally_sorted(
    spark, awkward_dir, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    daily_expense(spark, awkward_dir, out_dir=str(tmp_path))
    files = sorted(list_part_files(tmp_path))
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    sorted_by_center = sorted(
        rows,
        key=lambda row: (row["cost_center"] is not None, row["cost_center"] or ""),
        reverse=True,
    )
    assert len(files) > 1
    assert rows == sorted(sorted_by_center, key=lambda row: row["posted_at"])
    assert rows == [
        row.asDict() for row in ordered_daily_expense(spark, awkward_dir).collect()
    ]
    daily_expense(spark, awkward_dir, Period(year=2024), str(tmp_path))
    assert set(files) < list_part_files(tmp_path)


def test_close_query_plans_use_equi_joins_and_pruned_scans(spark, agency, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    context = JobContext(spark, agency, FEBRUARY)
    plans = "\n".join(
        map(
            executed_plan,
            [
                context.lines,
                context.base(),
                project_appropriation(spark, agency, FEBRUARY),
            ],
        )
    )
    assert not re.search(
        "Cartesian|NestedLoop|Python|Window|SinglePartition|memo", plans
    )
    for pushed_filter in (
        "EqualTo(entity_id,26)",
        "LessThanOrEqual(year_month,202512)",
        "LessThan(posted_at,2025-03-01",
    ):
        assert pushed_filter in plans


def test_cli_lists_and_runs_jobs(spark, agency, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "stream_budget_alerts" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "run",
                "project_appropriation",
                "--data",
                agency,
                "--month",
                "2",
                "--out",
                str(tmp_path),
            ]
        )
        == 0
    )
    amounts_df = spark.read.parquet(str(tmp_path / "project_appropriation")).select(
        "project", "appropriated_ytd"
    )
    assert dict(amounts_df.dropna().collect()) == {
        "Alpha": 160,
        "Beta": 500,
        "Omega": 30,
        "Idle": 0,
    }
