"""Check jobs outside the monthly close against hand-calculated results for a synthetic project in non-default months."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from fundtally import Period, cli
from fundtally.jobs import discover_jobs
from fundtally.plans.books import SnapshotNotFoundError
from tests.books import write_source_tables

JOBS = discover_jobs()
JANUARY, OCTOBER, NOVEMBER = (Period(month=month) for month in (1, 10, 11))
NORTH = "0000001.0001.001"
SOUTH = "0000001.0001.002"
OFFICE = "0000001.0002.001"
CLOSED = "0000001.0002.009"

# Snapshot label -> (snapshot date, Fees revenue, Grants revenue, Field action budget, Desk action budget).
PLANS = {
    "Proposta": (date(2024, 12, 10), 10, 10, 50, 50),
    "2025/Jan": (date(2025, 1, 31), 50, 50, 100, 100),
    "10/Set": (date(2025, 9, 10), 60, 40, 150, 100),
    "2025/Out": (date(2025, 10, 31), 60, 40, 200, 100),
    "2025/Nov": (date(2025, 11, 30), 100, 20, 110, 30),
}
POSTINGS = [
    (datetime(2025, 1, 20), NORTH, 80),
    (datetime(2025, 10, 2), NORTH, 20),
    (datetime(2025, 10, 3), SOUTH, 70),
    (datetime(2025, 10, 31), OFFICE, 10),
    (datetime(2025, 11, 5), OFFICE, 160),
    (datetime(2025, 10, 9), CLOSED, 30),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    facts = [
        (1, 202501, "2025/Out", "P", "Unplaced", None, None, None, None, Decimal(5))
    ]
    for label, (_, fees, grants, field_budget, desk_budget) in PLANS.items():
        for nature, amount in {"Fees": fees, "Grants": grants}.items():
            facts.append(
                (
                    26,
                    202501,
                    label,
                    "P",
                    None,
                    nature,
                    nature,
                    Decimal(amount),
                    Decimal(15),
                )
            )
        for action, amount in {"Field": field_budget, "Desk": desk_budget}.items():
            facts.append(
                (
                    26,
                    202501,
                    label,
                    "P",
                    action,
                    "Costs",
                    None,
                    None,
                    None,
                    Decimal(amount),
                    Decimal(amount),
                )
            )
    captions = {
        NORTH[:7]: "P",
        NORTH[:12]: "Field",
        OFFICE[:12]: "Desk",
        NORTH: "N",
        SOUTH: "S",
        OFFICE: "O",
    }
    rule_submissions = [
        (1, 1, "CCTF"),
        (2, 2, "CCTF"),
        (3, 3, "100% EB"),
        (4, 3, ""),
        (5, 4, "CCTF"),
    ]
    snapshots = [(label, 2025, plan[0]) for label, plan in PLANS.items()]
    master_rows = [(1, code, caption, "t") for code, caption in captions.items()]
    ledger_rows = [
        (n, day, code, "DESPESA", Decimal(amount), None, day)
        for n, (day, code, amount) in enumerate(POSTINGS)
    ]
    return write_source_tables(
        tmp_path_factory.mktemp("by_hand"),
        budget_facts=facts,
        budget_natures=[
            ("All", None, "All"),
            *((code, "All", code) for code in ("Fees", "Grants", "Costs")),
        ],
        plan_snapshots=[*snapshots, ("31/Dez", 2024, date(2024, 12, 31))],
        cost_center_master=[*master_rows, (1, CLOSED, "C", "f", OFFICE)],
        ledger_entries=ledger_rows,
        project_rules=[("P", "100% CSN")],
        rule_file_lines=[
            (file_id, 2, datetime(2025, month, 1), f"P,{label}")
            for file_id, month, label in rule_submissions
        ],
    )


@pytest.fixture(scope="module")
def run(spark, folder):
    def run_job(
        job_name: str, period: Period, columns: str, condition: str = "true"
    ) -> list[tuple]:
        rows = (
            JOBS[job_name](spark, folder, period)
            .filter(condition)
            .select(*columns.split())
            .collect()
        )
        return sorted(
            tuple(
                round(float(x), 6) if isinstance(x, (float, Decimal)) else x
                for x in row
            )
            for row in rows
        )

    return run_job


@pytest.mark.parametrize(
    "period, expected",
    [
        (
            JANUARY,
            [
                ("Desk", 100, 1, 170, date(2025, 11, 5)),
                ("Field", 100, 2, 170, date(2025, 10, 3)),
            ],
        ),
        (
            OCTOBER,
            [("Desk", 100, 1, 170, date(2025, 11, 5)), ("Field", 200, 2, 170, None)],
        ),
        (
            NOVEMBER,
            [
                ("Desk", 30, 1, 170, date(2025, 11, 5)),
                ("Field", 110, 2, 170, date(2025, 10, 3)),
            ],
        ),
    ],
)
def test_budget_execution(run, period, expected):
    assert (
        run(
            "budget_execution", period, "action_name budget n_centers spent exceeded_on"
        )
        == expected
    )


@pytest.mark.parametrize(
    "period, desk, field", [(JANUARY, 50, 50), (OCTOBER, 50, 50), (NOVEMBER, 30, 90)]
)
def test_capped_allocation_redistributes_excess(run, period, desk, field):
    assert run("capped_action_allocation", period, "action_name allocated") == [
        ("Desk", desk),
        ("Field", field),
    ]


@pytest.mark.parametrize(
    "period, revenue, budget",
    [(JANUARY, 100, 200), (OCTOBER, 100, 300), (NOVEMBER, 120, 140)],
)
def test_totals_use_latest_snapshot_of_month(run, period, revenue, budget):
    assert run(
        "nature_rollup", period, "revenue_budget expense_budget", "caption = 'All'"
    ) == [(revenue, budget)]
    assert run(
        "plan_versus_spend_by_month", period, "planned_ytd spent_ytd", "month_no = 10"
    ) == [(budget, 180)]
    expected_mismatches = [("Unplaced", "no_cost_center")] * (period == OCTOBER)
    assert (
        run("plan_master_mismatches", period, "action_name problem")
        == expected_mismatches
    )


@pytest.mark.parametrize(
    "period, expected",
    [
        (JANUARY, [("Desk", 50, 100), ("Field", 50, 100)]),
        (OCTOBER, [("Field", 150, 200), ("Unplaced", None, 5)]),
        (NOVEMBER, [("Desk", 100, 30), ("Field", 200, 110), ("Unplaced", 5, None)]),
        (
            Period(month=3, snapshot="10/SET", previous_snapshot="2025/jan"),
            [("Field", 100, 150)],
        ),
    ],
)
def test_snapshot_diff(run, period, expected):
    assert (
        run(
            "snapshot_diff",
            period,
            "action_name old_expense new_expense",
            "action_name IS NOT NULL",
        )
        == expected
    )


@pytest.mark.parametrize(
    "period, expected",
    [
        (JANUARY, [(80, 0), (100, 1)]),
        (OCTOBER, [(80, 2)]),
        (NOVEMBER, [(80, 1), (100, 2)]),
    ],
)
def test_budget_alerts(run, period, expected):
    assert (
        run(
            "stream_budget_alerts",
            period,
            "threshold_percent entry_id",
            "action_name = 'Field'",
        )
        == expected
    )


def test_month_without_snapshot_raises_error(spark, folder):
    single_snapshot_jobs = """
        budget_execution capped_action_allocation nature_rollup plan_versus_spend_by_month plan_master_mismatches
        snapshot_diff stream_budget_alerts"""
    for job_name in single_snapshot_jobs.split():
        with pytest.raises(SnapshotNotFoundError, match="taken in month 3"):
            JOBS[job_name](spark, folder, Period(month=3))
    assert cli.main(["run", "budget_execution", "--data", folder, "--month", "3"]) == 1


def test_rounding_remainder_is_allocated_to_largest_cost_center(run):
    expected = [(NORTH, 100, 33.34, 0.01), (SOUTH, 70, 23.33, 0), (OFFICE, 10, 3.33, 0)]
    assert (
        run(
            "appropriation_by_center",
            OCTOBER,
            "cost_center spent_ytd allocated remainder",
        )
        == expected
    )


def test_appropriation_is_prorated_by_source_revenue(run):
    expected = [("Fees", 20, 36, 21), ("Grants", 13.333333, 24, 9)]
    columns = "nature appropriated_month appropriated_ytd left_to_book"
    assert run("appropriation_by_source", OCTOBER, columns) == expected


def test_true_up(run):
    expected = [
        (1, 40, 40, 40, 0),
        (9, 0, 32, -8, -8),
        (10, 33.33, 60, 28, -5.33),
        (11, 137.14, 291.43, 231.43, 94.29),
    ]
    assert (
        run(
            "appropriation_true_up",
            JANUARY,
            "month_no month_amount ytd_amount to_book catch_up",
        )
        == expected
    )


def test_appropriation_bridge(run):
    columns = "to_month opening_ytd from_spend from_revenue from_budget closing_ytd"
    expected = [
        (9, 40, 0, 0, -8, 32),
        (10, 32, 40, 0, -12, 60),
        (11, 60, 53.333333, 22.666667, 155.428571, 291.428571),
    ]
    assert run("appropriation_bridge", JANUARY, columns) == expected


def test_postings_use_snapshot_as_of_posting_date(run):
    expected = [(0, "Proposta", 16), (1, "10/Set", 8), (2, "10/Set", 28)]
    expected += [(3, "2025/Out", 3.333333), (4, "2025/Out", 53.333333)]
    assert (
        run(
            "postings_at_plan_in_force",
            JANUARY,
            "entry_id snapshot_label funded_amount",
        )
        == expected
    )


def test_overspending_causes_excess_appropriation(run):
    assert run("excess_appropriation", OCTOBER, "excess") == []
    assert run("excess_appropriation", NOVEMBER, "revenue ytd_amount excess") == [
        (120, 291.43, 171.43)
    ]


def test_rerouting_closed_cost_center(run):
    assert run(
        "rerouting_impact", OCTOBER, "own_ytd moved_ytd current_ytd rerouted_ytd"
    ) == [(180, 30, 60, 70)]


def test_rule_history(spark, folder):
    january, march, april = (datetime(2025, month, 1) for month in (1, 3, 4))
    expected = [
        ("P", 1, "CCTF", january, march),
        ("P", 2, None, march, april),
        ("P", 3, "CCTF", april, None),
    ]
    assert sorted(JOBS["rule_history"](spark, folder).collect()) == expected


def test_correction_journal_records_every_state_change(spark, tmp_path):
    def make_change(feed_id, change_type, amount=None, day=1):
        return (
            feed_id,
            change_type,
            1,
            "2025-01-20",
            NORTH,
            "DESPESA",
            amount,
            datetime(2025, 2, day),
        )

    original_entry = (
        1,
        datetime(2025, 1, 20),
        NORTH,
        "DESPESA",
        Decimal(80),
        None,
        datetime(2025, 1, 20),
    )
    feed = [make_change(5, "I", "9"), make_change(4, "D"), make_change(3, "D", day=5)]
    feed += [make_change(2, "U", "70", day=4), make_change(1, "U", "80")]
    journal_df = JOBS["correction_journal"](
        spark,
        write_source_tables(
            tmp_path, ledger_entries=[original_entry] * 2, ledger_feed=feed * 2
        ),
    )
    expected = [
        (2, "book", 70, False),
        (2, "reverse", -80, False),
        (3, "reverse", -70, True),
        (5, "book", 9, False),
    ]
    assert (
        sorted(journal_df.select("feed_id", "side", "amount", "after_close").collect())
        == expected
    )
