"""Small test datasets. All names and amounts are synthetic, and the malformed strings are intentional."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundtally.operators.pivot import MAIN_SOURCES
from fundtally.operators.rules import KNOWN_LABELS
from fundtally.sources.cell_sets import CUBE_HEADERS
from fundtally.sources.tables import SCHEMAS

PROJECTS = [
    *(f"Projeto {letter}" for letter in "ABCDEFGH"),
    *(
        "projeto a",
        "Projeto A ",
        ' "Rede", Sul ',
        "Núcleo",
        "Núcleo",
        "Duas\r\nlinhas",
        "a\\b",
        "",
        "Ａ",
        "\U0001d400",
    ),
]
ACTIONS = ["Apoio", "apoio", "Ação, 2", "Zelo"]
UNITS = ["Sede", "Posto 1", "Posto 2", "", None]
NATURES = [
    *MAIN_SOURCES.values(),
    "repasse nacional",
    "Rend. de `Aplicações`",
    "project",
    "",
    None,
]
SNAPSHOTS = ["30/Jun"] * 6 + ["30/JUN", "15/Jun", "31/Mai", "31/Mai"]
SNAPSHOTS += ["31/Jan", "2025/Dez", "1/Mar-1/jun", "Inicial", None]
LABELS = [*KNOWN_LABELS, *KNOWN_LABELS[:3] * 3, "100% csn", "Outra Regra", None]
AMOUNTS = "0 0.01 0.03 0.25 1 2 8 10.50 100 -0.01 -8 -100 1234.56 25000 60000".split()
DATE_TEXTS = [
    *(
        "2025-06-01",
        "2025-03-09 02:30:00",
        "30/06/2024",
        " 2025-06-30 23:59:59 ",
        "01/02/2025",
        "2024-02-29",
    )
    * 4,
    *(
        "31/06/2025",
        "2025-02-29",
        "2025-6-1",
        "2025-06-01T00:00:00",
        "2025-06-01 24:00:00",
        "2025-06-01\n",
    ),
    *(
        "\t2025-06-01",
        "0000-06-01",
        "01/06/2025 00:00:00",
        "2025-06-01 23:59:60",
        "",
        "a confirmar",
        None,
    ),
]
AMOUNT_TEXTS = [
    *AMOUNTS * 2,
    " 5.5 ",
    "1,50",
    "1.234",
    ".5",
    "5.",
    "+5",
    "1e3",
    "9" * 17,
    "٣",
    "NaN",
    "7\n",
    "",
    None,
]


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_source_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all source tables as Parquet. Omitted tables are empty, and omitted trailing columns are null."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        if not (data_dir / f"{name}.parquet").is_dir():
            pq.write_table(
                to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
            )
    return str(data_dir)


def _random_amount(rng: Random) -> Decimal | None:
    return None if rng.random() < 0.08 else Decimal(rng.choice(AMOUNTS))


def _random_timestamp(rng: Random) -> datetime:
    boundaries = [
        datetime(2025, 1, 1),
        datetime(2025, 7, 1),
        datetime(2025, 7, 5),
        datetime(2026, 1, 1),
    ]
    boundaries += [boundary - timedelta(microseconds=1) for boundary in boundaries] + [
        datetime(2025, 3, 9, 2, 30)
    ]
    if rng.random() < 0.2:
        return rng.choice(boundaries)
    return datetime(2024, 10, 1) + timedelta(
        days=rng.randrange(0, 480, 5), hours=rng.choice([0, 0, 0, 13])
    )


def _generate_master_rows(rng: Random) -> list[tuple]:
    captions = {}
    for company, project in [
        (company, project) for company in (1, 2, 3) for project in range(len(PROJECTS))
    ]:
        if company > 1 and rng.random() < 0.6:
            continue
        captions[company, f"{project:07}"] = (
            PROJECTS[project] if company == 1 else rng.choice([*PROJECTS, None])
        )
        for action in range(3):
            captions[company, f"{project:07}.{action:04}"] = rng.choice(
                [*ACTIONS, None]
            )
            for suffix in rng.sample(
                ["001", "002", "003", "004", "005  ", "0061", "001.01"], 3
            ):
                captions[company, f"{project:07}.{action:04}.{suffix}"] = rng.choice(
                    UNITS
                )
    captions |= {
        (1, "x" * 16): "Sem pontos",
        (1, "0000001.abcdefgh"): "Apoio",
        (1, ".1"): None,
        (1, ""): "Vazio",
    }
    codes = sorted({code for _, code in captions})
    flags = ["t"] * 9 + ["f"] * 4 + ["T", "t ", None]
    return [
        (
            company,
            code,
            caption,
            rng.choice(flags),
            rng.choice([*codes[:40], code, None]),
        )
        for (company, code), caption in captions.items()
        if rng.random() < 0.96
    ]


def _generate_fact_rows(rng: Random, nature_codes: list[str]) -> list[tuple]:
    # One project has a zero budget, one has a negative budget, and a few spend far more than their budget.
    fixed_budgets = {
        PROJECTS[2]: Decimal(0),
        PROJECTS[3]: Decimal(-8),
        **dict.fromkeys(PROJECTS[-5:], Decimal(2)),
    }

    def generate_row() -> tuple:
        project = rng.choice([*PROJECTS, None])
        revenue = None if project == PROJECTS[1] else _random_amount(rng)
        expense = fixed_budgets.get(project, _random_amount(rng))
        return (
            rng.choice([26] * 8 + [1, 99, None]),
            rng.choice([202501, 202506, 202507, 202512] * 3 + [202412, 202513, None]),
            rng.choice(SNAPSHOTS),
            project,
            rng.choice([*ACTIONS, None]),
            rng.choice([*nature_codes, "?", None]),
            rng.choice(NATURES),
            *(
                revenue,
                _random_amount(rng),
                expense,
                _random_amount(rng),
                _random_amount(rng),
            ),
        )

    return [generate_row() for _ in range(700)]


def _generate_ledger_rows(rng: Random, accounts: list[str | None]) -> list[tuple]:
    kinds = ["DESPESA"] * 20 + ["RECEITA", "TRANSFERÊNCIA", "Despesa", "DESPESA ", None]
    memos = [None, None, "", "doc 1", "x" * 5000, "x" * 5000 + "y"]
    return [
        (
            entry_id,
            None if rng.random() < 0.03 else _random_timestamp(rng),
            rng.choice(accounts),
            rng.choice(kinds),
            _random_amount(rng),
            rng.choice(memos),
            _random_timestamp(rng),
        )
        for entry_id in [-(2**63), *range(-5, 1500), 2**63 - 1]
    ]


def _generate_feed_rows(
    rng: Random, ledger: list[tuple], accounts: list[str | None]
) -> list[tuple]:
    delays = [
        timedelta(0),
        timedelta(30),
        timedelta(seconds=1.9),
        timedelta(30, microseconds=1),
        -timedelta(1),
    ]
    rows = []
    for feed_id in range(500):
        entry = rng.choice(ledger[:120])
        change = (
            rng.choice([*"IUUUUDD", "u", None]),
            rng.choice([entry[0]] * 8 + [5000 + feed_id % 9, None]),
        )
        payload = (
            rng.choice(DATE_TEXTS),
            rng.choice(accounts),
            entry[3],
            rng.choice(AMOUNT_TEXTS),
        )
        rows.append((feed_id, *change, *payload, entry[-1] + rng.choice(delays)))
    return rows


def _generate_rule_lines(rng: Random) -> list[tuple]:
    def generate_line() -> str:
        if rng.random() < 0.4:
            return "".join(rng.choices('a ,,"""\r', k=rng.randrange(7)))
        project = rng.choice(PROJECTS[:13])
        field = (
            '"' + project.replace('"', '""') + '"' if rng.random() < 0.5 else project
        )
        return f"{field},{rng.choice(LABELS[-6:]) or ''}" + rng.choice(["", "\r"])

    received_at = {
        file_id: datetime(2025, 1, rng.randint(1, 12)) for file_id in range(20)
    }
    return [
        (file_id, line_no, received_at[file_id], generate_line())
        for file_id in received_at
        for line_no in range(1, 16)
    ]


def _generate_cell_sets(rng: Random) -> list[tuple]:
    values = {
        "snapshot_label": SNAPSHOTS,
        "project": [*PROJECTS[:8], None],
        "action_name": [*ACTIONS, None],
    }
    values |= dict.fromkeys(
        ["revenue_budget", "revenue_actual", "expense_budget"], AMOUNT_TEXTS
    )
    rows = []
    for row_id in range(600):
        names = rng.sample(
            [*CUBE_HEADERS, *values, "[Outra]", None], rng.choice([0, 4, 9, 13])
        )
        cells = [rng.choice(values.get(name, NATURES)) for name in names] + ["sobra"]
        headers = [CUBE_HEADERS.get(name, name) for name in names]
        rows.append((row_id, row_id % 3, headers, cells[: rng.choice([-2, -1, 99])]))
    return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables with many nulls, duplicates, ties, cycles and boundary values."""
    rng = Random(seed)

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    natures = [(f"n{level}", f"n{level - 1}", f"Nível {level}") for level in range(7)]
    natures += [
        ("a", "b", "A"),
        ("b", "c", None),
        ("c", "a", "A"),
        ("self", "self", "Si"),
        ("top", None, "Topo"),
    ]
    master = _generate_master_rows(rng)
    accounts = [
        f"3.1.1.0{rng.randint(1, 2)}.{code}"
        for _, code, *_ in master
        if len(code) >= 16
    ]
    accounts += [accounts[0]] * (len(accounts) // 2) + ["0000001", "", None] * 3
    ledger = _generate_ledger_rows(rng, accounts)
    rule_projects = [*PROJECTS[1:], *rng.choices(PROJECTS, k=5), None, "Antigo"]
    rules = [(project, rng.choice(LABELS)) for project in rule_projects]
    snapshot_dates = {
        "30/Jun": (6, 30),
        "30/JUN": (6, 30),
        "15/Jun": (6, 15),
        "31/Mai": (5, 31),
        "2025/Dez": (12, 31),
    }
    return {
        "ledger_entries": with_duplicates(ledger),
        "budget_facts": with_duplicates(
            _generate_fact_rows(rng, [code for code, *_ in natures])
        ),
        "cost_center_master": master,
        "project_rules": with_duplicates(rules),
        "anchor_overrides": [
            (project, rng.choice(UNITS[:3])) for project in [*PROJECTS[4:10], "Antigo"]
        ],
        "watched_projects": [
            (project,) for project in [*PROJECTS[:3], PROJECTS[0], "projeto b", None]
        ],
        "ledger_feed": with_duplicates(_generate_feed_rows(rng, ledger, accounts)),
        "rule_file_lines": _generate_rule_lines(rng),
        "cube_exports": _generate_cell_sets(rng),
        "entities": [
            (26, "Regional Um", "Zona Sul"),
            (1, None, None),
            (2, "Regional Dois", "Zona Sul"),
        ],
        "budget_natures": natures,
        "plan_snapshots": [
            *(
                (label, 2025, date(2025, *month_day))
                for label, month_day in snapshot_dates.items()
            ),
            ("Vazio", 2025, date(2025, 9, 1)),
            ("Inicial", 2025, date(2024, 12, 10)),
            ("31/Jan", 2025, date(2026, 1, 31)),
            ("30/Jun", 2024, date(2024, 6, 30)),
        ],
    }
