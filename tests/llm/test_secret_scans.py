"""Tests for secret scanning. All credentials and addresses here are fake."""

import re
from hashlib import sha256
from random import Random

from fundtally.llm.queries import document_secrets
from fundtally.llm.secret_scans import (
    BASE_KINDS,
    COMPLEMENTARY_KINDS,
    extract_credential_parts,
    find_secrets,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, table, write_corpus

FAKE_ACCESS_KEY = "AKIA" + "MADEUP42" * 2
FAKE_SECRET = "madeUP42/" * 4


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fuzz_text(seed: int) -> str:
    fragments = [
        "token",
        "API_Key",
        "apikey",
        "paſswd",
        "toKen",
        "pwd",
        "user",
        "host",
        "=",
        " = ",
        ": '",
        '"',
        " ",
    ]
    fragments += [
        "AKIA",
        "ABCDEF0",
        "0123abcd",
        "abc",
        "İ😀",
        "-",
        "db://",
        "@",
        FAKE_ACCESS_KEY,
        FAKE_SECRET,
        " " * 20,
        "=",
        "\n\n",
    ]
    return "".join(Random(seed).choices(fragments, k=120))


def test_base_spans_match_reference_regexes(spark, tmp_path):
    def build_expected_row(doc_id, text):
        spans = find_reference_spans(text or "")
        counts = [
            sum(kind == base_kind for kind, _, _ in spans) for base_kind in BASE_KINDS
        ]
        return (
            doc_id,
            *counts,
            sha256(
                ",".join(":".join(map(str, span)) for span in spans).encode()
            ).hexdigest(),
        )

    rows = [
        *EDGE_CASE_ROWS,
        *((seed, generate_fuzz_text(seed)) for seed in range(300)),
        (500, "é " * 700_000 + FAKE_ACCESS_KEY),
    ]
    result_df = document_secrets(spark, write_corpus(tmp_path, documents=rows))
    assert to_multiset(result_df.drop("spans")) == to_multiset(
        build_expected_row(*row) for row in rows
    )


def test_weak_matches_require_nearby_complementary_part(spark):
    cases = {
        f"{FAKE_ACCESS_KEY},{FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_SECRET),
        ],
        "db://ann:hunter@db.example:54/x": [
            ("login", "ann"),
            ("password", "hunter"),
            ("endpoint", "db.example:54"),
        ],
        "DB_USER=ann\nDB_PASS='hunter'": [("login", "ann"), ("password", "hunter")],
        "host = db://x.example token=abcdefghijkl": [
            ("endpoint", "x.example"),
            ("assign", "token=abcdefghijkl"),
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 256}{FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_SECRET),
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 257}{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY)],
        "user: ann\n\npassword: hunter": [],
        "[one]\nuser=ann\n[two]\npwd=hunter": [],
        f"see https://x.example/{FAKE_SECRET} as user": [],
        "user=ann host=x.example compass: north": [],
    }
    texts = list(cases)
    actual = find_secrets(table(spark, enumerate(texts))).collect()
    assert {
        texts[i]: [(s.kind, texts[i][s.start : s.end]) for s in secrets]
        for i, secrets in actual
    } == cases


def test_interval_join_matches_brute_force(spark):
    def find_expected_secrets(text, max_distance):
        parts = extract_credential_parts(text.encode())
        for kind, start, end, scope in parts:
            nearby_kinds = {
                k
                for k, s, e, other_scope in parts
                if other_scope == scope and max(s - end, start - e) <= max_distance
            }
            if (
                linked_kinds := nearby_kinds.intersection(
                    COMPLEMENTARY_KINDS.get(kind, ())
                )
            ) or kind in BASE_KINDS:
                yield kind, start, end, sorted(linked_kinds)

    actual = dict(
        find_secrets(
            table(spark, ((seed, generate_fuzz_text(seed)) for seed in range(200))),
            reach=15,
        ).collect()
    )
    assert (
        sum(bool(secret.linked_to) for secrets in actual.values() for secret in secrets)
        > 100
    )
    assert all(
        sorted(map(tuple, actual[seed]))
        == sorted(find_expected_secrets(generate_fuzz_text(seed), 15))
        for seed in range(200)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    assert [
        row.secrets for row in find_secrets(table(spark, EDGE_CASE_ROWS)).collect()
    ] == [[]] * len(EDGE_CASE_ROWS)
    assert find_secrets(table(spark, [])).isEmpty()
