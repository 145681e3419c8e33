"""Detect credentials in text, including multi-part credentials that can only be identified from context.

Three high-confidence patterns are always reported. A short password, a random-looking token, a username or a
server address is only a weak candidate. An interval join keeps it if a complementary part appears nearby in the
same scope, i.e. the same paragraph or configuration section.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
)

from fundtally.llm.texts import map_texts
from fundtally.scratch import materialize

BASE_KINDS = ("assign", "access", "hex")
# Maps each weak kind to the kinds it can pair with to form a credential.
COMPLEMENTARY_KINDS = {
    "password": ("access", "login", "endpoint"),
    "opaque": ("access", "login"),
    "login": ("assign", "hex", "password", "opaque"),
    "endpoint": ("assign", "access", "password"),
}
KINDS = (*BASE_KINDS, *COMPLEMENTARY_KINDS)
MAX_LINK_DISTANCE = 256

# Lowercase patterns are matched against the ASCII-lowercased text, the others against the original text.
_ASSIGNMENT_OPERATOR_PATTERN = r"""["']? *[:=] *["']?"""
_SECRET_ASSIGNMENT_RE = re.compile(
    rf"(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_PATTERN}([a-z0-9+/_.=-]+)"
)
_ACCESS_KEY_RE = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_RE = re.compile(r"[0-9a-f]{16,}")
_LONG_TOKEN_RE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_TEMPORARY_ACCESS_KEY_RE = re.compile(r"ASIA[A-Z0-9]{14,}")
_SETTING_VALUE_RE = re.compile(r"""[:=] *["']?([^\s"',;&:=]{3,}(?::\d+)?)?""")
_SETTING_NAME_RE = re.compile(
    r"""(?<![a-z0-9])(?:
        (?P<password>pass(?:word|wd|phrase)?|pwd|secret(?:[_-]?access)?(?:[_-]?key)?|token|api[_-]?key|account[_-]?key)
        |(?P<login>user(?:[_-]?(?:name|id))?|uid|login|client[_-]?id|account[_-]?(?:name|s?id)|access[_-]?key[_-]?id)
        |(?P<endpoint>host(?:name)?|server|endpoint)
    )["']?[ ]*$""",
    re.VERBOSE,
)
_URL_SCHEME_RE = re.compile(r"[a-z][a-z0-9+]*$")
_URL_AUTHORITY_RE = re.compile(
    r"://(?:(?P<login>[^\s:/@]+):(?P<password>[^\s/@]+)@)?(?P<endpoint>[a-z0-9.-]*[a-z0-9](?::\d+)?)"
)
_SCOPE_BREAK_RE = re.compile(r"\n[ \t\r]*(?=\n|\[[^\]\n]{1,80}\]|---)")

_MIN_ASSIGNED = 12
_MIN_OPAQUE = 24
_LOOK_BACK = 40
_CREDENTIAL_PARTS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, scope: int>>"
)


def _scan_long_tokens(text: str) -> Iterator[tuple[str, int, int]]:
    """Find access keys, hex strings and random-looking tokens in one pass, since all occur within long tokens."""
    for match in _LONG_TOKEN_RE.finditer(text):
        for kind, pattern in (
            ("access", _ACCESS_KEY_RE),
            ("hex", _HEX_RE),
            ("login", _TEMPORARY_ACCESS_KEY_RE),
        ):
            yield from (
                (kind, *submatch.span())
                for submatch in pattern.finditer(text, *match.span())
            )
        token = match[0]
        if (
            len(token) >= _MIN_OPAQUE
            and token.lower() != token != token.upper()
            and any(map(str.isdigit, token))
        ):
            yield "opaque", *match.span()


def _scan_settings(lowercase_text: str) -> Iterator[tuple[str, int, int]]:
    """Find the values of credential-related settings and the components of URL authorities."""
    for match in _SETTING_VALUE_RE.finditer(lowercase_text):
        lookback_span = max(0, match.start() - _LOOK_BACK), match.start()
        if (
            url_match := _URL_AUTHORITY_RE.match(lowercase_text, match.start())
        ) and _URL_SCHEME_RE.search(lowercase_text, *lookback_span):
            yield from (
                (kind, *url_match.span(kind))
                for kind, value in url_match.groupdict().items()
                if value
            )
        elif match[1] and not lowercase_text.startswith("://", match.end()):
            if name_match := _SETTING_NAME_RE.search(lowercase_text, *lookback_span):
                yield name_match.lastgroup, *match.span(1)


def extract_credential_parts(text_bytes: bytes) -> list[tuple[str, int, int, int]]:
    """Return all base matches and weak candidates as (kind, start, end, scope). Offsets are in code points."""
    text = text_bytes.decode(errors="replace")
    parts = set(_scan_long_tokens(text))
    if ":" in text or "=" in text:
        lowercase_text = text_bytes.lower().decode(errors="replace")
        assignments = [
            match
            for match in _SECRET_ASSIGNMENT_RE.finditer(lowercase_text)
            if len(match[1]) >= _MIN_ASSIGNED
        ]
        duplicate_keys = {
            (kind, match.start(1))
            for match in assignments
            for kind in ("password", "opaque")
        }
        parts = {
            part
            for part in parts.union(_scan_settings(lowercase_text))
            if part[:2] not in duplicate_keys
        }
        parts.update(("assign", *match.span()) for match in assignments)
    scope_breaks = (
        [match.start() for match in _SCOPE_BREAK_RE.finditer(text)] if parts else []
    )
    return [
        (kind, start, end, bisect_right(scope_breaks, start))
        for kind, start, end in sorted(parts)
    ]


def _explode_bins(start: Column, end: Column, bin_width: int) -> Column:
    return explode(sequence(floor(start / bin_width), floor(end / bin_width))).alias(
        "bin"
    )


def _link_weak_candidates(parts: DataFrame, reach: int) -> DataFrame:
    """Return weak candidates with complementary parts within ``reach``, listing those parts' kinds in ``linked_to``.

    Uses a binned interval join. A candidate's search window is wider than a bin, so it covers at least one edge of
    each bin it overlaps. The minimum start and maximum end per bin and kind are therefore sufficient, which avoids
    enumerating pairs however dense the parts are.
    """
    start = col("start")
    end = col("end")
    bin_width = max(reach, 1)
    join_keys = ["row", "scope", "bin"]
    extents = (
        parts.select("*", _explode_bins(start, end, bin_width))
        .groupBy(*join_keys, col("kind").alias("partner"))
        .agg(F.min(start).alias("partner_start"), F.max(end).alias("partner_end"))
    )
    complements = create_map(
        *(
            lit(x)
            for kind, partner_kinds in COMPLEMENTARY_KINDS.items()
            for x in (kind, list(partner_kinds))
        )
    )
    candidates = parts.filter(col("kind").isin(*COMPLEMENTARY_KINDS)).select(
        "*", _explode_bins(start - reach, end + reach, bin_width)
    )
    overlaps = (col("partner_end") >= start - reach) & (
        col("partner_start") <= end + reach
    )
    is_complementary = array_contains(complements[col("kind")], col("partner"))
    matched = candidates.join(extents, join_keys).filter(overlaps & is_complementary)
    return matched.groupBy("row", "kind", "start", "end").agg(
        array_sort(collect_set("partner")).alias("linked_to")
    )


def find_secrets(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for each row. Each secret has a kind, start, end and ``linked_to`` kinds.

    Three kinds are always reported: ``assign``, a password, secret, token or API key set to 12 or more characters,
    spanning both name and value; ``access``, ``AKIA`` followed by 14 or more uppercase letters or digits; and ``hex``,
    16 or more lowercase hex digits. Kinds in ``COMPLEMENTARY_KINDS`` are reported only within ``reach`` characters of
    a complementary part. Spans are in code points, end-exclusive, and sorted by start and then by ``KINDS`` order.

    Null or empty text has no secrets. Rows are scanned independently, including duplicates and rows with a null id.
    Empty input returns no rows. Other columns are ignored.
    """
    parts_col = map_texts(
        "text",
        lambda texts: [extract_credential_parts(text) for text in texts],
        _CREDENTIAL_PARTS_TYPE,
    )
    scanned = materialize(
        docs.select(
            "doc_id",
            parts_col.alias("parts"),
            monotonically_increasing_id().alias("row"),
        )
    )
    parts = scanned.select("row", inline("parts"))
    base_matches = parts.filter(col("kind").isin(*BASE_KINDS)).select(
        "row", "kind", "start", "end", array()
    )

    kind_rank = array_position(lit(list(KINDS)), col("kind"))
    sortable_secret = struct(
        "start",
        kind_rank.alias("rank"),
        struct("kind", "start", "end", "linked_to").alias("secret"),
    )
    by_row = _link_weak_candidates(parts, reach).union(base_matches).groupBy("row")
    secrets_by_row = by_row.agg(
        sort_array(collect_list(sortable_secret))["secret"].alias("secrets")
    )
    return scanned.join(secrets_by_row, "row", "left").select(
        "doc_id", coalesce("secrets", array()).alias("secrets")
    )
