"""Helpers for snapshot label months, date parsing and fiscal periods.

Timestamps have no time zone, and nothing here depends on the session time zone.
"""

import re
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    date_add,
    explode,
    last_day,
    lit,
    lower,
    map_from_arrays,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    trim,
    try_element_at,
    try_to_timestamp,
    unix_micros,
    when,
)

from fundtally.functions.columns import ColumnOrName, as_column

# Portuguese month abbreviations used in snapshot labels, e.g. "30/Jun" or "2025/Out".
MONTH_LABELS = dict(
    enumerate("Jan Fev Mar Abr Mai Jun Jul Ago Set Out Nov Dez".split(), start=1)
)
MONTHS = tuple(MONTH_LABELS)

# An accounting period closes at the start of this day of the following month.
CLOSING_DAY = 5

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"
_DAY_FIRST_DATE_PATTERN = r"\A(\d{2})/(\d{2})/((?!0000)\d{4})\z"


def month_label(month: ColumnOrName) -> Column:
    """Return the abbreviation for a month number, or null if it is outside 1 to 12."""
    labels = map_from_arrays(lit(list(MONTH_LABELS)), lit(list(MONTH_LABELS.values())))
    return try_element_at(labels, month)


def label_equals(label: ColumnOrName, expected: str) -> Column:
    """Check whether a snapshot label equals ``expected``, ignoring case."""
    return as_column(label).rlike(rf"(?iu)\A{re.escape(expected)}\z")


def label_matches_month(label: ColumnOrName, month: int) -> Column:
    """Check whether a snapshot label contains a slash followed by the month's abbreviation, ignoring case.

    Day and year are ignored, so several snapshots can match the same month. Months outside 1 to 12 never match.
    """
    if month not in MONTH_LABELS:
        return lit(False)
    return as_column(label).cast("string").rlike(f"(?i)/{MONTH_LABELS[month]}")


def extract_label_months(label: ColumnOrName) -> Column:
    """Extract the distinct month abbreviations that follow a slash in a snapshot label, in lowercase."""
    pattern = f"/({'|'.join(MONTH_LABELS.values())})".lower()
    return array_distinct(regexp_extract_all(lower(label), lit(pattern)))


def month_number(abbreviation: Column) -> Column:
    """Return the month number for a lowercase abbreviation, or null for any other string."""
    abbreviations = [label.lower() for label in MONTH_LABELS.values()]
    return try_element_at(
        map_from_arrays(lit(abbreviations), lit(list(MONTHS))), abbreviation
    )


def explode_months() -> Column:
    """Return a generator that explodes each row into one row per month number."""
    return explode(sequence(lit(MONTHS[0]), lit(MONTHS[-1])))


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(year: int, month: int) -> datetime:
    """Return the start of a month. Month numbers outside 1 to 12 roll over into earlier or later years."""
    return datetime(year + (month - 1) // 12, (month - 1) % 12 + 1, 1)


def closing_time(posted_at: ColumnOrName) -> Column:
    """Return the accounting cutoff for the month containing ``posted_at``."""
    return date_add(last_day(posted_at), CLOSING_DAY).cast("timestamp_ntz")


def _parse_with_pattern(text: Column, pattern: str) -> Column:
    # Parse as UTC: the session time zone would shift times that fall in a daylight saving gap.
    utc_timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + unix_micros(
        utc_timestamp
    ) * timedelta(microseconds=1)


def parse_timestamp(
    text: ColumnOrName, strict: bool = False, pattern: str | None = None
) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``dd/MM/yyyy``, or use the Spark datetime ``pattern`` if given.

    Leading and trailing spaces are ignored. Malformed or invalid dates return null, or fail the job if ``strict``.
    Null input always returns null.
    """
    if pattern:
        parsed = _parse_with_pattern(trim(text), pattern)
    else:
        iso_text = regexp_replace(trim(text), _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
        parsed = regexp_extract(iso_text, _ISO_DATE_PATTERN, 0).try_cast(
            "timestamp_ntz"
        )
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("Unreadable date: "), text))
    return when(as_column(text).isNotNull(), coalesce(parsed, parse_error))
