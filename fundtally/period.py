"""The entity, fiscal year and month that a job processes."""

from dataclasses import dataclass

from fundtally.functions.dates import MONTH_LABELS


@dataclass(frozen=True)
class Period:
    """The entity and accounting period being closed.

    Some jobs use a single plan version, ``snapshot``, or compare it with ``previous_snapshot``. If omitted, these
    resolve to the fiscal year's latest snapshot taken during the month and before the month, respectively.
    """

    entity: int = 26
    year: int = 2025
    month: int = 6
    snapshot: str | None = None
    previous_snapshot: str | None = None

    @property
    def has_valid_month(self) -> bool:
        return self.month in MONTH_LABELS


DEFAULT_PERIOD = Period(snapshot="30/Jun", previous_snapshot="31/Mai")
