"""Budget analytics and revenue appropriation on Apache Spark.

Given plan snapshots, a cost centre hierarchy, a ledger and a list of funding rules, the library calculates how
much revenue each project may recognise for a month and for the year to date.
"""

from fundtally.period import Period
from fundtally.session import build_session

__all__ = ["Period", "build_session"]
