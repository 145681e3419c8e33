"""Check that approximate aggregates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from fundtally.plans.spend import estimates
from tests.compare import run_sql


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir: str, query: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


def test_distinct_counts(spark, data_dir):
    expected = query_exact_rows(
        data_dir,
        """SELECT year(posted_at), month(posted_at), count(*), list(DISTINCT account_code) FROM ledger_entries
           WHERE kind = 'DESPESA' AND posted_at IS NOT NULL AND account_code IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    ytd_centers = {}
    actual = sorted(estimates.approx_active_centers(spark, data_dir).collect())
    for row, (year, month, n_rows, accounts) in zip(actual, expected, strict=True):
        centers = {account[-16:] for account in accounts}
        ytd_centers[year] = ytd_centers.get(year, set()) | centers
        assert row[:3] == (year, month, n_rows)
        assert row[3:] == pytest.approx(
            [len(accounts), len(centers), len(ytd_centers[year])], rel=0.05, abs=2
        )


def test_quantiles(spark, data_dir):
    expected = query_exact_rows(
        data_dir,
        """SELECT left(account_code, 8), list(amount ORDER BY amount) FROM ledger_entries
           WHERE kind = 'DESPESA' AND year(posted_at) = 2025 AND amount IS NOT NULL AND length(account_code) >= 8
           GROUP BY 1 ORDER BY 1""",
    )
    actual = sorted(estimates.approx_amount_quantiles(spark, data_dir).collect())
    for row, (nature, amounts) in zip(actual, expected, strict=True):
        assert row[:4] == (nature, len(amounts), amounts[0], amounts[-1])
        rank_tolerance = 0.001 * len(amounts) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * len(amounts)
                <= max_rank + rank_tolerance
            )


def test_frequent_amounts(spark, data_dir):
    query = "SELECT amount, count(*) FROM ledger_entries WHERE kind = 'DESPESA' AND amount > 0 GROUP BY 1"
    exact_counts = dict(query_exact_rows(data_dir, query))
    n_total = sum(exact_counts.values())
    actual = {
        row.amount: row
        for row in estimates.approx_frequent_amounts(spark, data_dir).collect()
    }
    assert (
        actual.keys()
        >= {amount for amount, n in exact_counts.items() if n >= 0.002 * n_total}
        != set()
    )
    for amount, row in actual.items():
        assert exact_counts[amount] >= 0.001 * n_total
        assert (
            row.n_total == n_total
            and abs(row.n_estimated - exact_counts[amount]) <= 0.001 * n_total
        )
