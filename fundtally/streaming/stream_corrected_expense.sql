-- uses: ledger_merge
SELECT
    month(posted_at)::INT AS month_no, right(account_code, 16) AS cost_center,
    coalesce(sum(amount), 0) AS amount, count(*) AS n_entries
FROM ledger_merge
WHERE kind = 'DESPESA' AND year(posted_at) = 2025
GROUP BY ALL
