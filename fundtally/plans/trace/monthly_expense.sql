SELECT
    year(posted_at)::INT AS fiscal_year, month(posted_at)::INT AS month_no, right(account_code, 16) AS cost_center,
    sum(amount) AS amount
FROM ledger_entries
WHERE kind = 'DESPESA'
GROUP BY ALL
