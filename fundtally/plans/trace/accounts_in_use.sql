SELECT
    account_code, count(*) AS n_rows,
    CASE WHEN length(account_code) >= 8 THEN left(account_code, 8) END AS nature_code,
    right(account_code, 16) AS cost_center
FROM ledger_entries
GROUP BY account_code
