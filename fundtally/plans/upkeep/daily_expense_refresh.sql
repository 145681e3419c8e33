-- uses: expense_postings
SELECT
    posted_at, right(account_code, 16) AS cost_center,
    sum(amount) AS amount, count(*) AS n_rows, max(loaded_at) AS last_loaded_at
FROM expense_postings
GROUP BY ALL
