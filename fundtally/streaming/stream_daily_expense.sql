-- uses: expense_postings
SELECT posted_at::DATE AS posted_on, right(account_code, 16) AS cost_center, sum(amount) AS amount, count(*) AS n_rows
FROM expense_postings
GROUP BY ALL
