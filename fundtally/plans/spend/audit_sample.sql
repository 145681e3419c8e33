-- uses: expense_postings
WITH running AS (
    SELECT *, sum(amount) OVER (ORDER BY entry_id) AS running_total
    FROM (SELECT DISTINCT entry_id, account_code, amount FROM expense_postings WHERE amount > 0)
)
SELECT
    *,
    (floor(running_total + 25000)::HUGEINT // 50000 - floor(running_total - amount + 25000)::HUGEINT // 50000)::BIGINT
        AS n_points
FROM running
WHERE n_points > 0
