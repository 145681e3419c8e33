-- uses: expense_postings
WITH entries AS (
    SELECT DISTINCT entry_id, right(account_code, 16) AS cost_center, amount FROM expense_postings WHERE amount > 0
), medians AS (
    SELECT cost_center, count(*) AS n_entries, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM entries GROUP BY cost_center
), deviations AS (
    SELECT cost_center, list_sort(list(abs(amount - median_amount)))[(count(*) + 1) // 2] AS deviation
    FROM entries JOIN medians USING (cost_center) GROUP BY cost_center
)
SELECT entry_id, cost_center, amount, n_entries, median_amount, deviation::DECIMAL(18, 2) AS median_deviation
FROM entries JOIN medians USING (cost_center) JOIN deviations USING (cost_center)
WHERE n_entries >= 20 AND amount > median_amount + 10 * deviation::DECIMAL(38, 2)
