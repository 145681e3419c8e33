-- uses: expense_postings, cost_centers, budget_execution
WITH running AS (
    SELECT *, sum(amount) OVER (PARTITION BY project, action_name ORDER BY loaded_at, entry_id) AS running_spent
    FROM (
        SELECT DISTINCT project, action_name, budget, entry_id, loaded_at, amount
        FROM expense_postings
        JOIN cost_centers ON cost_center = right(account_code, 16)
        JOIN budget_execution USING (project, action_name)
        WHERE amount IS NOT NULL AND budget > 0
    )
)
SELECT project, action_name, threshold_percent, budget, entry_id, loaded_at, running_spent
FROM (SELECT *, unnest([80, 100]) AS threshold_percent FROM running)
WHERE running_spent * 100 >= budget * threshold_percent
QUALIFY row_number() OVER (PARTITION BY project, action_name, threshold_percent ORDER BY loaded_at, entry_id) = 1
