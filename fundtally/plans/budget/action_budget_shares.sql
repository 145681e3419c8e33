-- uses: budgeted_expense
SELECT
    *,
    sum(expense_budget) OVER (PARTITION BY snapshot_label, project) AS project_budget,
    100 * (expense_budget::DOUBLE / nullif(project_budget, 0)::DOUBLE) AS percent_share
FROM budgeted_expense
WHERE snapshot_label IS NOT NULL AND project IS NOT NULL AND action_name IS NOT NULL
