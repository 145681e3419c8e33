-- uses: budgeted_expense, cost_centers, daily_expense
WITH budgets AS (
    SELECT project, action_name, sum(expense_budget) AS budget
    FROM budgeted_expense
    WHERE lower(snapshot_label) = '30/jun' AND project IS NOT NULL AND action_name IS NOT NULL
    GROUP BY ALL
), postings AS (
    SELECT *, sum(amount) OVER (PARTITION BY project, action_name ORDER BY posted_at::DATE) AS running
    FROM budgets
    LEFT JOIN (SELECT DISTINCT project, action_name, cost_center FROM cost_centers) USING (project, action_name)
    LEFT JOIN daily_expense USING (cost_center)
)
SELECT
    project, action_name, budget,
    count(DISTINCT cost_center) AS n_centers,
    coalesce(sum(amount), 0) AS spent,
    budget - spent AS remaining,
    spent::DOUBLE / nullif(budget, 0)::DOUBLE AS execution_rate,
    min(posted_at::DATE) FILTER (amount IS NOT NULL AND running > budget) AS exceeded_on
FROM postings
GROUP BY project, action_name, budget
