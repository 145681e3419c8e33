-- uses: budgeted_expense, budgeted_revenue
WITH budgets AS (
    SELECT project, lower(snapshot_label) AS label_key, sum(expense_budget) AS budget
    FROM budgeted_expense WHERE project IS NOT NULL AND action_name IS NOT NULL GROUP BY ALL
), revenues AS (
    SELECT project, lower(snapshot_label) AS label_key, sum(revenue_budget) AS revenue
    FROM budgeted_revenue WHERE nature IS NOT NULL GROUP BY ALL
)
SELECT
    project, snapshot_label, taken_on, (row_number() OVER in_order)::INT AS version_no, revenue, budget,
    revenue::DOUBLE / nullif(budget, 0)::DOUBLE AS coefficient,
    revenue - lag(revenue) OVER in_order AS revenue_change,
    budget - lag(budget) OVER in_order AS budget_change
FROM budgets
LEFT JOIN revenues USING (project, label_key)
JOIN plan_snapshots ON lower(snapshot_label) = label_key AND fiscal_year = 2025
WINDOW in_order AS (PARTITION BY project ORDER BY taken_on, snapshot_label)
