-- uses: classified_actions
SELECT *, sum(expense_budget) OVER (PARTITION BY project) AS project_budget FROM classified_actions
