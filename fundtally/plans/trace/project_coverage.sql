-- uses: project_measures
SELECT snapshot_label, project, revenue_budget::DOUBLE / nullif(expense_planned, 0)::DOUBLE AS coverage
FROM project_measures
