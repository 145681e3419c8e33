-- uses: project_measures
SELECT snapshot_label, project, revenue_budget - expense_budget AS surplus, expense_budget - expense_planned
    AS unplanned
FROM project_measures
