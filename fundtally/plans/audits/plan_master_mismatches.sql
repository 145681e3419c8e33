-- uses: cost_centers
WITH planned AS (
    SELECT project, action_name, sum(expense_budget) AS expense_budget
    FROM budget_facts
    WHERE year_month BETWEEN 202501 AND 202512 AND lower(snapshot_label) = '30/jun'
        AND project IS NOT NULL AND action_name IS NOT NULL AND expense_budget IS NOT NULL
    GROUP BY ALL
), listed AS (
    SELECT project, action_name, count(DISTINCT cost_center) AS n_centers
    FROM cost_centers WHERE project IS NOT NULL AND action_name IS NOT NULL GROUP BY ALL
)
SELECT
    project, action_name, 'no_cost_center' AS problem, expense_budget, 0::BIGINT AS n_centers,
    project IN (SELECT project FROM listed) AS project_known
FROM planned ANTI JOIN listed USING (project, action_name)
UNION ALL
SELECT project, action_name, 'no_budget', NULL, n_centers, project IN (SELECT project FROM planned)
FROM listed ANTI JOIN planned USING (project, action_name)
