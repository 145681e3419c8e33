-- uses: classified_actions, revenue_pivot
SELECT *
FROM classified_actions
LEFT JOIN (
    SELECT project, sum(COLUMNS('national|grants|companies')), sum(revenue_total) AS project_revenue
    FROM revenue_pivot LEFT JOIN project_rules USING (project)
    GROUP BY project
) USING (project)
