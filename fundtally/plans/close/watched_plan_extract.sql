-- uses: monthly_plan_ratio
SELECT * FROM monthly_plan_ratio WHERE project IN (SELECT project FROM watched_projects)
