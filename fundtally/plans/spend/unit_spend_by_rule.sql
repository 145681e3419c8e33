-- uses: cost_centers, daily_expense
SELECT
    unit_name, coalesce(listed_label, 'Outra Regra') AS rule_label, month(posted_at)::INT AS month_no,
    coalesce(sum(amount), 0) AS spent, count(DISTINCT project) AS n_projects
FROM daily_expense
LEFT JOIN (
    SELECT * FROM cost_centers QUALIFY row_number() OVER (PARTITION BY cost_center ORDER BY project, unit_name) = 1
) USING (cost_center)
LEFT JOIN (SELECT project, min(rule_label) AS listed_label FROM project_rules GROUP BY ALL) USING (project)
GROUP BY ALL
