-- The report's rows for each of the twelve closing months, with their project's totals on every one.
-- uses: month_labels, budgeted_revenue, classify_projects, cost_centers, center_spend_by_closing_month
WITH revenue AS (
    SELECT
        month_no, project, sum(revenue_budget) AS revenue,
        coalesce(sum(revenue_budget) FILTER (nature = 'Repasse Nacional'), 0) AS from_national,
        coalesce(sum(revenue_budget) FILTER (nature = 'Acordos, Doações e Apoios'), 0) AS from_grants,
        coalesce(sum(revenue_budget) FILTER (nature = 'Empresas Atendidas'), 0) AS from_companies
    FROM budgeted_revenue
    LEFT JOIN project_rules USING (project)
    JOIN month_labels ON contains(lower(snapshot_label), mark)
    WHERE nature IS NOT NULL
    GROUP BY ALL
), actions AS (
    SELECT
        month_no, project, action_name, rule_label,
        sum(c.expense_budget) AS expense_budget,
        min(snapshot_label) AS snapshot_label,
        sum(sum(c.expense_budget)) OVER (PARTITION BY month_no, project) AS budget
    FROM classify_projects c JOIN month_labels ON contains(lower(snapshot_label), mark)
    WHERE project IS NOT NULL AND action_name IS NOT NULL
    GROUP BY month_no, project, action_name, rule_label
)
SELECT
    *,
    coalesce(sum(spent_month) OVER of_project, 0) AS all_month,
    coalesce(sum(spent_ytd) OVER of_project, 0) AS all_ytd
FROM actions
LEFT JOIN cost_centers USING (project, action_name)
LEFT JOIN center_spend_by_closing_month USING (month_no, cost_center)
LEFT JOIN revenue USING (month_no, project)
LEFT JOIN anchor_overrides USING (project)
WINDOW of_project AS (PARTITION BY month_no, project)
