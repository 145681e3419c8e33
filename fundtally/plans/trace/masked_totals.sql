-- uses: calculated_rows
SELECT
    project, action_name, rule_label, cost_center, unit_name, is_anchor, project_budget, project_revenue,
    project_spent_month, project_spent_ytd, revenue_national, revenue_grants, revenue_companies
FROM calculated_rows
