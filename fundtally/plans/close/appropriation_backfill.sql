-- uses: calculated_rows_by_month
SELECT
    month_no, project, action_name, rule_label, cost_center, unit_name, project_revenue, project_budget, coefficient,
    project_spent_month, project_spent_ytd, appropriated_month, appropriated_ytd
FROM calculated_rows_by_month
WHERE rule_label <> 'Outra Regra' AND appropriated_ytd IS DISTINCT FROM 0
