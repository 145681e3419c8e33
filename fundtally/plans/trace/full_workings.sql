-- uses: calculated_rows
SELECT project, action_name, rule_label, cost_center, unit_name, project_revenue, appropriated_month, appropriated_ytd
FROM calculated_rows
WHERE rule_label = '100% CSN Total'
