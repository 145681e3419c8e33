-- uses: calculated_rows
SELECT project, action_name, rule_label, cost_center, unit_name, project_spent_ytd, appropriated_month, appropriated_ytd
FROM calculated_rows
WHERE rule_label NOT IN ('100% CSN', 'CI Único', '100% CSN Total')
