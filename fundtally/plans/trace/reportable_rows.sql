-- uses: appropriation_report
SELECT project, action_name, rule_label, cost_center, unit_name, appropriated_month, appropriated_ytd
FROM appropriation_report
