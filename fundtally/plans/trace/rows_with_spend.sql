-- uses: appropriation_base
SELECT project, action_name, rule_label, cost_center, unit_name, spent_month, spent_ytd FROM appropriation_base
