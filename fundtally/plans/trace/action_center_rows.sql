-- uses: appropriation_base
SELECT project, action_name, expense_budget, snapshot_label, rule_label, cost_center, cost_center_l2, unit_name
FROM appropriation_base
