-- uses: appropriation_base
SELECT DISTINCT project, action_name, expense_budget, snapshot_label, rule_label FROM appropriation_base
