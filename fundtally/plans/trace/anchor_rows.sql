-- uses: appropriation_base
SELECT project, action_name, rule_label, cost_center, unit_name, is_anchor FROM appropriation_base
