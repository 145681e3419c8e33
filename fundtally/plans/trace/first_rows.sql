-- uses: appropriation_base
SELECT
    project, action_name, rule_label, cost_center, unit_name,
    row_number() OVER (PARTITION BY project ORDER BY action_name, rule_label, cost_center, unit_name) = 1 AS is_first
FROM appropriation_base
