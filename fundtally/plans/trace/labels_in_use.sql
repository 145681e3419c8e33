-- uses: appropriation_base
SELECT DISTINCT project, rule_label FROM appropriation_base
