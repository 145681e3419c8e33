-- uses: rules_upsert
SELECT project, rule_label FROM rules_upsert
