-- uses: project_appropriation, rules_upsert
SELECT
    project, p.rule_label AS old_label, coalesce(u.rule_label, 'Outra Regra') AS new_label,
    appropriated_month AS old_month, appropriated_ytd AS old_ytd,
    CASE
        WHEN new_label IN ('100% CSN', 'CI Único') THEN spent_month::DOUBLE * coefficient
        WHEN new_label = '100% CSN Total' THEN 0
    END AS new_month,
    CASE
        WHEN new_label IN ('100% CSN', 'CI Único') THEN spent_ytd::DOUBLE * coefficient
        WHEN new_label = '100% CSN Total' THEN revenue::DOUBLE
    END AS new_ytd
FROM project_appropriation p LEFT JOIN rules_upsert u USING (project)
WHERE old_label <> new_label
