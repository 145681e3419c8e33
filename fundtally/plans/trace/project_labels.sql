-- uses: project_appropriation
SELECT project, rule_label FROM project_appropriation
