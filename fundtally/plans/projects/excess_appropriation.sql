-- uses: project_appropriation, appropriation_true_up
SELECT project, rule_label, revenue, budget, spent_ytd, ytd_amount, ytd_amount - revenue AS excess
FROM project_appropriation JOIN appropriation_true_up USING (project, rule_label)
WHERE month_no = 6 AND ytd_amount > revenue
