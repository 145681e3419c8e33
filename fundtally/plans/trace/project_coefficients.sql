-- uses: project_appropriation
SELECT project, budget, revenue, coefficient FROM project_appropriation
