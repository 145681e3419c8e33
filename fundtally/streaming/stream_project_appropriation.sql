-- uses: project_appropriation
SELECT * FROM project_appropriation
