-- uses: project_appropriation, appropriation_base, expense_postings
WITH closed AS (
    SELECT project, sum(amount) FILTER (month(posted_at) = 6) AS in_month, sum(amount) AS in_year
    FROM (SELECT DISTINCT project, cost_center FROM appropriation_base)
    JOIN expense_postings ON cost_center = right(account_code, 16)
    WHERE month(posted_at) <= 6 AND loaded_at < TIMESTAMP '2025-07-05'
    GROUP BY ALL
)
SELECT
    project, rule_label,
    spent_month - coalesce(in_month, 0) AS late_month,
    spent_ytd - coalesce(in_year, 0) AS late_ytd,
    if(rule_label IN ('100% CSN', 'CI Único'), coalesce(in_year, 0)::DOUBLE * coefficient, appropriated_ytd)
        AS closed_ytd,
    appropriated_ytd AS current_ytd
FROM project_appropriation LEFT JOIN closed USING (project)
WHERE late_month <> 0 OR late_ytd <> 0
