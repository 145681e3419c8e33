-- uses: project_appropriation, month_funding, executed_revenue_extract
WITH sources AS (
    SELECT *, (spent_ytd * 100)::HUGEINT AS s, (revenue_budget * 100)::HUGEINT AS r, (budget * 100)::HUGEINT AS b
    FROM (SELECT project, nature, sum(revenue_budget) AS revenue_budget FROM month_funding GROUP BY ALL)
    LEFT JOIN (SELECT project, nature, sum(revenue_actual) AS executed FROM executed_revenue_extract GROUP BY ALL)
        USING (project, nature)
    JOIN project_appropriation USING (project)
    WHERE appropriated_ytd IS NOT NULL
)
SELECT
    project, nature, revenue_budget, coalesce(executed, 0) AS revenue_actual,
    appropriated_month * revenue_budget::DOUBLE / revenue::DOUBLE AS appropriated_month,
    appropriated_ytd * revenue_budget::DOUBLE / revenue::DOUBLE AS appropriated_ytd,
    if(rule_label = '100% CSN Total', r, (2 * s * r + sign(s) * abs(b)) // nullif(2 * b, 0))::DECIMAL(36, 0) * 0.01
        - revenue_actual AS left_to_book
FROM sources
