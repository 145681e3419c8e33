-- uses: project_appropriation, appropriation_base
WITH cents AS (
    SELECT
        project, cost_center, c.spent_ytd,
        (c.spent_ytd * 100)::HUGEINT AS s, (p.spent_ytd * 100)::HUGEINT AS whole,
        (revenue * 100)::HUGEINT AS r, (budget * 100)::HUGEINT AS b
    FROM (SELECT DISTINCT project, cost_center, spent_ytd FROM appropriation_base WHERE cost_center IS NOT NULL) c
    JOIN project_appropriation p USING (project)
    WHERE rule_label IN ('100% CSN', 'CI Único') AND coefficient IS NOT NULL
), shares AS (
    SELECT *, (2 * s * r + sign(s) * abs(b)) // (2 * b) AS part, (2 * whole * r + sign(whole) * abs(b)) // (2 * b)
        AS due
    FROM cents
), settled AS (
    SELECT
        *,
        if(row_number() OVER (of_project ORDER BY abs(s) DESC, cost_center) = 1, due - sum(part) OVER of_project, 0)
            AS rest
    FROM shares
    WINDOW of_project AS (PARTITION BY project)
)
SELECT
    project, cost_center, spent_ytd,
    (part + rest)::DECIMAL(36, 0) * 0.01 AS allocated,
    rest::DECIMAL(36, 0) * 0.01 AS remainder
FROM settled
