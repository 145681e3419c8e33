-- uses: project_appropriation, appropriation_report, appropriation_base
WITH reported AS (
    SELECT project, sum(appropriated_ytd) AS in_report FROM appropriation_report GROUP BY ALL
), repeated AS (
    SELECT project, cost_center FROM appropriation_base GROUP BY ALL HAVING count(cost_center) > 1
)
SELECT
    project, appropriated_ytd AS expected_ytd, coalesce(in_report, 0) AS reported_ytd,
    abs(expected_ytd - reported_ytd) < 0.005 AS agrees,
    (SELECT count(*) FROM project_rules r WHERE r.project = p.project) AS n_rule_rows,
    (SELECT count(*) FROM appropriation_base b WHERE b.project = p.project AND is_anchor) AS n_anchors,
    (SELECT count(*) FROM repeated r WHERE r.project = p.project) AS n_repeated_centers
FROM project_appropriation p LEFT JOIN reported USING (project)
WHERE appropriated_ytd IS NOT NULL
