-- uses: closed_center_rerouting, cost_centers, spend_by_cost_center, appropriation_base, project_appropriation
WITH routes AS (
    SELECT code, final_code FROM closed_center_rerouting
    WHERE outcome = 'resolved' AND code NOT IN (SELECT cost_center FROM cost_centers)
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY company_id) = 1
), moved AS (
    SELECT project, sum(spent_ytd) AS moved_ytd
    FROM routes
    JOIN spend_by_cost_center s ON s.cost_center = code
    JOIN (SELECT DISTINCT project, cost_center FROM appropriation_base) b ON b.cost_center = final_code
    GROUP BY project
)
SELECT
    project, rule_label, spent_ytd AS own_ytd, moved_ytd, appropriated_ytd AS current_ytd,
    if(rule_label IN ('100% CSN', 'CI Único'), (spent_ytd + moved_ytd)::DOUBLE * coefficient, appropriated_ytd)
        AS rerouted_ytd
FROM project_appropriation JOIN moved USING (project)
WHERE moved_ytd <> 0
