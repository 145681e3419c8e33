-- uses: cost_centers, yearly_spend
WITH RECURSIVE shared AS (
    SELECT * FROM (SELECT DISTINCT project, cost_center FROM cost_centers WHERE project IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY cost_center) > 1
), reach(project, other) AS (
    SELECT project, project FROM shared
    UNION
    SELECT r.project, b.project
    FROM reach r JOIN shared a ON a.project = other JOIN shared b ON b.cost_center = a.cost_center
)
SELECT project, group_name, group_size, count(*) AS n_shared_centers, coalesce(sum(spent), 0) AS shared_spent
FROM (SELECT project, min(other) AS group_name, count(*) AS group_size FROM reach GROUP BY ALL)
JOIN shared USING (project)
LEFT JOIN yearly_spend USING (cost_center)
GROUP BY ALL
