-- uses: cost_centers, yearly_spend
SELECT
    project, (row_number() OVER (PARTITION BY project ORDER BY spent DESC, cost_center))::INT AS rank_no,
    cost_center, spent,
    100 * (spent::DOUBLE / (sum(spent) OVER (PARTITION BY project))::DOUBLE) AS percent_share
FROM (SELECT DISTINCT project, cost_center FROM cost_centers WHERE project IS NOT NULL)
JOIN yearly_spend USING (cost_center)
WHERE spent > 0
QUALIFY rank_no <= 3
