-- uses: center_spend_by_closing_month, cost_centers, appropriation_base
WITH in_base AS (
    SELECT cost_center, count(*) AS n, bool_and(rule_label = 'Outra Regra') AS unclassified
    FROM appropriation_base GROUP BY ALL
)
SELECT
    cost_center, spent_ytd,
    CASE
        WHEN cost_center IS NULL THEN 'no_code'
        WHEN cost_center NOT IN (SELECT code FROM cost_center_master) THEN 'unknown'
        WHEN cost_center NOT IN (SELECT cost_center FROM cost_centers) THEN 'not_active_leaf'
        WHEN n IS NULL THEN 'unbudgeted'
        WHEN unclassified THEN 'unclassified'
        ELSE 'counted'
    END AS fate,
    coalesce(n, 0) AS n_base_rows
FROM center_spend_by_closing_month LEFT JOIN in_base USING (cost_center)
WHERE month_no = 6
