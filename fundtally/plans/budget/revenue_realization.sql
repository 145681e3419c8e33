-- uses: facts_in_scope
SELECT
    *,
    revenue_budget - revenue_actual AS shortfall,
    revenue_actual::DOUBLE / nullif(revenue_budget, 0)::DOUBLE AS realization_rate,
    CASE
        WHEN revenue_budget = 0 THEN 'executed_only'
        WHEN revenue_actual = 0 THEN 'budget_only'
        ELSE 'both'
    END AS presence
FROM (
    SELECT
        snapshot_label, project, nature_code, nature,
        greatest(sum(revenue_budget), 0) AS revenue_budget, greatest(sum(revenue_actual), 0) AS revenue_actual
    FROM facts_in_scope GROUP BY ALL
)
WHERE revenue_budget > 0 OR revenue_actual > 0
