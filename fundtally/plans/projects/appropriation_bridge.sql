-- uses: project_amounts_by_entity_and_month
WITH closes AS (
    SELECT * FROM project_amounts_by_entity_and_month
    WHERE entity_id = 26 AND rule_label IN ('100% CSN', 'CI Único') AND coefficient IS NOT NULL
)
SELECT
    n.project, o.month_no AS from_month, n.month_no AS to_month, o.appropriated_ytd AS opening_ytd,
    (n.spent_ytd - o.spent_ytd)::DOUBLE * o.coefficient AS from_spend,
    n.spent_ytd::DOUBLE * (n.revenue::DOUBLE / o.budget::DOUBLE - o.coefficient) AS from_revenue,
    n.spent_ytd::DOUBLE * (n.coefficient - n.revenue::DOUBLE / o.budget::DOUBLE) AS from_budget,
    n.appropriated_ytd AS closing_ytd
FROM closes n ASOF JOIN closes o ON o.project = n.project AND n.month_no > o.month_no
